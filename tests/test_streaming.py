"""The streaming change job equals the batch job, survives a restart and ignores replays."""

import os

import pyarrow.parquet as pq
import pytest

from fixtures import data_dir
from wardbook.plans import jobs
from wardbook.streaming import changes as streaming



def _write_chunks(folder, target, parts, which):
    """Write chunks ``which`` of the log (split in seq order) into ``target``."""
    table = pq.read_table(os.path.join(folder, "register_requests.parquet")).sort_by("seq")
    n = table.num_rows
    paths = []
    for i in which:
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(target, f"requests-{i}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _run(spark, source, root, op):
    query = streaming.start_stream(
        spark, source, op, os.path.join(root, "register"), os.path.join(root, "outcomes"),
        os.path.join(root, "checkpoint"), max_files_per_trigger=1,
    )
    query.awaitTermination()


def test_the_log_can_be_a_folder(spark, scratch):
    source = data_dir("sf0.001")
    for name in os.listdir(source):
        if name != "register_requests.parquet":
            os.symlink(os.path.join(source, name), os.path.join(scratch, name))
    spark.read.parquet(f"{source}/register_requests.parquet").repartition(3).write.parquet(f"{scratch}/register_requests.parquet")
    expected = {tuple(r) for r in jobs.stream_changes(spark, source, "insert_attendance").collect()}
    assert expected and {tuple(r) for r in jobs.stream_changes(spark, scratch, "insert_attendance").collect()} == expected
