"""Apply a stream of change requests to the register, micro-batch by micro-batch.

The request log is read as a Structured Streaming file source. The requests of
a micro-batch are handled one after another in effect, starting from the current
snapshot; their outcomes are written under their batch id, and the changed
register is saved as the next snapshot. The register itself is the only state,
so no state store or watermark is needed, and where micro-batches begin and end
changes nothing as long as requests arrive in ``seq`` order.

Exactly once:
- a seq already judged in an earlier micro-batch is skipped (redelivery);
- outcomes are written to ``batch_id=<n>``, replacing any partial output of
  an interrupted attempt of the same batch;
- each snapshot commit records the batch it completes, so a replayed batch
  whose snapshot was already committed changes nothing;
- the stream's own checkpoint makes a restart resume after the last batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.ranking import released_after
from wardbook.operators.in_order import apply_settled, settle
from wardbook.schema import REQUESTS_SCHEMA, WRITE_OPS
from wardbook.session import configure
from wardbook.sources import snapshot


def _earlier_outcomes(spark: SparkSession, outcomes_dir: str, batch_id: int) -> DataFrame | None:
    try:
        done = spark.read.parquet(outcomes_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return done.where(F.col("batch_id") < batch_id).select("seq")


def micro_batch_writer(op: str | None, register_root: str, outcomes_dir: str):
    """The foreachBatch function that judges and applies one micro-batch of ``op`` requests, or of all writes."""
    ops = [op] if op else list(WRITE_OPS)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit = snapshot.current_commit(spark, register_root)
        if commit is not None and commit["stream_batch"] is not None and commit["stream_batch"] >= batch_id:
            return
        requests = batch.where(F.col("op").isin(ops)).dropDuplicates(["seq"])
        earlier = _earlier_outcomes(spark, outcomes_dir, batch_id)
        if earlier is not None:
            requests = requests.join(earlier, "seq", "left_anti")
        reg = snapshot.load_current(spark, register_root)
        judged_dir = os.path.join(outcomes_dir, "_judged", f"batch_id={batch_id}")
        with released_after():
            settle(reg, requests, ops).write.mode("overwrite").parquet(judged_dir)
        done = spark.read.parquet(judged_dir)
        outcomes = done.select("seq", "outcome", F.col("new_id").alias("id"))
        outcomes.write.mode("overwrite").parquet(os.path.join(outcomes_dir, f"batch_id={batch_id}"))
        snapshot.save_tables(apply_settled(reg, done), register_root, stream_batch=batch_id)

    return apply_batch


def start_stream(
    spark: SparkSession,
    source: str,
    op: str | None,
    register_root: str,
    outcomes_dir: str,
    checkpoint_location: str,
    *,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start applying the ``op`` requests, or all writes, that arrive as Parquet files under ``source``.

    ``register_root`` must hold a committed snapshot (see sources.snapshot).
    ``file_glob`` keeps only matching file names of the ``source`` folder.
    With ``available_now`` the stream processes what is there and stops;
    otherwise it triggers every ``processing_time``.
    """
    configure(spark)
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).where(F.col("op").isin([op] if op else list(WRITE_OPS)))
    writer = (
        stream.writeStream.foreachBatch(micro_batch_writer(op, register_root, outcomes_dir))
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"stream_changes_{op or 'all'}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_outcomes(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """All outcomes recorded so far: (seq, outcome, id)."""
    return spark.read.parquet(outcomes_dir).select("seq", "outcome", "id")
