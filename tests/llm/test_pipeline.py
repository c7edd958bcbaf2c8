"""The corpus pipeline on a table with odd rows, and on an empty one."""

import corpus_pipeline
from samples import DOCUMENTS, data_folder, read_rows, write_table

from wardbook.llm.ordering import read_table


def test_stages(spark):
    folder = data_folder("odd")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, folder).checkpoint()
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} <= before
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.count() and read_rows(folder, "documents")


def test_empty_table(spark, scratch):
    write_table(spark, scratch, "documents", [], DOCUMENTS)
    write_table(spark, scratch, "labels", [], "doc_id long, toxic int")
    assert corpus_pipeline.run(spark, scratch).count() == 0
