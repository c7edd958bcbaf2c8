"""Prepare a corpus for training: filter, deduplicate, mix and pack documents.

Every stage takes (spark, docs, data_dir), where docs has the columns of the
documents table, and returns all that it keeps. All but the last return these
columns again. Nulls in any column are allowed, and an empty table stays empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import mixing, nearcopies, packing, suffixes, toxicity
from wardbook.llm.ordering import read_table
from wardbook.session import ensure_checkpoint_dir

TOXIC = 0.7
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below ``TOXIC``; it learns from the labels in the data folder."""
    labels = read_table(spark, data_dir, "labels").filter(toxicity.for_training("doc_id"))
    model = toxicity.fit(docs, labels, "doc_id", "text", "toxic")
    return toxicity.score_texts(docs.select(*COLUMNS), "text", model, "toxicity").filter(F.col("toxicity") < TOXIC).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id.

    Rows are told apart by id and text, so documents without an id or with
    another one's take part too. Rows equal in both are one document.
    """
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    groups = nearcopies.near_copies(rows, "row", "text")
    named = groups.distinct().join(rows.select("row", "doc_id").distinct(), "row")
    first = named.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return rows.join(first.select("row"), "row").dropDuplicates(["row"]).select(*COLUMNS)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages of 100 bytes or more that start earlier; a null text becomes empty."""
    found = suffixes.remove_repeats(docs, "doc_id", "text", carry=("lang", "source"), whole_characters=True)
    text = F.col("kept").cast("string")
    return found.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast(docs.schema["n_chars"].dataType).alias("n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix draws them, in its shuffled order; the last one of a source is cut to fit."""
    sized = docs.select(*COLUMNS, mixing.words_of("text").alias("size"))
    mixed = mixing.mix_sources(sized, "doc_id", "source", "size", mixing.rotating_weight())
    drawn = mixed.withColumn("draw", F.explode("draws"))
    text = F.when(F.col("draw.words") < F.col("size"), mixing.first_words("text", "draw.words")).otherwise(F.col("text"))
    placed = drawn.select("doc_id", text.alias("text"), "lang", "source", "draw")
    ordered = placed.repartitionByRange("draw.shard", "draw.position").sortWithinPartitions("draw.shard", "draw.position")
    return ordered.select("doc_id", "text", "lang", "source", F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 2048 tokens."""
    return packing.pack_examples(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", drop_repeated_strings),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; what they keep is stored in the shared checkpoint folder."""
    shared = ensure_checkpoint_dir(spark)
    if shared is None:
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share: the stages store their results there.")
    folder = f"{shared}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
