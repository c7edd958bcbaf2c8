"""Draw documents that resemble a target collection.

Importance resampling over hashed n-grams: a byte table lower-cases a text and
blanks its separators, splitting it gives the words, and the checksum of a word
continues into those of the two- and three-word runs it begins. Counters reduce
the checksums to how often each bucket occurs. A document's weight is the log
ratio of the two collections' frequencies, and random noise fixed by its key
turns the highest weights into a draw without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.ranking import ordinal
from wardbook.llm.ordering import read_table
from wardbook.llm.words import split_words
from wardbook.session import ensure_checkpoint_dir


def feature_buckets(text: bytes | None, buckets: int) -> tuple[Counter, int]:
    """How often each bucket occurs among a text's runs of one to three words, and the number of words."""
    counts, n = Counter(), 0
    hashes = []
    two = one = None  # checksums of the last two words, and of the last one
    for n, word in enumerate(split_words(text), 1):
        next_word = b" " + word
        if two is not None:
            hashes.append(crc32(next_word, two))
        if one is not None:
            two = crc32(next_word, one)
            hashes.append(two)
        one = crc32(word)
        hashes.append(one)
        if len(hashes) > 100_000:
            counts.update([h % buckets for h in hashes])
            hashes.clear()
    counts.update([h % buckets for h in hashes])
    return counts, n


def bucket_counts(df: DataFrame, text: str, buckets: int) -> list[int]:
    """The features of all rows in each bucket; each task sends one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(feature_buckets(value.as_py(), buckets)[0])
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["bucket", "n"])

    found = df.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = dict(found.collect())  # at most ``buckets`` rows
    return [totals.get(b, 0) for b in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """A feature's weight by bucket: thousandths of the log ratio of its smoothed frequencies."""
    buckets, s_all, t_all = len(source), sum(source), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))) for s, t in zip(source, target, strict=True)]


def resample(
    docs: DataFrame, key: str, text: str, targets: DataFrame, target_text: str, *, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Every document with its features, weight, score and, if drawn, its rank.

    Drawn are the highest scores, ``percent`` of the documents with at least
    ``min_words`` words, rounded down; ties go to the smaller key. Null and
    empty texts have no features and a weight of 0. Documents without a key
    share one noise value. Equal documents with different keys have equal
    weights and different scores. Columns of ``docs`` besides key and text are
    ignored, whatever their names. With no targets all features only lose
    weight by how common they are; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(targets, target_text, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            rows = []
            for value in batch.column(1):
                counts, words = feature_buckets(value.as_py(), buckets)
                rows.append((counts.total(), sum(gain[b] * n for b, n in counts.items()), words >= min_words))
            n, weight, enough = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(weight, pa.int64()), pa.array(enough, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_features", "weight", "enough"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"key {kind}, n_features long, weight long, enough boolean")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint()
    drawn = scored.where("enough").count() * percent // 100
    ranked = ordinal(scored, [F.desc("enough"), F.desc("score"), F.asc_nulls_last("key")], name="rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts."""
    docs, targets = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, "doc_id", "text", targets, "text")
