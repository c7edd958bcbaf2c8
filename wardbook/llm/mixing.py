"""Mix sources to target weights through a tree of block quotas.

The words of a source are laid out in a fixed random document order and cut
into blocks. How many blocks of each source every output shard gets is drawn
top-down: a node's blocks are split between its two halves by a multivariate
hypergeometric draw, so the quotas stay exact at every level. Each shard then
takes its own run of the source's permuted blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.ordering import read_table, start_positions, unit_interval

WORD = r"[^\x20\x09-\x0D]+"
# A prime above any number of blocks: steps of this size visit every block once.
STEP = 2_147_483_647


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight) rows.

    The targets share ``share`` times all sizes by weight. A source stops at
    ``most`` times its own size; what it can't take goes to the others by
    weight. In order of size per weight, the sources that stop come first, so
    one running sum finds the level at which the rest meet.
    """
    everything = Window.partitionBy(F.lit(0))
    by_cap = everything.orderBy(F.col("_cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("_cap", most * F.col("source_size"))
        .withColumn("_left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(by_cap), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_weights"))
        .withColumn("_open", F.col("_level") * F.col("weight") < F.col("_cap"))
    )
    level = F.min(F.when(F.col("_open"), F.struct(F.col("_cap") / F.col("weight"), F.col("source"), F.col("_level").alias("level")))).over(everything)["level"]
    target = F.least(F.col("_cap"), F.coalesce(level * F.col("weight"), F.col("_cap")))
    return ranked.withColumn("target", target).drop("_cap", "_left", "_weights", "_level", "_open")


def _log_factorial(n: Column) -> Column:
    z = n + F.lit(8.0)
    product = F.lit(1.0)
    for i in range(1, 8):
        product = product * (n + F.lit(float(i)))
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z) - F.log(product)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` blocks are marked, by inversion of the distribution at ``u``.

    Only counts within about ten standard deviations of the mean are weighed.
    """

    def pick(s: Column) -> Column:
        mean = s["k"] * s["n"] / F.greatest(s["t"], F.lit(1.0))
        reach = 10 * F.sqrt(mean + 1) + 10
        low = F.greatest(F.lit(0.0), s["n"] - (s["t"] - s["k"]), F.floor(mean - reach).cast("double"))
        high = F.least(s["n"], s["k"], F.ceil(mean + reach).cast("double"))
        log_weight = lambda x: -(_log_factorial(x) + _log_factorial(s["k"] - x) + _log_factorial(s["n"] - x) + _log_factorial(s["t"] - s["k"] - s["n"] + x))
        logs = F.transform(F.sequence(low.cast("long"), high.cast("long")), lambda x: log_weight(x.cast("double")))
        weights = _let(logs, lambda a: F.transform(a, lambda v: F.exp(v - F.array_max(a))))
        below = lambda w: F.aggregate(
            w,
            F.struct((s["u"] * F.aggregate(w, F.lit(0.0), lambda a, v: a + v)).alias("left"), F.lit(0).cast("long").alias("count")),
            lambda a, v: F.struct((a["left"] - v).alias("left"), (a["count"] + (a["left"] > v).cast("long")).alias("count")),
        )["count"]
        return F.least(low.cast("long") + _let(weights, below), high.cast("long"))

    facts = F.struct(total.cast("double").alias("t"), marked.cast("double").alias("k"), drawn.cast("double").alias("n"), u.alias("u"))
    return _let(facts, pick)


def shard_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source, quota) to (source, bounds): the last block, not included, of each shard in turn."""
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none"), F.col("quota"))))
    nodes = sources.agg(ordered.alias("all")).select(
        "all", F.lit(0).alias("first"), F.lit(shards).alias("many"), F.transform("all", lambda x: x["quota"].cast("long")).alias("quotas")
    )
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        half = F.floor(F.col("many") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        nodes = nodes.withColumn("_total", total).withColumn("_draw", F.floor(F.col("_total") * half / F.col("many")).cast("long"))

        def draw(a: Column, q: Column) -> Column:
            u = unit_interval(F.xxhash64(F.lit(seed), F.lit(level), F.col("first"), F.size(a["taken"])))
            return _let(
                hypergeometric(a["total"], q, a["draw"], u),
                lambda x: F.struct((a["total"] - q).alias("total"), (a["draw"] - x).alias("draw"), F.concat(a["taken"], F.array(x)).alias("taken")),
            )

        start = F.struct(F.col("_total").alias("total"), F.col("_draw").alias("draw"), F.array().cast("array<bigint>").alias("taken"))
        nodes = nodes.withColumn("_left", F.aggregate("quotas", start, draw)["taken"])
        rest = F.zip_with("quotas", "_left", lambda q, x: q - x)
        children = F.when(F.col("many") == 1, F.array(F.struct("first", "many", "quotas"))).otherwise(
            F.array(
                F.struct(F.col("first"), half.alias("many"), F.col("_left").alias("quotas")),
                F.struct((F.col("first") + half).alias("first"), (F.col("many") - half).alias("many"), rest.alias("quotas")),
            )
        )
        nodes = nodes.select("all", F.explode(children).alias("c")).select("all", "c.first", "c.many", "c.quotas")
    each = nodes.select("first", F.explode(F.arrays_zip("all", "quotas")).alias("x"))
    named = each.select("first", F.when(~F.col("x.all.none"), F.col("x.all.name")).alias("source"), F.col("x.quotas").alias("blocks"))
    upto = Window.partitionBy("source").orderBy("first")
    summed = named.withColumn("end", F.sum("blocks").over(upto))
    return summed.groupBy("source").agg(F.transform(F.array_sort(F.collect_list(F.struct("first", "end"))), lambda x: x["end"]).alias("bounds"))


def mix_sources(
    rows: DataFrame, key: str, source: str, size: str, weight: Column, *, share: float = 1.5, most: int = 2, shards: int = 8, blocks_per_shard: int = 256, seed: int = 7
) -> DataFrame:
    """Add to every row its source's ``source_size`` and ``target`` and its ``draws``.

    ``weight`` is an expression over (source, rank): rank counts the sources
    from 0 by code point, null last. Each element of ``draws`` is one time that
    the mix takes the row: (shard, position, words); sorting a shard by
    position shuffles it. Documents stay whole but for the last of a source,
    which is cut so that the source meets its target to the word. Rows of size
    0 are never drawn. Null sources count as one source, null sizes as 0.
    Repeated rows are rows of their own. Columns of the added names are replaced,
    all others come back whatever their names.
    """
    # The given columns travel as one, so that none clashes with those added on the way.
    given = rows.drop("source_size", "target", "draws").select(
        F.struct("*").alias("_row"),
        F.col(source).alias("_name"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
        F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(seed)).alias("_order"),
    )
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    sizes = (
        given.groupBy(F.col("_name").alias("source")).agg(F.sum("_size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double")).drop("rank")
    )
    targets = source_targets(sizes, share, float(most))
    block = F.greatest(F.lit(1.0), F.sum("target").over(Window.partitionBy(F.lit(0))) / (shards * blocks_per_shard))
    targets = targets.withColumn("block_words", block).withColumn("quota", F.ceil(F.round("target") / F.col("block_words")).cast("long"))
    bounds = shard_quotas(targets.select("source", "quota"), shards, seed)
    plan = targets.join(bounds.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_source"), "source_size", "target", "block_words", "quota", "bounds"
    )
    placed = start_positions(given, "_name", "_order", "_size", "_start")
    joined = placed.join(plan, placed["_name"].eqNullSafe(plan["_source"]))

    def draw(epoch: Column) -> Column:
        at = epoch * F.col("source_size") + F.col("_start")
        words = F.greatest(F.lit(0), F.least(F.col("_size"), F.round("target").cast("long") - at))
        number = F.floor(at / F.col("block_words")).cast("long")
        permuted = F.pmod(number * F.lit(STEP) + F.lit(seed), F.greatest(F.col("quota"), F.lit(1)))
        shard = F.size(F.filter("bounds", lambda end: end <= permuted))
        return F.struct(shard.alias("shard"), F.xxhash64(F.col("_order"), epoch, F.lit(seed)).alias("position"), words.cast("long").alias("words"))

    draws = F.filter(F.array(*[draw(F.lit(i).cast("long")) for i in range(most)]), lambda d: d["words"] > 0)
    return joined.withColumn("draws", draws).select("_row.*", "source_size", "target", "draws")


def rotating_weight(weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> Column:
    """The weights in turn, again and again, by the source's rank."""
    return F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))


def words_of(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: str, count: str) -> Column:
    """The text up to the word after its first ``count`` ones, white space as it was."""
    starts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.col(text).rlike(r"^[\x20\x09-\x0D]").cast("int")  # white space before the first word is a part of its own
    return F.array_join(F.slice(starts, F.lit(1), F.col(count).cast("int") + leading), "")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with each source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", words_of("text").alias("size"))
    mixed = mix_sources(docs, "doc_id", "source", "size", rotating_weight())
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "draws")
