"""Mix sources to target sizes: repeat documents as often as needed and sample the rest.

A source whose target is r times its size takes every document floor(r) times for certain.
The remaining fraction is a Pareto order sample: documents are ranked by their random odds
divided by the odds of their inclusion, and taken in that order until the target is met.
Sizes are counted in words, so the order is cut where the words come nearest to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipflow.llm.components import written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
_RANKS = 1 << 24
_STEP = 1 << 12


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size is shared again among the others."""
    targets, free, left = [0.0] * len(sizes), list(range(len(sizes))), total
    while free:
        unit = left / sum(weights[k] for k in free)
        full = [k for k in free if unit * weights[k] > most * sizes[k]]
        if not full:
            for k in free:
                targets[k] = unit * weights[k]
            break
        for k in full:
            targets[k] = float(most * sizes[k])
            left -= targets[k]
        free = [k for k in free if k not in set(full)]
    return targets


def mix_sources(spark: SparkSession, documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES, importance: Column | None = None) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    Sources in code point order, null last, get the weights in turn. Within its source, a document's chance of
    entering the sample is proportional to ``importance``, a positive number computed from its row (all alike if not
    given; null, NaN and what isn't positive count as next to none). Returns doc_id, source, size
    (words), source_size, target, copies and taken (words times copies). Null and empty texts have
    size 0 and follow the same draw. Draws depend on id and text, so reruns agree, rows that share an id or
    have none are drawn one by one, and only rows equal in both are drawn alike.
    """
    sized = written(spark, documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit("mix")).alias("lot"), _positive(importance).alias("importance")), "sizes")
    # One row per source; documents stay on the executors.
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("n"), F.sum(F.col("size") * F.col("importance")).alias("weighted")).collect(),
                     key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["n"] for row in sources]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(sources))], share * sum(sizes), most_copies)
    rows = []
    for row, size, target in zip(sources, sizes, targets, strict=True):
        whole = min(int(target // size), most_copies) if size else 0
        rows.append((row["source"], size, target, whole, max(0.0, target - whole * size), row["weighted"]))
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, whole int, rest double, weighted double")
    mixed = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    # With these chances the expected words of the sample are the rest of the target.
    expected = F.col("rest") * F.col("importance") / F.greatest("weighted", F.lit(1e-9))
    chance = F.least(F.greatest(expected, F.lit(1e-12)), F.lit(1 - 1e-12))
    draw = (F.pmod("lot", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    ranked = mixed.withColumn("order", odds / (1 + odds)).withColumn("rank", F.floor(F.col("order") * _RANKS))
    last = _cut(_cut(ranked.withColumn("before", F.lit(0)), F.floor(F.col("rank") / _STEP), "coarse"), F.col("rank"), "fine")
    # The few documents of the rank where the target is met are told apart one by one.
    at_cut = Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = last.withColumn("reached", F.col("before") + F.sum("size").over(at_cut)).where(
        2 * F.col("reached") - F.col("size") <= 2 * F.col("rest")).groupBy("source").agg(
        F.max(F.struct("order", "doc_id")).alias("until"))
    edge = last.groupBy("source").agg(F.min("rank").alias("edge"))
    limits = edge.join(final, edge["source"].eqNullSafe(final["source"]), "left").select(edge["source"].alias("of"), "edge", "until")
    drawn = ranked.join(F.broadcast(limits), ranked["source"].eqNullSafe(F.col("of")), "left")
    inside = (F.col("rest") > 0) & (F.col("edge").isNull() | (F.col("rank") < F.col("edge")) | F.coalesce(
        (F.col("rank") == F.col("edge")) & (F.struct("order", "doc_id") <= F.col("until")), F.lit(False)))
    return drawn.withColumn("copies", F.col("whole") + inside.cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _positive(importance: Column | None) -> Column:
    value = (F.lit(1.0) if importance is None else importance).cast("double")
    return F.when((value > 1e-9) & (value < float("inf")), value).otherwise(F.lit(1e-9))


def _cut(rows: DataFrame, part, name: str) -> DataFrame:
    """Keep the part of each source's order in which the remaining target is met, with the words before it."""
    rows = rows.withColumn(name, part)
    sums = rows.groupBy("source", name).agg(F.sum("size").alias("n"), F.first("before").alias("start"), F.first("rest").alias("goal"))
    upto = Window.partitionBy("source").orderBy(name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = sums.withColumn("upto", F.col("start") + F.sum("n").over(upto)).where("upto > goal").groupBy("source").agg(
        F.min(F.struct(name, (F.col("upto") - F.col("n")).alias("words"))).alias("cut"))
    met = met.select(F.col("source").alias("of"), "cut")
    return rows.join(F.broadcast(met), rows["source"].eqNullSafe(F.col("of")) & (F.col(name) == F.col(f"cut.{name}"))).withColumn(
        "before", F.col("cut.words")).drop("of", "cut")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents; of a source, longer documents are somewhat likelier to be drawn."""
    longer = F.log2(F.coalesce(F.length("text"), F.lit(0)) + 2)
    return mix_sources(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), importance=longer).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
