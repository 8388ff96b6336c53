"""Benchmark decontamination: find passages of test items in training texts, changed words included.

Words are runs of letters and digits in lower case. A seed is a hash of the words at fixed
places of a short window; the words between them may differ. Documents and test items that
share a seed are laid over each other at that place, and count as overlapping where at least
``SIMILARITY`` of ``WINDOW`` successive words agree. Items shorter than a seed's window are
found where all of their words follow each other. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.components import written

#: Places of the compared words in each window. Whichever words of an item of 9 to 15 words are changed within
#: ``SIMILARITY``, one mask in one window is spared.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 8), (0, 2, 5, 6, 8), (0, 3, 4, 7, 8), (1, 2, 3, 5, 8))
SPAN = 9
WINDOW = 15
SIMILARITY = 0.8
#: Rows of a few numbers each that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

_WORDS = r"transform(array_remove(split(lower(text), '[^\\p{L}\\p{N}]+'), ''), w -> xxhash64(w)) AS words"


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Mark a narrow written table for a broadcast if its row count allows it."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _windows(places: Sequence[int], span: int) -> str:
    """A hash of the words at these places for every window of ``span`` words."""
    n = f"greatest(size(words) - {span - 1}, 0)"
    seed = f"slice(words, {places[0] + 1}, {n})"
    for place in places[1:]:
        seed = f"zip_with({seed}, slice(words, {place + 1}, {n}), (a, b) -> xxhash64(a, b))"
    return seed


def _seeds(texts: DataFrame, key: str) -> DataFrame:
    """key, place and seed for every window of each text, under every mask."""
    windows = [_windows(mask, SPAN) for mask in MASKS]
    # Short texts are told apart inside the expression: a filter would split every text twice.
    # The number of windows is told beforehand, so that no row of the result carries the words along.
    return texts.selectExpr(key, _WORDS).selectExpr(key, "words", f"size(words) - {SPAN - 1} AS n").selectExpr(
        key, "n", f"posexplode(if(size(words) < {SPAN}, array(), concat({', '.join(windows)}))) AS (at, seed)").selectExpr(
        key, "cast(at % n AS int) AS place", "seed")


def _short_items(spark: SparkSession, texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item of fewer than ``SPAN`` words in a row; None without such items."""
    whole = {n: f"transform({_windows(range(n), n)}, w -> xxhash64(w, {n}))" for n in range(1, SPAN)}
    cases = " ".join(f"WHEN {n} THEN {windows}[0]" for n, windows in whole.items())
    short = written(spark, items.selectExpr("item_id", _WORDS).where(f"size(words) BETWEEN 1 AND {SPAN - 1}").selectExpr(
        "item_id", "size(words) AS item_words", f"CASE size(words) {cases} END AS seed").distinct(), "short-items")
    sizes = sorted(row["item_words"] for row in short.select("item_words").distinct().collect())
    if not sizes:
        return None
    # An outer explode, as Spark would compute the array of an inner one twice to leave out empty ones.
    found = texts.selectExpr("doc_id", _WORDS).selectExpr(
        "doc_id", f"explode_outer(array_distinct(concat({', '.join(whole[n] for n in sizes)}))) AS seed")
    return found.join(broadcast_if_small(short), "seed").selectExpr("doc_id", "item_id", "item_words AS agreeing", "item_words")


def contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and test items that share a passage: doc_id, item_id, agreeing and item_words.

    ``agreeing`` counts the words of the item that the document has at the same places. Null texts
    and ids match nothing. Items of fewer than nine words are found only unchanged. Repeated rows
    give one pair.
    """
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    item_seeds = written(spark, _seeds(items, "item_id").distinct(), "item-seeds")
    found = _seeds(texts, "doc_id").join(broadcast_if_small(item_seeds.withColumnRenamed("place", "item_place")), "seed")
    overlays = written(spark, found.selectExpr("doc_id", "item_id", "place - item_place AS shift").distinct(), "overlays")

    laid = texts.join(broadcast_if_small(overlays), "doc_id").selectExpr("doc_id", "item_id", "shift", _WORDS)
    compared = laid.join(items.selectExpr("item_id", _WORDS.replace("AS words", "AS item")), "item_id").selectExpr(
        "doc_id", "item_id", "size(item) AS item_words", f"least({WINDOW}, size(item)) AS span",
        "transform(item, (w, i) -> if(get(words, shift + i) <=> w, 1, 0)) AS same")
    agreeing = "aggregate(same, 0, (n, x) -> n + x)"
    best = ("array_max(transform(sequence(0, item_words - span), "
            "i -> aggregate(slice(same, i + 1, span), 0, (n, x) -> n + x)))")
    alike = compared.where(f"{best} >= {SIMILARITY} * span").selectExpr("doc_id", "item_id", f"{agreeing} AS agreeing", "item_words")
    short = _short_items(spark, texts, items)
    return (alike if short is None else alike.union(short)).groupBy("doc_id", "item_id").agg(
        F.max("agreeing").alias("agreeing"), F.max("item_words").alias("item_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps of all documents with the benchmark."""
    return contaminated(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
