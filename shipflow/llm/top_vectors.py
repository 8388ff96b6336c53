"""Exact top-k search by inner product with a pivot-distance index.

Vectors become integers, so scores are exact. One more coordinate gives all of them the same
length; the highest inner product is then the smallest distance, and distances obey the
triangle inequality. Each vector is kept under its nearest pivot in the order of its distance
from it. A query looks at rings of growing difference from its own distance, and stops at the
pivot's first ring on either side that cannot hold a better score than its k-th best so far.

Queries and vectors meet in blocks of bounded size. The pivots and a first bound for each
query come from a small sample of the vectors; the index holds every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.components import written
from shipflow.llm.sampling import bounded_sample

SCALE = 1024
PIVOTS = 32
SAMPLE_VECTORS = 2048
RING_VECTORS = 1024
GROUP_VECTORS = 1 << 16
GROUP_QUERIES = 1 << 12


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and floor(1024 * x) of each component; vectors null or empty, or with a null or non-finite component, are left out."""
    # Written so that NaN fails too.
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_pivots(points: np.ndarray, pivots: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivot and its distance, after all are stretched to the squared length ``most``."""
    extra = np.sqrt(np.maximum(most - (points**2).sum(axis=1), 0))
    pivot_extra = np.sqrt(np.maximum(most - (pivots**2).sum(axis=1), 0))
    squares = 2 * (most - points @ pivots.T - np.outer(extra, pivot_extra))
    nearest = squares.argmin(axis=1)
    return nearest, np.sqrt(np.maximum(squares[np.arange(len(points)), nearest], 0))


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, the smaller id first among equals."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], ids[place < k], score[place < k]


def search_rings(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, cell: np.ndarray,
                 radius: np.ndarray, pivots: np.ndarray, most: float, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best k of ``points`` for each query, as (query number, id, score).

    ``floor`` holds scores that the k-th best of each query is known to reach.
    """
    order = np.lexsort((radius, cell))
    points, ids, cell, radius = points[order], ids[order], cell[order], radius[order]
    floor = floor.copy()
    # A query is stretched by 0, so its distance from a pivot follows from their inner product.
    lengths = (queries**2).sum(axis=1)
    reach = np.sqrt(np.maximum(lengths[:, None] + most - 2 * queries @ pivots.T, 0))
    rings = []
    for number in np.unique(cell):
        first, last = np.searchsorted(cell, [number, number + 1])
        for start in range(first, last, RING_VECTORS):
            end = min(start + RING_VECTORS, last)
            gap = np.maximum(0, np.maximum(radius[start] - reach[:, number], reach[:, number] - radius[end - 1]))
            rings.append((start, end, gap))
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for start, end, gap in sorted(rings, key=lambda ring: ring[2].mean()):
        # No score in the ring exceeds this; the margin covers rounding.
        ceiling = (lengths + most - gap**2) / 2 + 1e-6 * most + 1
        asked = np.flatnonzero(ceiling >= floor)
        if not len(asked):
            continue
        score = queries[asked] @ points[start:end].T
        row, column = np.nonzero((score >= floor[asked][:, None]) & (ids[start:end][None, :] != query_ids[asked][:, None]))
        found = _best(*(np.concatenate(pair) for pair in zip(
            found, (asked[row], ids[start:end][column], score[row, column]), strict=True)), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        floor[full] = np.maximum(floor[full], found[2][np.searchsorted(found[0], full, "right") - 1])
    return found


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(max(count, 1) - 1).cast("long"))


def top_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest integer inner products of each query with all vectors but those of its own id.

    Both inputs have vec_id and embedding (arrays of one length). Ties go to the smaller vec_id.
    Returns query_id, rank (from 1), vec_id and score; a query has fewer rows if there are fewer vectors.
    """
    points = written(spark, integer_vectors(vectors), "vectors")
    sample = bounded_sample(points, "vec_id", SAMPLE_VECTORS).orderBy("vec_id").toArrow()
    most = points.agg(F.max(F.aggregate("v", F.lit(0).cast("long"), lambda s, x: s + x * x))).first()[0]
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known, known_ids = _matrix(sample["v"]), sample["vec_id"].to_numpy()
    shared = spark.sparkContext.broadcast((known, known_ids, float(most)))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, _, most = shared.value
        for batch in batches:
            if len(batch):
                cell, radius = nearest_pivots(_matrix(batch["v"]), known[:PIVOTS], most)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(cell.astype(np.int32)), pa.array(radius)],
                                                 names=["vec_id", "v", "cell", "radius"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        known, known_ids, most = shared.value
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        asked, asked_ids = _matrix(left["v"]), left["vec_id"].to_numpy()
        # The sample's vectors are among those searched, so their k-th best score is a safe start.
        floor = np.full(len(asked), -np.inf)
        if len(known) > k:
            score = np.where(known_ids[None, :] == asked_ids[:, None], -np.inf, asked @ known.T)
            floor = np.partition(score, len(known) - k, axis=1)[:, len(known) - k]
        query, ids, score = search_rings(
            asked, asked_ids, _matrix(right["v"]), right["vec_id"].to_numpy(), right["cell"].to_numpy(),
            right["radius"].to_numpy(), known[:PIVOTS], most, floor, k)
        return pa.table({"query_id": asked_ids[query], "vec_id": ids, "score": score.astype(np.int64)})

    index = written(spark, points.mapInArrow(indexed, "vec_id long, v array<long>, cell int, radius double"), "vector-index")
    asked = written(spark, integer_vectors(queries), "queries")
    vector_groups, query_groups = -(-index.count() // GROUP_VECTORS), -(-asked.count() // GROUP_QUERIES)
    vector_groups = max(vector_groups, min(spark.sparkContext.defaultParallelism, -(-index.count() // RING_VECTORS)))
    # Every block of queries meets every block of vectors.
    left = asked.withColumn("query_group", F.pmod(F.xxhash64("vec_id"), F.lit(max(query_groups, 1)))).withColumn(
        "vector_group", F.explode(_numbers(vector_groups)))
    right = index.withColumn("vector_group", F.pmod(F.xxhash64("vec_id"), F.lit(max(vector_groups, 1)))).withColumn(
        "query_group", F.explode(_numbers(query_groups)))
    found = left.groupBy("query_group", "vector_group").cogroup(right.groupBy("query_group", "vector_group")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100 among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_vectors(spark, vectors, vectors.where("vec_id % 100 = 0"))
