"""Near-duplicate documents: a multi-index join of MinHash signatures, confirmed on full sets.

A document is the set of its distinct runs of five words. Two documents are linked when
the Jaccard similarity of their sets reaches the threshold; links join documents into
groups.

1. Equal sets collapse into one node, whatever their number.
2. Each node gets a signature of ``SLOTS`` MinHash values of 16 bits. Linked sets differ in
   at most ``distance`` slots, but for a chance of ``MISSED``. The signature is cut into so
   many chunks that one of them has at most one wrong slot, so every pair within the
   distance shares a key made of a chunk with one slot left out.
3. Nodes that share a key are compared by signature. Those within the distance, directly or over
   others, form a family; links exist only inside it. A passage that many documents have in common
   makes them share keys, but not a family.
4. In each family the node that shares most is compared with all others on full sets. Only
   those that it is not linked with are compared with the whole family, in blocks of
   bounded size, so a large group of copies costs a pass over it and not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.components import connected_components, written
from shipflow.llm.words import distinct, hashed_words, mix, word_windows

SHINGLE_WORDS = 5
SLOTS = 40
MISSED = 1e-4
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 18
BLOCK_SIGNATURES = 1 << 13
#: Text cut into shingles at a time; its arrays take many times as much memory.
TEXT_BYTES = 1 << 20

_SEEDS = mix(np.arange(1, 2 * SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ascending distinct shingles of each text in a row, and each text's first one and the end."""
    words = hashed_words(texts)
    windows = word_windows(words.hashes, SHINGLE_WORDS)
    sets = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(distinct(windows[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(word_windows(words.hashes[a:b], b - a) if b > a else windows[:0])
    bounds = np.cumsum([0] + [len(s) for s in sets])
    return np.concatenate(sets) if sets else windows[:0], bounds


def allowed_distance(percent: int) -> int:
    """The most slots in which sets of this similarity differ, but for a chance of ``MISSED``."""
    differ, sure = 1 - percent / 100, 0.0
    for slots in range(SLOTS):
        sure += comb(SLOTS, slots) * differ**slots * (1 - differ) ** (SLOTS - slots)
        if sure >= 1 - MISSED:
            return slots
    return SLOTS - 1


def chunk_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """One key per slot: its chunk without it. Signatures within ``distance`` share a key."""
    chunks = np.array_split(np.arange(SLOTS), distance // 2 + 1)
    keys = np.empty(signatures.shape, np.uint64)
    for number, chunk in enumerate(chunks):
        for left_out in chunk:
            key = np.full(len(signatures), left_out + 1, np.uint64)
            for slot in chunk:
                if slot != left_out:
                    key = key * np.uint64(0x9FB21C651E98DF25) + signatures[:, slot] + np.uint64(1)
            keys[:, left_out] = mix(key)
    return keys


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        shingles, bounds = shingle_sets(batch["text"])
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        node = np.zeros(len(batch), np.uint64)
        signature = np.zeros((len(batch), SLOTS), np.uint16)
        if len(some):
            starts = bounds[:-1][some]
            node[some] = mix(np.add.reduceat(mix(shingles), starts))
            for k in range(SLOTS):
                least = np.minimum.reduceat(shingles * (_SEEDS[k] | np.uint64(1)) + _SEEDS[SLOTS + k], starts)
                signature[some, k] = mix(least) & np.uint64(0xFFFF)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(node.view(np.int64)),
             pa.array([row.tobytes() for row in signature], pa.binary())],
            names=["doc_id", "n_shingles", "node", "signature"])


def _keys(distance: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
            found = chunk_keys(signatures.astype(np.uint64), distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.reshape(-1).view(np.int64)), pa.array(np.repeat(batch["node"].to_numpy(), SLOTS))],
                names=["key", "node"])
    return keys


def near_pairs(groups: np.ndarray, signatures: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of signatures within the distance, in the same group, enough of them to connect all such rows.

    ``groups`` is ascending. Each pass compares every row with the one that stands ``step`` rows further on.
    """
    top = np.arange(len(groups))
    left, right = [top[:0]], [top[:0]]
    rows, step = top, 1
    while True:
        rows = rows[: np.searchsorted(rows, len(groups) - step)]
        rows = rows[groups[rows] == groups[rows + step]]
        if not len(rows):
            return np.concatenate(left), np.concatenate(right)
        apart = rows[top[rows] != top[rows + step]]
        near = apart[np.count_nonzero(signatures[apart] != signatures[apart + step], axis=1) <= distance]
        if len(near):
            left.append(near)
            right.append(near + step)
            a, b = top[near], top[near + step]
            top[np.maximum(a, b)] = np.minimum(a, b)
            while (top != top[top]).any():
                top = top[top]
        step += 1


def _near(distance: int):
    def near(block: pa.Table) -> pa.Table:
        block = block.sort_by("low").combine_chunks()
        nodes = block["node"].to_numpy()
        signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
        a, b = near_pairs(block["low"].to_numpy(), signatures, distance)
        return pa.table({"a": nodes[a], "b": nodes[b]})
    return near


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        shingles, bounds = shingle_sets(batch["text"])
        sizes = np.diff(bounds)
        # A repeated id can bring another text along; it is not the one that the node stands for.
        node = np.zeros(len(batch), np.uint64)
        some = np.flatnonzero(sizes)
        if len(some):
            node[some] = mix(np.add.reduceat(mix(shingles), bounds[:-1][some]))
        right = node.view(np.int64) == batch["node"].to_numpy()
        sets = pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["family"], batch["node"], batch["shared"], pa.array(sizes, pa.int64()), sets],
            names=["family", "node", "shared", "n_shingles", "shingles"]).filter(pa.array(right))


def linked_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each left set, the numbers of the right sets that it is linked with."""
    sizes = np.array([len(s) for s in right])
    owner = np.repeat(np.arange(len(right)), sizes)
    values = np.concatenate(right)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for k, one in enumerate(left):
        first, last = np.searchsorted(values, one, "left"), np.searchsorted(values, one, "right")
        runs = last - first
        ends = np.cumsum(runs)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + runs, runs)
        common = np.bincount(owner[at], minlength=len(right))
        yield k, np.flatnonzero(100 * common >= percent * (len(one) + sizes - common))


def _forest(percent: int):
    """Compare the open sets of a block with all of its sets; return a spanning forest of the links."""
    def links(block: pa.Table) -> pa.Table:
        nodes, is_open = block["node"].to_numpy(), block["open"].to_numpy(zero_copy_only=False)
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        top = list(range(len(sets)))

        def root(k: int) -> int:
            while top[k] != k:
                top[k] = top[top[k]]
                k = top[k]
            return k

        asked = np.flatnonzero(is_open)
        if len(asked):
            for k, found in linked_sets([sets[i] for i in asked], sets, percent):
                for other in found.tolist():
                    top[root(other)] = root(int(asked[k]))
        roots = np.array([root(k) for k in range(len(sets))], np.int64)
        moved = np.flatnonzero(roots != np.arange(len(sets)))
        return pa.table({"a": nodes[moved], "b": nodes[roots[moved]]})
    return links


def _linked(frame: DataFrame, by: list[str], percent: int) -> DataFrame:
    return frame.groupBy(*by).applyInArrow(_forest(percent), "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets are at least ``percent`` per cent similar.

    Words are cut at white space, with A to Z read as a to z. A text of fewer than five words
    is one shingle; a text without words, or null, is linked with nothing. Rows with a null id
    are left out. Returns per row: doc_id, n_shingles, component_id (the smallest id in its
    group) and kept (whether it has that id). Rows that repeat an id each get their own row.
    """
    bound_batches(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where(
        "doc_id is not null")
    signed = written(spark, texts.mapInArrow(_signed, "doc_id long, n_shingles long, node long, signature binary"), "signatures")
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62  # smaller sets are linked only when equal
    nodes = signed.where(F.col("n_shingles") >= least).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.max("n_shingles").alias("n_shingles"))
    distance = allowed_distance(percent)
    keys = nodes.select("node", "signature").mapInArrow(_keys(distance), "key long, node long")
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    pairs = written(spark, keys.join(shared, "key").groupBy("node", "low").agg(F.sum("n").alias("n")), "shared-keys")
    family = connected_components(spark, _near_signatures(pairs, nodes, distance))

    asked = family.join(pairs.groupBy("node").agg(F.sum("n").alias("shared")), "node").join(
        nodes.select("node", "doc_id"), "node").select("doc_id", "node", F.col("root").alias("family"), "shared")
    sets = written(spark, texts.join(asked, "doc_id").select("family", "node", "shared", "text").mapInArrow(
        _with_sets, "family long, node long, shared long, n_shingles long, shingles binary"), "shingle-sets")
    links = _links(spark, sets, percent)

    group = connected_components(spark, links)
    labelled = signed.select("doc_id", "n_shingles", "node").join(group, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    # Texts without words share a node number but no group.
    smallest = labelled.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("low"))
    return labelled.join(smallest, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("low")).otherwise(F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def _near_signatures(pairs: DataFrame, nodes: DataFrame, distance: int) -> DataFrame:
    """Nodes that share a key and whose signatures are within the distance, enough pairs to connect each family.

    All nodes of a key have its lowest node in common, so they are compared by that one. Small groups are
    compared many at a time; a large one is cut into blocks, and each two of them are compared.
    """
    groups = pairs.groupBy("low").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_SIGNATURES).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    two = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("first"), F.greatest(own, other).alias("second")))
    bins = max(1, pairs.count() // BLOCK_SIGNATURES)
    members = pairs.select("node", "low").join(groups.select("low", blocks.alias("blocks")), "low").withColumn("two", F.explode(two))
    bin_ = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("low"), F.lit(bins))).otherwise(F.col("low"))
    return members.join(nodes.select("node", "signature"), "node").select(
        "low", "node", "signature", "blocks", "two", bin_.alias("bin")).groupBy(
        F.col("blocks") > 1, "bin", "two").applyInArrow(_near(distance), "a long, b long")


def _blocks():
    """Into how many blocks of bounded size a group of sets is cut."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _links(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each family, enough of them to connect every group."""
    families = sets.groupBy("family").agg(
        _blocks().alias("blocks"), F.max(F.struct("shared", "node"))["node"].alias("centre"))
    in_family = sets.join(families, "family")
    is_centre = F.col("node") == F.col("centre")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    around = in_family.withColumn("open", is_centre).withColumn(
        "block", F.explode(F.when(is_centre, every).otherwise(F.array(block))))
    near = written(spark, _linked(around.select("family", "block", "node", "open", "shingles"), ["family", "block"], percent), "links")

    # What the centre is not linked with is compared with the whole family.
    reached = near.select(F.col("a").alias("node")).union(near.select(F.col("b").alias("node"))).distinct().withColumn("near", F.lit(True))
    state = in_family.join(reached, "node", "left").withColumn("open", F.col("near").isNull() & ~is_centre)
    rest = state.where("open").groupBy("family").agg(_blocks().alias("open_blocks"))
    state = state.join(rest, "family")
    open_block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("open_blocks")).cast("int")
    as_open = state.where("open").select("family", open_block.alias("open_block"), F.explode(every).alias("block"), "node", "open", "shingles")
    as_any = state.select("family", F.explode(F.sequence(F.lit(0), F.col("open_blocks") - 1)).alias("open_block"),
                          block.alias("block"), "node", F.lit(False).alias("open"), "shingles")
    far = _linked(as_open.union(as_any), ["family", "open_block", "block"], percent)
    return near.union(far)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 85 per cent."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
