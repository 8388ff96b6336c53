"""Sinks: per-batch appends and snapshots, SQL tables, and message topics.

Micro-batch writers are built for ``writeStream.foreachBatch``. Each is
idempotent per batch id, so a batch replayed after a failure rewrites the same
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.sources.versions import delete_version, version_path, versions

BatchFn = Callable[[DataFrame, int], None]


def append_batch(target: str, columns: list[str] | None = None) -> BatchFn:
    """foreachBatch writer that appends each non-empty micro-batch to a Parquet table.

    Batch ``n`` lands in its own ``batch_id=n`` folder written in overwrite mode,
    so a replay of batch ``n`` replaces its own rows and nothing is duplicated.
    Empty micro-batches write nothing.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.select(*columns) if columns else df
        out = out.persist()
        try:
            if out.isEmpty():
                return
            out.write.mode("overwrite").parquet(f"{target}/batch_id={int(batch_id)}")
        finally:
            out.unpersist()

    return write


def snapshot_batch(target: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """foreachBatch writer that replaces a table with the latest whole result.

    An empty result leaves the table as it is, so a result table is never
    erased by a batch that brought nothing to report. Each result is a new version of
    the table, which ``read_result_table`` reads once it is complete, so readers always
    find a whole table. The writer removes its own versions but for the newest three;
    those of an earlier run stay.
    """
    written: list[int] = []

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out = out.persist()
        try:
            if out.isEmpty():
                return
            number = max(versions(df.sparkSession, target, complete=False), default=-1) + 1
            out.write.parquet(version_path(target, number))
            written.append(number)
            while len(written) > 3:
                delete_version(df.sparkSession, target, written.pop(0))
        finally:
            out.unpersist()

    return write


def _doubles_as_text(url: str) -> bool:
    # Derby's DOUBLE holds no NaN or infinity, so doubles are stored there as exact text.
    return url.startswith("jdbc:derby:")


def _double_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


# Column of a SQL table that splits its rows evenly between the tasks of a later read.
BUCKET_COLUMN = "row_bucket"


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    buckets: int | None = None,
) -> None:
    """Append to or replace a SQL database table, creating it on first write.

    Each task writes its partition over its own connection in batches of
    ``batchsize`` rows (10,000 unless ``properties`` says otherwise), so the
    write runs in parallel; repartition first to bound the database connections.
    Write errors are raised to the caller; nothing is swallowed. An append is
    not idempotent, so a retried append can add a batch twice. On Derby, double
    columns are stored as text that reads back to the identical double,
    NaN included. With ``buckets`` the table gets a column ``row_bucket`` from 0 to
    ``buckets`` - 1, by which ``read_jdbc`` reads it in parallel; rows are dealt out in turn, so
    that repeated rows don't share a bucket.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    props = {"batchsize": "10000", **dict(properties or {})}
    if _doubles_as_text(url):
        doubles = _double_columns(df.schema)
        if doubles:
            df = df.select(*[F.col(c).cast(T.StringType()).alias(c) if c in doubles else F.col(c) for c in df.columns])
    if buckets:
        # Each partition starts at another bucket, so that small partitions fill all of them too.
        turn = F.monotonically_increasing_id() + F.spark_partition_id()
        df = df.withColumn(BUCKET_COLUMN, (turn % buckets).cast(T.IntegerType()))
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType | None = None,
    properties: dict | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Read a SQL database table whole; with ``schema``, columns are named and typed as declared.

    A table written with ``buckets`` is read by as many tasks if the same number is given here.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**dict(properties or {}))
    if _doubles_as_text(url):
        # Derby stores Spark strings as CLOB, which it cannot compare, so filters stay in Spark.
        reader = reader.option("pushDownPredicate", "false")
    if buckets:
        reader = reader.options(partitionColumn=BUCKET_COLUMN, lowerBound=0, upperBound=buckets, numPartitions=buckets)
    df = reader.load().drop(BUCKET_COLUMN)
    if schema is None:
        return df
    stored = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(stored[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def kafka_source(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of ``key``/``value`` binary messages.

    ``max_offsets_per_trigger`` bounds each micro-batch when draining a backlog;
    ``min_partitions`` splits topic partitions into more Spark tasks without a
    shuffle, which spreads JSON parsing when the topic has few partitions.
    Needs the ``spark-sql-kafka-0-10`` connector matching the Spark build on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def kafka_messages(df: DataFrame) -> DataFrame:
    """The frame a topic takes: no key, and ``value`` as bytes."""
    return df.select(F.lit(None).cast(T.BinaryType()).alias("key"), F.col("value").cast(T.BinaryType()))


def kafka_sink(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of ``value`` messages (no key) to a Kafka topic."""
    (
        kafka_messages(df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_messages(df: DataFrame, topic_path: str) -> None:
    """Publish a batch of messages to a topic kept as a folder of Parquet files.

    Stands in for a broker when none is available: each call adds new files,
    which a file stream on ``topic_path`` reads as new micro-batches.
    """
    df.write.mode("append").parquet(topic_path)
