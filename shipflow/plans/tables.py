"""Jobs on stored tables: typed reads, audits, SQL export, compaction, snapshot
rebuilds and the dashboard refresh."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import event_time
from shipflow.operators import metrics, reports
from shipflow.plans.inputs import log
from shipflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, RESULT_SCHEMAS
from shipflow.session import checkpoint_root, configure, new_work_dir
from shipflow.sources.sinks import jdbc_sink, read_jdbc, snapshot_batch
from shipflow.sources.tables import read_result_table as read_typed
from shipflow.sources.tables import table_path

INPUT_TABLES = ("shipment_messages", "shipment_log", "shipment_records", "stage_catalog")


def read_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event log read whole with its declared nine-column schema."""
    configure(spark)
    return read_typed(spark, table_path(data_dir, "shipment_log"), EVENT_SCHEMA)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and row count of each input table of the folder."""
    configure(spark)
    return reports.table_audit(spark, {name: table_path(data_dir, name) for name in INPUT_TABLES})


def derby_url(folder: str, name: str = "shipments") -> str:
    """JDBC URL of an embedded Derby database in local ``folder``, created on first use."""
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    if "://" in folder:
        raise ValueError("an embedded Derby database needs a local folder; pass a JDBC url instead")
    return f"jdbc:derby:{folder}/{name};create=true"


def write_log_to_sql(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "shipments", buckets: int = 32
) -> DataFrame:
    """Write the event log to a SQL table in replace mode and read it back with ``buckets`` tasks.

    Without ``url`` the database is an embedded Derby database in a fresh work
    folder. Only this process can open it, so a cluster needs a ``url``.
    """
    events = log(spark, data_dir)
    if not url and not spark.sparkContext.master.startswith("local"):
        raise ValueError("on a cluster, pass the JDBC url of a database that every executor reaches")
    url = url or derby_url(new_work_dir(spark, "sql"))
    jdbc_sink(events, url, table, mode="overwrite", buckets=buckets)
    return read_jdbc(spark, url, table, EVENT_SCHEMA, buckets=buckets)


COMPACT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])


def compact_log(events: DataFrame, target: str, files: int | None = None) -> None:
    """Rewrite the log without exact duplicate rows, partitioned by UTC event date.

    The whole output is replaced. Duplicates are removed by a hash aggregate
    whose map-side step collapses repeated rows before the shuffle. Rows are then
    range-partitioned on (date, row hash): a busy day is split over several
    writer tasks and quiet days share one, so output files stay even in size
    and few in number.
    """
    distinct = events.dropDuplicates(list(EVENT_COLUMNS)).withColumn(
        "event_date", F.to_date(event_time("timestamp"))
    )
    n = files or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        distinct.repartitionByRange(n, "event_date", F.xxhash64(*EVENT_COLUMNS))
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(target)
    )


def compact_log_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log by event date and read the compacted table back."""
    events = log(spark, data_dir)
    target = f"{new_work_dir(spark, 'compact')}/shipments_by_date"
    compact_log(events, target)
    return spark.read.schema(COMPACT_SCHEMA).parquet(target).select(*COMPACT_SCHEMA.fieldNames())


def snapshot_frames(events: DataFrame) -> dict[str, DataFrame]:
    """The six aggregate tables computed in batch from an event log.

    The log is read twice: once for the windows, and once for partial sums that the other five
    are rolled up from. The sums are checkpointed, so each table starts from them.
    """
    checkpoint_root(events.sparkSession)
    partial = metrics.partial_measures(events).checkpoint()
    return {**metrics.roll_up(partial), "windowed_metrics": metrics.tumbling_metrics(events)}


def write_snapshots(events: DataFrame, out_root: str) -> dict[str, str]:
    """Recompute and replace the six aggregate tables under ``out_root``; empty results are not written."""
    paths = {}
    for name, frame in snapshot_frames(events).items():
        path = f"{out_root}/{name}"
        snapshot_batch(path)(frame.select(*RESULT_SCHEMAS[name].fieldNames()), 0)
        paths[name] = path
    return paths


def rebuild_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the six aggregate tables from the stored log in one batch; returns their audit."""
    events = log(spark, data_dir)
    out_root = f"{new_work_dir(spark, 'snapshots')}/tables"
    paths = write_snapshots(events, out_root)
    return reports.table_audit(spark, paths)


def read_results(spark: SparkSession, out_root: str, paths: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read all seven result tables under ``out_root``; a missing one reads as empty.

    ``paths`` overrides the location of single tables, such as an event log
    that is kept elsewhere.
    """
    where = {name: f"{out_root}/{name}" for name in RESULT_SCHEMAS}
    where.update(paths or {})
    return {name: read_typed(spark, where[name], schema) for name, schema in RESULT_SCHEMAS.items()}


def dashboard_panels(results: dict[str, DataFrame]) -> DataFrame:
    """Every dashboard element as rows of (panel, position, label, value).

    Panels: the four headline cards, the status chart (percent), the city bar
    chart (event count, smallest first), the High-priority ranking, the ten
    latest windows and the fifteen most recent events.
    """
    summary = reports.kpi_summary(results["kpis"], results["vehicle_metrics"])
    cards = reports.format_kpis(summary).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"), F.col(c).alias("value"))
                    for i, (label, c) in enumerate(
                        [
                            ("Active Shipments", "shipments_text"),
                            ("Total Revenue", "revenue_text"),
                            ("Avg Weight", "weight_text"),
                            ("Active Vehicles", "vehicles_text"),
                        ]
                    )
                ]
            )
        ).alias("p")
    ).select(F.lit("cards").alias("panel"), "p.*")
    status = reports.status_share(results["status_metrics"])
    status_rows = reports._positioned(status, [F.desc("count"), F.asc_nulls_last("status")]).select(
        F.lit("status_share").alias("panel"),
        "position",
        F.col("status").alias("label"),
        F.format_number("percent", 1).alias("value"),
    )
    cities = reports.cities_by_volume(results["city_metrics"]).select(
        F.lit("cities_by_volume").alias("panel"),
        "position",
        F.col("destination").alias("label"),
        F.col("shipment_count").cast(T.StringType()).alias("value"),
    )
    ranking = reports.high_priority_ranking(results["high_priority_metrics"]).select(
        F.lit("high_priority_ranking").alias("panel"),
        "position",
        F.col("destination").alias("label"),
        F.col("shipment_count").cast(T.StringType()).alias("value"),
    )
    windows = reports.window_rows_labelled(reports.latest_windows(results["windowed_metrics"], 10)).select(
        F.lit("latest_windows").alias("panel"),
        "position",
        F.concat_ws(" ", "window_time", F.coalesce("destination", F.lit(""))).alias("label"),
        F.col("shipment_count").cast(T.StringType()).alias("value"),
    )
    recent = reports.recent_events(results["shipments"], 15).select(
        F.lit("recent_events").alias("panel"),
        "position",
        F.concat_ws(" ", "timestamp", "shipment_id").alias("label"),
        F.col("status").alias("value"),
    )
    out = cards
    for part in (status_rows, cities, ranking, windows, recent):
        out = out.unionByName(part)
    return out.select(
        "panel", F.col("position").cast(T.IntegerType()).alias("position"), "label", "value"
    )


def refresh_dashboard(
    spark: SparkSession,
    out_root: str,
    render: Callable[[DataFrame], None],
    interval_seconds: float = 2.0,
    rounds: int | None = None,
) -> None:
    """Reread the seven result tables and hand fresh panels to ``render`` every interval."""
    done = 0
    while rounds is None or done < rounds:
        started = time.monotonic()
        render(dashboard_panels(read_results(spark, out_root)))
        done += 1
        if rounds is not None and done >= rounds:
            break
        time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six aggregate tables from the stored log, then one dashboard refresh over
    them, reading recent events from the stored log itself."""
    events = log(spark, data_dir)
    out_root = f"{new_work_dir(spark, 'dashboard')}/tables"
    write_snapshots(events, out_root)
    return dashboard_panels(read_results(spark, out_root, {"shipments": table_path(data_dir, "shipment_log")}))


