"""Shipment lifecycle derived from status events: current stage, stage times,
transition durations, lead times, stuck and out-of-order shipments.

A status counts for a stage only when it equals the stage name exactly. Every
job groups by shipment id, whose groups are small; repeated rows are collapsed
by a partial aggregate before any per-shipment window, so a replayed batch that
repeats rows many times does not grow a window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import event_time, stage_name, stage_position
from shipflow.operators.percentiles import exact_percentile
from shipflow.schema import DELIVERED_IDX, STAGES
from shipflow.session import checkpoint_root

_MICROS = 1_000_000.0


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(_MICROS)


def current_stages(events: DataFrame) -> DataFrame:
    """Per shipment id: highest stage reached (``stage_idx``), latest event time and event count."""
    return (
        events.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(
            F.max(stage_position("status")).alias("stage_idx"),
            F.max(event_time("timestamp")).alias("last_event_time"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def active_shipments(events: DataFrame) -> DataFrame:
    """Shipments whose highest stage exists and is not Delivered, with that stage's name."""
    stages = (
        events.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.max(stage_position("status")).alias("stage_idx"))
    )
    return stages.where(F.col("stage_idx") < DELIVERED_IDX).select(
        "shipment_id", stage_name("stage_idx").alias("status")
    )


def stuck_shipments(events: DataFrame, idle_hours: float = 24.0) -> DataFrame:
    """Active shipments idle for more than ``idle_hours`` before the latest event time in the input.

    The latest time is read off the per-shipment table, which is checkpointed so that the log is
    scanned once. Rows without an id count there as one more group.
    """
    checkpoint_root(events.sparkSession)
    per_shipment = events.groupBy("shipment_id").agg(
        F.max(stage_position("status")).alias("stage_idx"), F.max(event_time("timestamp")).alias("last_event_time")
    ).checkpoint()
    as_of = per_shipment.select(F.max("last_event_time")).scalar()
    idle = (F.unix_micros(as_of) - F.unix_micros(F.col("last_event_time"))) / F.lit(_MICROS * 3600.0)
    return (
        per_shipment.where(F.col("shipment_id").isNotNull())
        .where((F.col("stage_idx") < DELIVERED_IDX) & F.col("last_event_time").isNotNull())
        .withColumn("hours_idle", idle)
        .where(F.col("hours_idle") > F.lit(float(idle_hours)))
        .select(
            "shipment_id",
            stage_name("stage_idx").alias("status"),
            "last_event_time",
            "hours_idle",
        )
    )


def stage_times(events: DataFrame) -> DataFrame:
    """Per shipment id: earliest readable event time of each stage, as columns ``t0`` to ``t4``."""
    pos = stage_position("status")
    t = event_time("timestamp")
    return (
        events.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(*[F.min(F.when(pos == k, t)).alias(f"t{k}") for k in range(len(STAGES))])
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """One row per shipment and stage k (0 to 3) with times for k and k+1: microseconds and
    seconds between them."""
    times = stage_times(events)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    (F.unix_micros(f"t{k + 1}") - F.unix_micros(f"t{k}")).alias("micros"),
                )
                for k in range(len(STAGES) - 1)
            ]
        )
    )
    return (
        times.select("shipment_id", pairs.alias("p"))
        .select(
            "shipment_id",
            F.col("p.k").alias("k"),
            F.col("p.micros").alias("micros"),
            (F.col("p.micros") / F.lit(_MICROS)).alias("seconds"),
        )
        .where(F.col("micros").isNotNull())
    )


def _stage_pairs(spark: SparkSession) -> DataFrame:
    """The four consecutive stage pairs; a fixed dimension of five stages."""
    rows = [(k, STAGES[k], STAGES[k + 1]) for k in range(len(STAGES) - 1)]
    return spark.createDataFrame(rows, "k int, from_status string, to_status string")


def stage_transition_times(events: DataFrame) -> DataFrame:
    """Per consecutive stage pair: shipments with both times, mean and max seconds between them."""
    # Whole microseconds are added as integers, so the mean does not depend on row order.
    summary = stage_transitions(events).groupBy("k").agg(
        F.count(F.lit(1)).alias("shipments"),
        (F.try_sum("micros").cast(T.DoubleType()) / F.count(F.lit(1)) / F.lit(_MICROS)).alias("avg_seconds"),
        (F.max("micros") / F.lit(_MICROS)).alias("max_seconds"),
    )
    pairs = _stage_pairs(events.sparkSession)
    return pairs.join(F.broadcast(summary), "k", "left").select(
        "from_status",
        "to_status",
        F.coalesce(F.col("shipments"), F.lit(0).cast(T.LongType())).alias("shipments"),
        "avg_seconds",
        "max_seconds",
    )


def delivery_lead_time(events: DataFrame) -> DataFrame:
    """Per shipment with both a creation and a delivery time: hours from one to the other."""
    last = len(STAGES) - 1
    return (
        stage_times(events)
        .where(F.col("t0").isNotNull() & F.col(f"t{last}").isNotNull())
        .select(
            "shipment_id",
            F.col("t0").alias("created_time"),
            F.col(f"t{last}").alias("delivered_time"),
            (_seconds_between(f"t{last}", "t0") / F.lit(3600.0)).alias("lead_hours"),
        )
    )


def _mean_and_p90_hours(durations: DataFrame, by: list[str]) -> DataFrame:
    """Per group: shipments, and the mean and exact 90th percentile of ``micros`` in hours."""
    hour = F.lit(3600 * _MICROS)
    return exact_percentile(durations, by, "micros", 0.9).select(
        *by, F.col("rows").alias("shipments"), (F.col("total") / F.col("rows") / hour).alias("mean_hours"),
        (F.col("percentile") / hour).alias("p90_hours"))


def lane_transit_times(events: DataFrame) -> DataFrame:
    """Per origin-destination lane: delivered shipments, mean and 90th percentile hours from creation to delivery.

    A shipment's lane is the one on its earliest creation event; of several, the least origin and
    then the least destination, NULL last.
    """
    created = events.where(F.col("status") == STAGES[0]).withColumn("t", event_time("timestamp")).where("t is not null")
    first = F.min(F.struct("t", F.isnull("origin").alias("a"), "origin", F.isnull("destination").alias("b"), "destination"))
    lanes = created.groupBy("shipment_id").agg(first.alias("first")).select("shipment_id", "first.origin", "first.destination")
    micros = F.unix_micros("delivered_time") - F.unix_micros("created_time")
    leads = delivery_lead_time(events).join(lanes, "shipment_id").select("origin", "destination", micros.alias("micros"))
    return _mean_and_p90_hours(leads, ["origin", "destination"])


def stage_dwell_by_destination(events: DataFrame) -> DataFrame:
    """Per destination and stage: shipments, mean and 90th percentile hours until the next stage.

    A shipment's destination is the one on the earliest event of the stage; of several, the
    least, NULL last. Negative times count, as stages may be logged out of order.
    """
    pos, t = stage_position("status"), event_time("timestamp")
    event = F.struct(t.alias("t"), F.isnull("destination").alias("unknown"), "destination")
    stages = events.where(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(
        *[F.min(F.when((pos == k) & t.isNotNull(), event)).alias(f"s{k}") for k in range(len(STAGES))])
    dwells = F.explode(F.array(*[
        F.struct(F.col(f"s{k}.destination").alias("destination"), F.lit(STAGES[k]).alias("status"),
                 (F.unix_micros(f"s{k + 1}.t") - F.unix_micros(f"s{k}.t")).alias("micros"))
        for k in range(len(STAGES) - 1)]))
    return _mean_and_p90_hours(stages.select(dwells.alias("d")).select("d.*"), ["destination", "status"])


def stage_delay_anomalies(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Transitions slower than mean + ``threshold`` population standard deviations of their stage pair.

    The narrow transition table feeds both the per-pair statistics and the
    comparison, so it is checkpointed to the shared checkpoint folder once
    rather than grouping the events by shipment twice.
    """
    checkpoint_root(events.sparkSession)
    transitions = stage_transitions(events).checkpoint()
    # At most four rows, one per stage pair.
    stats = transitions.groupBy("k").agg(
        F.avg("seconds").alias("mean"), F.stddev_pop("seconds").alias("std")
    )
    joined = transitions.join(F.broadcast(stats), "k")
    return joined.where(F.col("seconds") > F.col("mean") + F.lit(threshold) * F.col("std")).select(
        "shipment_id",
        stage_name("k").alias("from_status"),
        "seconds",
        F.try_divide(F.col("seconds") - F.col("mean"), F.col("std")).alias("z"),
    )


def stage_funnel(events: DataFrame, stage_catalog: DataFrame) -> DataFrame:
    """Distinct shipments reaching each catalogued stage and their percent of created shipments."""
    reached = (
        events.where(F.col("shipment_id").isNotNull())
        .groupBy("status")
        .agg(F.count_distinct("shipment_id").alias("shipments"))
    )
    funnel = stage_catalog.select("stage_idx", "status").join(reached, "status", "left").select(
        F.col("stage_idx").cast(T.IntegerType()).alias("stage_idx"),
        "status",
        F.coalesce(F.col("shipments"), F.lit(0).cast(T.LongType())).alias("shipments"),
    )
    # One row per catalogued stage, so this window covers five rows.
    created = F.max(F.when(F.col("stage_idx") == 0, F.col("shipments"))).over(Window.partitionBy())
    return funnel.withColumn(
        "pct_of_created",
        F.when(created > 0, F.lit(100.0) * F.col("shipments") / created),
    )


def delivered_share(events: DataFrame, by: str = "destination") -> DataFrame:
    """Per ``by`` value: distinct shipments and the percent of them with a Delivered event."""
    per_shipment = (
        events.where(F.col("shipment_id").isNotNull())
        .groupBy(by, "shipment_id")
        .agg(F.max((F.col("status") == F.lit(STAGES[DELIVERED_IDX])).cast(T.IntegerType())).alias("d"))
    )
    return per_shipment.groupBy(by).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum(F.coalesce(F.col("d"), F.lit(0))).cast(T.LongType()).alias("delivered"),
    ).withColumn("delivered_pct", F.lit(100.0) * F.col("delivered") / F.col("shipments"))


def status_order_violations(events: DataFrame) -> DataFrame:
    """Shipments with pairs of rows where an earlier stage carries a strictly later event time.

    Pairs are counted without being formed: rows are collapsed to distinct
    (shipment, stage, time) with a multiplicity, and for each one a window sums,
    per earlier stage, the rows with a later time.
    """
    distinct_rows = (
        events.where(F.col("shipment_id").isNotNull())
        .select("shipment_id", stage_position("status").alias("pos"), event_time("timestamp").alias("t"))
        .where(F.col("pos").isNotNull() & F.col("t").isNotNull())
        .groupBy("shipment_id", "pos", "t")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("neg_micros", -F.unix_micros("t"))
    )
    # Rows with a strictly later time come first in this order.
    later = Window.partitionBy("shipment_id").orderBy("neg_micros").rangeBetween(Window.unboundedPreceding, -1)
    earlier_stage_later_time = sum(
        F.when(F.col("pos") > F.lit(p), F.coalesce(F.sum(F.when(F.col("pos") == p, F.col("n"))).over(later), F.lit(0)))
        .otherwise(F.lit(0))
        for p in range(len(STAGES) - 1)
    )
    return (
        distinct_rows.withColumn("bad", F.col("n") * earlier_stage_later_time)
        .groupBy("shipment_id")
        .agg(F.sum("bad").cast(T.LongType()).alias("bad_pairs"))
        .where(F.col("bad_pairs") > 0)
    )
