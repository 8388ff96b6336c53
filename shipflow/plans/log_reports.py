"""Batch reports over the stored event log (``shipment_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.operators import events as ev
from shipflow.operators import graph, lifecycle, metrics, models, quality, reports, shipments, sketches
from shipflow.plans.inputs import log, stage_catalog
from shipflow.session import configure_large_groups


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count, total revenue and mean weight over the whole log."""
    return metrics.overall_kpis(log(spark, data_dir))


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: event count, revenue and mean weight."""
    return metrics.city_metrics(log(spark, data_dir), "destination")


def origin_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin city: event count, revenue and mean weight."""
    return metrics.city_metrics(log(spark, data_dir), "origin")


def status_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per status text."""
    return metrics.status_metrics(log(spark, data_dir))


def vehicle_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per vehicle text."""
    return metrics.vehicle_event_counts(log(spark, data_dir))


def unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct vehicles, NULL counted once."""
    return metrics.unique_vehicles(log(spark, data_dir))


def high_priority_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: count and mean weight of exactly-'High' rows."""
    return metrics.high_priority_metrics(log(spark, data_dir))


def filter_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of priority 'High' (exact match)."""
    return ev.filter_priority(log(spark, data_dir), "High")


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with their parsed event time."""
    return ev.with_event_time(log(spark, data_dir))


def tumbling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and mean weight per 10-second window and destination."""
    return metrics.tumbling_metrics(log(spark, data_dir), "10 seconds", "destination")


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row encoded as a UTF-8 JSON message value."""
    return ev.encode_events(log(spark, data_dir))


def revenue_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose revenue breaks the price rule."""
    return quality.revenue_rule_violations(log(spark, data_dir))


def active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments not yet delivered, with their current stage."""
    return lifecycle.active_shipments(log(spark, data_dir))


def stuck_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active shipments idle for more than a day before the latest event."""
    return lifecycle.stuck_shipments(log(spark, data_dir), 24.0)


def stage_funnel_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shipments reaching each stage and their share of created shipments."""
    return lifecycle.stage_funnel(log(spark, data_dir), stage_catalog(spark, data_dir))


def delivered_share_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: distinct shipments and the percent delivered."""
    return lifecycle.delivered_share(log(spark, data_dir), "destination")


def shipment_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments whose fixed attributes disagree between events."""
    return quality.shipment_attribute_conflicts(log(spark, data_dir))


def status_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments whose event times contradict the stage order."""
    return lifecycle.status_order_violations(log(spark, data_dir))


def stage_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each stage to the next, summarised per stage pair."""
    return lifecycle.stage_transition_times(log(spark, data_dir))


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to delivery per delivered shipment."""
    return lifecycle.delivery_lead_time(log(spark, data_dir))


def shipment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shipment: its usual attributes and the time it reached each stage."""
    return shipments.shipment_facts(log(configure_large_groups(spark), data_dir))


def vehicle_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: the greatest total weight aboard at one moment, to find overloaded vehicles."""
    return shipments.vehicle_peak_load(log(configure_large_groups(spark), data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and day: shipments created, delivered and still open, to see where work piles up."""
    return shipments.daily_backlog(log(configure_large_groups(spark), data_dir))


def lane_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lane: delivered shipments, mean and 90th percentile hours from creation to delivery."""
    return lifecycle.lane_transit_times(log(spark, data_dir))


def stage_dwell_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and stage: mean and 90th percentile hours a shipment stays in the stage."""
    return lifecycle.stage_dwell_by_destination(log(spark, data_dir))


def stage_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transitions more than three standard deviations slower than the mean."""
    return lifecycle.stage_delay_anomalies(log(spark, data_dir), 3.0)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events, revenue, mean weight, distinct shipments and vehicles."""
    return metrics.daily_kpis(log(spark, data_dir))


def priority_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and priority: created shipments and their percent of the day."""
    return metrics.priority_mix_by_day(log(spark, data_dir))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per event day and its running total."""
    return metrics.cumulative_daily_revenue(log(spark, data_dir))


def lane_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin-destination lane: events, shipments, revenue and mean weight."""
    return metrics.lane_matrix(log(spark, data_dir))


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: events, shipments, destinations and active time span."""
    return metrics.vehicle_utilization(log(spark, data_dir))


def revenue_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per priority: events, revenue, mean weight and revenue share."""
    return metrics.revenue_by_priority(log(spark, data_dir))


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log column: rows, NULLs, NaNs, distinct values and all-NULL rows."""
    return quality.log_quality_profile(log(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status's percent of all log rows."""
    return reports.status_share(metrics.status_metrics(log(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Always one row of the four headline numbers, NULL shown as zero."""
    return metrics.headline_numbers(log(spark, data_dir))


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline cards as display text."""
    return reports.format_kpis(kpi_summary(spark, data_dir))


def cities_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations by event count, smallest first."""
    return reports.cities_by_volume(metrics.city_metrics(log(spark, data_dir)))


def high_priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations by High-priority event count, largest first."""
    return reports.high_priority_ranking(metrics.high_priority_metrics(log(spark, data_dir)))


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten window-and-city rows with the latest window end."""
    return reports.latest_windows(metrics.latest_tumbling_metrics(log(spark, data_dir), 10), 10)


def recent_windows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's recent-windows table: latest ten windows, labelled, with display names."""
    return reports.recent_windows_table(metrics.latest_tumbling_metrics(log(spark, data_dir), 10), 10)


def event_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's live event log: fifteen most recent events with display names."""
    return reports.event_log_table(log(spark, data_dir), 15)


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen log rows with the greatest timestamp text."""
    return reports.recent_events(log(spark, data_dir), 15)


def city_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities reachable from each city over observed lanes, with the fewest hops."""
    return graph.city_reachability(log(spark, data_dir))


def weight_quantiles_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile weight per destination."""
    return sketches.weight_quantiles(log(spark, data_dir), "destination")


def revenue_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price per kilogram per priority."""
    return models.revenue_rate_fit(log(spark, data_dir))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted hours to delivery for in-flight shipments, from a model trained on delivered ones."""
    return models.delivery_time_model(log(spark, data_dir))
