"""Clean events from raw messages: one spelling per value, readable numbers and times, no repeats.

Also what builds on them: the bills of delivered shipments, and one event history over several sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import event_time, json_object, price
from shipflow.schema import EVENT_COLUMNS, STAGES

PRIORITIES = ("High", "Medium", "Low")
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# How the JSON reader gives the bare words for infinity when asked for text.
BARE_INFINITY = ('"Infinity"', '"+Infinity"', '"INF"', '"+INF"')
DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"

CLEAN_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType(), True)]
    + [
        T.StructField(name, T.DoubleType() if name in ("weight", "revenue") else T.StringType(), True)
        for name in EVENT_COLUMNS
        if name != "timestamp"
    ]
    + [T.StructField("event_time", T.TimestampType(), True)]
)
CLEAN_FIELDS = tuple(name for name in CLEAN_SCHEMA.fieldNames() if name != "message_id")


def _field(name: str) -> Column:
    """The value under the key ``name``, or else under the same key in another case."""
    other = F.filter(F.map_entries("fields"), lambda entry: F.lower(entry["key"]) == name)
    return F.when(F.map_contains_key("fields", name), F.col("fields")[name]).otherwise(
        F.try_element_at(other, F.lit(-1))["value"])


def _positive_number(text: Column) -> Column:
    number = F.when(text.rlike(JSON_NUMBER), text.try_cast(T.DoubleType())).when(
        text.isin(*BARE_INFINITY), F.lit(float("inf")))
    return F.when(number > 0, number)


def _known(text: Column, names: tuple[str, ...]) -> Column:
    """The one of ``names`` that equals the text but for case and outer spaces, else NULL."""
    return F.coalesce(*[F.when(F.lower(F.trim(text)) == name.lower(), F.lit(name)) for name in names])


def _any_event_time(text: Column) -> Column:
    day_first = F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm:ss")))
    return F.coalesce(event_time(text), day_first)


def readable_events(messages: DataFrame) -> DataFrame:
    """Each message's fields as far as they can be read, and ``usable``: it has an id, a stage and a time.

    Keys match in any case, numbers may stand in quotes, and times may be written day first. Weights and
    revenues that are not above zero are NULL. Cities keep their own spelling. ``value`` stays with unusable messages only.
    """
    # The map is a column of its own first, so that each payload is parsed once.
    parsed = messages.select(
        "message_id", "value", json_object("value", T.MapType(T.StringType(), T.StringType())).alias("fields"))
    text = parsed.select("message_id", "value", *[_field(name).alias(name) for name in EVENT_COLUMNS])
    events = text.select(
        "message_id",
        "shipment_id",
        F.trim("origin").alias("origin"),
        F.trim("destination").alias("destination"),
        "vehicle_id",
        _positive_number(F.col("weight")).alias("weight"),
        _known(F.col("priority"), PRIORITIES).alias("priority"),
        _positive_number(F.col("revenue")).alias("revenue"),
        _known(F.col("status"), STAGES).alias("status"),
        _any_event_time(F.col("timestamp")).alias("event_time"),
        "value",
    )
    usable = F.col("shipment_id").isNotNull() & F.col("status").isNotNull() & F.col("event_time").isNotNull()
    return events.withColumn("usable", usable).withColumn("value", F.when(~F.col("usable"), F.col("value")))


def rare_spellings(events: DataFrame) -> DataFrame:
    """City spellings to replace: (``city``, ``usual``), where ``usual`` is the most frequent one but for case.

    Both city columns count; of equally frequent spellings the least is the usual one.
    """
    counts = events.select(F.explode(F.array("origin", "destination")).alias("city")).where(
        "city is not null").groupBy("city").agg(F.count("*").alias("n"))
    # The window covers the spellings of one city, not its events.
    by_city = Window.partitionBy(F.lower("city")).orderBy(F.desc("n"), F.asc("city"))
    return counts.select("city", F.first("city").over(by_city).alias("usual")).where("city <> usual")


def distinct_clean_events(events: DataFrame, spellings: DataFrame) -> DataFrame:
    """Usable events with usual city names; of events equal in every field the first message stays."""
    out = events.where("usable")
    for name in ("origin", "destination"):
        usual = spellings.select(F.col("city").alias(name), "usual")
        out = out.join(usual, name, "left").withColumn(name, F.coalesce("usual", name)).drop("usual")
    return out.groupBy(*CLEAN_FIELDS).agg(F.min("message_id").alias("message_id")).select(*CLEAN_SCHEMA.fieldNames())


def delivery_bills(events: DataFrame) -> DataFrame:
    """One row per delivered shipment of clean events: its first delivery, usual weight and priority, and amount.

    The usual value is the one that most events carry, the least of several; infinite weights don't count.
    A shipment without a weight has no amount. Values are counted before one is chosen, so a
    shipment with very many events needs no more memory than another.
    """
    delivered = F.min(F.when(F.col("status") == STAGES[-1], F.col("event_time")))
    weight = F.when(F.col("weight") < float("inf"), F.col("weight")).alias("weight")
    counts = events.select("shipment_id", weight, "priority", "status", "event_time").groupingSets(
        [[F.col("shipment_id"), F.col("weight")], [F.col("shipment_id"), F.col("priority")]],
        "shipment_id", "weight", "priority",
    ).agg(F.count("*").alias("n"), delivered.alias("delivered_time"))

    def usual(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct(-F.col("n"), F.col(name).alias("value"))))["value"].alias(name)

    return (
        counts.groupBy("shipment_id")
        .agg(F.min("delivered_time").alias("delivered_time"), usual("weight"), usual("priority"))
        .where("delivered_time is not null")
        .withColumn("amount", price("weight", "priority"))
    )


def merge_sources(**sources: DataFrame) -> DataFrame:
    """One row per distinct event over all sources, with how often each source holds it as ``<source>_copies``.

    Events are equal when all nine fields are, NULL and NaN included; events without any field are left out.
    Copies are counted on the map side, so a much repeated event is no hot spot.
    """
    marked = [
        events.select(*EVENT_COLUMNS, *[F.lit(int(name == other)).alias(other) for other in sources])
        for name, events in sources.items()
    ]
    return (
        reduce(DataFrame.unionByName, marked)
        .where(F.coalesce(*[F.col(c).cast(T.StringType()) for c in EVENT_COLUMNS]).isNotNull())
        .groupBy(*EVENT_COLUMNS)
        .agg(*[F.sum(name).alias(f"{name}_copies") for name in sources])
    )
