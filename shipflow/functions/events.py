"""Parsing of message payloads, event times and stage names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.schema import EVENT_SCHEMA, STAGES

# Closes the object that a payload is wrapped in, to tell whether the payload was whole.
END_OF_PAYLOAD = "end_of_payload"

# ISO-8601 date or date-time: a date, optionally followed by 'T' or a space and a
# time with optional fraction, optionally ending in 'Z' or a numeric offset.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes decoded as UTF-8 text."""
    return _col(value).cast(T.StringType())


def json_object(value: Column | str, data_type: T.StructType | T.MapType) -> Column:
    """A binary or text JSON object read as ``data_type``; anything else gives NULL.

    The JSON reader ignores what follows an object. The text is therefore read as a field of an
    object around it, whose last field is only found if the text held one object and no more. That field is
    the index 0 of a one-element array, so no branch keeps the parse from being shared by all columns.
    """
    text = F.concat(F.lit('{"payload":'), payload_text(value), F.lit(f',"{END_OF_PAYLOAD}":0}}'))
    schema = T.StructType([T.StructField("payload", data_type), T.StructField(END_OF_PAYLOAD, T.IntegerType())])
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.get(F.array(parsed["payload"]), parsed[END_OF_PAYLOAD])


def parsed_fields(value: Column | str = "value", schema: T.StructType = EVENT_SCHEMA) -> list[Column]:
    """The fields of a binary or text JSON payload, typed and named as in ``schema``.

    Text that is not a JSON object gives NULLs, and a field of the wrong type is NULL while the others are
    kept. A number field given as quoted text is NULL, "NaN" and "Infinity" included; the bare words are numbers.
    """
    event = json_object(value, schema)
    fields = []
    for field in schema.fields:
        c = event[field.name]
        if isinstance(field.dataType, T.DoubleType):
            # The reader takes "NaN" in quotes for the number, so the text of such rows is looked at.
            quoted = payload_text(value).rlike(rf'"{field.name}"\s*:\s*"')
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.when(~quoted, c)).otherwise(c)
        fields.append(c.alias(field.name))
    return fields


def event_time(text: Column | str = "timestamp") -> Column:
    """Read event-time text as a UTC timestamp; anything not ISO-8601 gives NULL.

    ``try_cast`` never raises, and the pattern keeps out forms that a cast
    would otherwise accept but that are not a date or date-time, such as a bare
    year.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), c.try_cast(T.TimestampType()))


def stage_name(idx: Column | str) -> Column:
    """Stage name for a zero-based stage number; NULL when out of range."""
    names = F.array(*[F.lit(s) for s in STAGES])
    return F.get(names, _col(idx).cast(T.IntegerType()))


def stage_position(status: Column | str) -> Column:
    """Zero-based stage number of a status that equals a stage name exactly, else NULL."""
    names = F.array(*[F.lit(s) for s in STAGES])
    pos = F.array_position(names, _col(status))
    return F.when(pos > 0, (pos - 1).cast(T.IntegerType()))
