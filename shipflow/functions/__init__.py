"""Column expressions: parsing, event time, pricing, stage names, text formats and
order-independent sums.

Every function here returns a ``Column`` built from Spark's own SQL functions, so
it runs inside whole-stage code generation and works on batch and streaming
DataFrames alike.
"""

from shipflow.functions.events import (
    event_time,
    json_object,
    parsed_fields,
    payload_text,
    stage_name,
    stage_position,
)
from shipflow.functions.formats import (
    encode_event_json,
    id_text,
    money_text,
    count_text,
    weight_text,
    whole_second_text,
    window_label,
)
from shipflow.functions.pricing import price

__all__ = [
    "count_text",
    "encode_event_json",
    "event_time",
    "id_text",
    "money_text",
    "json_object",
    "parsed_fields",
    "payload_text",
    "price",
    "stage_name",
    "stage_position",
    "weight_text",
    "whole_second_text",
    "window_label",
]
