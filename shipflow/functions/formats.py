"""Text formats for ids, times, headline cards and JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.schema import EVENT_COLUMNS, NUMERIC_EVENT_COLUMNS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CURRENCY_SIGN = "₹"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(prefix: str, number: Column | str) -> Column:
    """``prefix`` followed by the number in plain digits; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(number).cast(T.LongType()).cast(T.StringType()))


def whole_second_text(ts: Column | str) -> Column:
    """A timestamp cut (not rounded) to whole seconds, as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(F.date_trunc("second", _col(ts)), TIME_FORMAT)


def _number_text(x: Column, decimals: int) -> Column:
    """Comma-grouped number with a fixed count of decimals; NaN and infinities as Python prints them."""
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.format_number(x, decimals))
    )


def count_text(x: Column | str) -> Column:
    """A count with comma thousands separators: 1,234."""
    return F.format_number(_col(x).cast(T.LongType()), 0)


def money_text(x: Column | str) -> Column:
    """Currency sign, comma separators, two decimals: ₹1,234.50."""
    return F.concat(F.lit(CURRENCY_SIGN), _number_text(_col(x).cast(T.DoubleType()), 2))


def weight_text(x: Column | str) -> Column:
    """Weight with comma separators and two decimals, in kilograms: 242.10 kg."""
    return F.concat(_number_text(_col(x).cast(T.DoubleType()), 2), F.lit(" kg"))


def window_label(start: Column | str = "window_start", end: Column | str = "window_end") -> Column:
    """'HH:mm:ss - HH:mm:ss' from the time part of two bound texts."""
    return F.concat(F.substring(_col(start), 12, 8), F.lit(" - "), F.substring(_col(end), 12, 8))


def encode_event_json(columns: tuple[str, ...] = EVENT_COLUMNS) -> Column:
    """One JSON object text holding every event field, NULL written as null.

    Doubles are JSON numbers; a non-finite double is written as the bare token
    (NaN, Infinity) that the permissive JSON reader accepts back.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    for name in NUMERIC_EVENT_COLUMNS:
        if name in columns:
            text = F.regexp_replace(
                text, f'"{name}":"(NaN|Infinity|-Infinity)"', f'"{name}":$1'
            )
    return text
