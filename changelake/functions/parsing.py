"""Column expressions that parse change envelopes and their text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Casts use ``try_cast`` (ANSI mode would otherwise abort a whole job on one bad value);
the data-quality rules then name the column that came out NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"

# Money is carried as DECIMAL(38,18) end to end: 20 integer and 18 fractional digits.
MONEY = "decimal(38,18)"

# Digits or a decimal point, optionally signed; what the sources call a decimal number.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Change operations and what the lake calls them.
OPERATION_NAMES = {"r": "INSERT", "c": "INSERT", "u": "UPDATE", "d": "DELETE"}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_string_map(c) -> Column:
    """JSON object text -> MAP<STRING,STRING>; JSON null values become NULL entries.

    Exact for objects whose values are JSON strings (the landing files).  Malformed
    text gives NULL.
    """
    return F.from_json(col_of(c), STRING_MAP)


def json_exact_map(c) -> Column:
    """JSON object text -> MAP<STRING,STRING> keeping every digit of unquoted numbers.

    ``from_json`` reads numbers through a double and rounds long decimals; the variant
    parser keeps them exact (it normalises ``2.0`` to ``2``, so compare typed values).
    """
    return F.try_parse_json(col_of(c)).try_cast(STRING_MAP)


def json_field_text(c, path: str) -> Column:
    """The JSON text of one field of a JSON document, or NULL (e.g. ``$.after``)."""
    return F.get_json_object(col_of(c), path)


def utc_timestamp(c) -> Column:
    """Timestamp text in UTC -> TIMESTAMP.

    Accepts ``2024-01-05 13:02:11.482Z``, ``2024-01-05 13:02:11.482+00`` and the same
    without a fraction (whole seconds).  Anything else gives NULL.
    """
    return col_of(c).try_cast("timestamp")


def epoch_millis_to_timestamp(c) -> Column:
    return F.timestamp_millis(col_of(c).cast("bigint"))


def bigint_from_text(c) -> Column:
    """Integer text that may carry a fraction, such as ``12.0`` -> 12."""
    return col_of(c).try_cast("decimal(38,6)").try_cast("bigint")


def int_from_text(c) -> Column:
    return col_of(c).try_cast("decimal(38,6)").try_cast("int")


def money_from_text(c) -> Column:
    """Exact decimal text -> DECIMAL(38,18), NULL when it is not a decimal number."""
    text = col_of(c)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast(MONEY))


def normalize_operation(op) -> Column:
    """r and c -> INSERT, u -> UPDATE, d -> DELETE; anything else passes through."""
    o = col_of(op)
    expr = F.when(o.isin("r", "c"), F.lit("INSERT"))
    expr = expr.when(o == "u", F.lit("UPDATE")).when(o == "d", F.lit("DELETE"))
    return expr.otherwise(o)


def change_image(op, before, after) -> Column:
    """The row image a change describes: ``after``, or ``before`` for a delete."""
    return F.when(col_of(op) == "d", col_of(before)).otherwise(col_of(after))


def stream_of_landing_file(file_name) -> Column:
    """``landing/<stream>/ts_year=.../part.json`` -> ``<stream>``.

    Also accepts the ``stream=<stream>`` folders a partitioned writer produces.
    """
    return F.regexp_extract(col_of(file_name), r"^landing/(?:stream=)?([^/]+)/", 1)


def last_topic_part(topic) -> Column:
    """``dbserver1.crypto.deposit`` -> ``deposit``."""
    return F.element_at(F.split(col_of(topic), r"\."), -1)


def strip_zone_suffix(c) -> Column:
    """Drop a trailing ``+00`` offset from business-time text."""
    return F.regexp_replace(col_of(c), r"\+00$", "")


def date_parts(ts) -> list[Column]:
    """Year, month and day of a timestamp as INT columns ts_year, ts_month, ts_day."""
    t = col_of(ts)
    return [F.year(t).alias("ts_year"), F.month(t).alias("ts_month"),
            F.dayofmonth(t).alias("ts_day")]

