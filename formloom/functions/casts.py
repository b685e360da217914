"""Casting form answers to column types.

A cast gives ``struct<value: T, failed: boolean>``.  JSON null and missing answers give a NULL
value and never fail; an answer that does not fit its type gives NULL and ``failed = true``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import json as J

_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
_TRUE = ["true", "t", "yes", "y", "1"]
_FALSE = ["false", "f", "no", "n", "0"]

SPARK_TYPES = {"string", "decimal(38,0)", "date", "boolean", "variant", "timestamp_ntz"}


def cast_value(answer: Column, type_name: str) -> Column:
    """The answer cast to ``type_name``; NULL when absent, JSON null or not castable."""
    t = type_name if type_name in SPARK_TYPES else "string"
    s = J.string_only(answer)
    if t == "string":
        return J.text(answer)
    if t == "variant":
        return F.when(~F.is_variant_null(answer), answer)
    if t == "decimal(38,0)":
        k = J.kind(answer)
        return (
            F.when(k == "number", F.try_variant_get(answer, "$", "decimal(38,0)"))
            .when(s.rlike(_PLAIN_DECIMAL), s.try_cast("decimal(38,0)"))
        )
    if t == "date":
        return F.when(s.rlike(_DATE_TEXT), F.substring(s, 1, 10).try_cast("date"))
    if t == "boolean":
        k = J.kind(answer)
        b = F.lower(F.regexp_replace(s, r"^[ \t\n\r]+|[ \t\n\r]+$", ""))
        return (
            F.when(k == "boolean", F.variant_get(answer, "$", "boolean"))
            .when(b.isin(*_TRUE), F.lit(True))
            .when(b.isin(*_FALSE), F.lit(False))
        )
    if t == "timestamp_ntz":
        return J.iso_timestamp(answer)
    raise ValueError(type_name)


def cast_failed(answer: Column, value: Column) -> Column:
    """True when a present, non-null answer produced no value."""
    return answer.isNotNull() & ~F.is_variant_null(answer) & value.isNull()


def spark_type(type_name: str) -> str:
    return type_name if type_name in SPARK_TYPES else "string"


def ordering_key(value: Column, type_name: str) -> Column:
    """A sortable stand-in for a typed value: variants order by their JSON text."""
    return F.to_json(value) if spark_type(type_name) == "variant" else value


def from_ordering_key(key: Column, type_name: str) -> Column:
    return F.parse_json(key) if spark_type(type_name) == "variant" else key


def value_json(value: Column, type_name: str) -> Column:
    """JSON text of a stored value: strings quoted, decimals and booleans literal, dates and
    timestamps as quoted ISO text, variants as JSON."""
    t = spark_type(type_name)
    if t in ("string", "date"):
        return F.to_json(value.cast("variant"))
    if t == "timestamp_ntz":
        frac = F.regexp_replace(F.date_format(value, ".SSSSSS"), r"\.?0+$", "")
        iso = F.concat(F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss"), frac)
        return F.to_json(iso.cast("variant"))
    if t == "variant":
        return F.to_json(value)
    return value.cast("string")
