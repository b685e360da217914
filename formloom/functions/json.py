"""Column functions over parsed JSON (VariantType) values.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# updateDate-style text: date, 'T' or one space, time, optional fraction, optional offset.
_ISO_TS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_DECIMAL_TEXT = r"^-?\d+(\.\d+)?$"


def get(doc: Column | str, key: str) -> Column:
    """The value under a top-level key as a variant; SQL NULL when the key is missing."""
    return F.variant_get(_col(doc), _path(key), "variant")


def _path(key: str) -> str:
    return f"$.{key}" if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"


def kind(v: Column | str) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null."""
    v = _col(v)
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def is_string(v: Column | str) -> Column:
    return F.coalesce(F.schema_of_variant(_col(v)) == "STRING", F.lit(False))


def is_json_null(v: Column | str) -> Column:
    """True for a JSON null, false for any other value, NULL for a missing value."""
    return F.is_variant_null(_col(v))


def text(v: Column | str) -> Column:
    """A JSON string's content, else the JSON text of the value; NULL for JSON null or missing."""
    v = _col(v)
    return F.when(F.is_variant_null(v), F.lit(None)).otherwise(F.try_variant_get(v, "$", "string"))


def string_only(v: Column | str) -> Column:
    """A JSON string's content; NULL for every other value."""
    v = _col(v)
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def json_text(v: Column | str) -> Column:
    """Canonical JSON text of a variant (object keys sorted); NULL only for a missing value."""
    return F.to_json(_col(v))


def nonempty_string(v: Column | str) -> Column:
    """A JSON string with at least one character, else NULL."""
    s = string_only(v)
    return F.when(F.length(s) > 0, s)


def array_items(v: Column | str) -> Column:
    """The items of a JSON array as array<variant>; NULL when the value is not an array."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def array_size(doc: Column | str, key: str) -> Column:
    """Number of items of the array under a top-level key; NULL when it is missing or not an array.

    Items are read as booleans, most of them NULL, since a variant for each item would be copied.
    """
    items = F.try_variant_get(_col(doc), _path(key), "array<boolean>")
    return F.when(items.isNotNull(), F.size(items))


def iso_timestamp(v: Column | str) -> Column:
    """Read a JSON string holding ISO-8601 date-time text as timestamp_ntz.

    The offset is dropped and the wall time kept; fractions are truncated to microseconds.
    Any other value, or text that does not name a real date and time, gives NULL.
    """
    t = string_only(v)
    ok = t.rlike(_ISO_TS)
    frac = F.regexp_extract(t, _ISO_TS, 3)
    wall = F.concat(
        F.regexp_extract(t, _ISO_TS, 1), F.lit(" "), F.regexp_extract(t, _ISO_TS, 2), F.substring(frac, 1, 7)
    )
    return F.when(ok, wall.try_cast("timestamp_ntz"))


def version_number(v: Column | str) -> Column:
    """A JSON number, or a string holding a plain decimal number, as double; else NULL."""
    v = _col(v)
    s = F.schema_of_variant(v)
    as_text = string_only(v)
    number = ~(s.isin("STRING", "BOOLEAN", "VOID") | s.startswith("OBJECT") | s.startswith("ARRAY"))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(number, F.try_variant_get(v, "$", "double"))
        .when(as_text.rlike(_DECIMAL_TEXT), as_text.cast("double"))
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def object_items(doc: Column | str, key: str, fields: str) -> Column:
    """The array under a top-level key with each object as a struct of ``fields``, any other item as NULL.

    One pass reads all fields.  An item taken as a variant of its own carries the key names of the
    whole document, and each look into it copies them again.
    """
    return F.try_variant_get(_col(doc), _path(key), f"array<struct<{fields}>>")


def marked_parse(raw: Column | str, mark: Column | str) -> Column:
    """Parse JSON text as the first item of an array that ends with ``mark``; see :func:`whole_value`."""
    return F.try_parse_json(F.concat(F.lit("["), _col(raw), F.lit(',"'), _col(mark), F.lit('"]')))


def whole_value(marked: Column | str, mark: Column | str) -> Column:
    """The value in the result of :func:`marked_parse`, if the text held exactly one value, else NULL.

    Spark's parser stops after the first complete value, so '{"a":1} x' or '1 2' would pass.  With
    a mark behind it that the text cannot contain, such as the text's own hash, anything after
    the first value moves or hides the mark.
    """
    marked = _col(marked)
    alone = F.try_variant_get(marked, "$[1]", "string").eqNullSafe(_col(mark)) & F.variant_get(marked, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(marked, "$[0]", "variant"))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-item generator.

    Catalyst may copy a projected expression into every filter pushed below the projection;
    it never pushes a filter below a generator, so the expression runs once per row.
    """
    return F.explode(F.array(expr))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
