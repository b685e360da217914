"""Wide per-tenant tables: row-local pivot, upsert, fact and bridge projections, long form.

The pivot is row-local: after the latest-version step each award's answers sit in one map by
field id, so a field's column is a look into that map plus a cast.  No exchange is needed, unlike
``explode`` followed by ``groupBy().pivot()``.  A tenant's whole row is one ``select``.

Tables have many columns, so expressions are built once for each column type, not for each column:
the columns of a type are handled as one array and then taken from it by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from ..config import AWARD, ProductSpec
from ..functions import json as J
from ..functions.casts import SPARK_TYPES, cast_value, spark_type, value_json
from ..functions.keys import concat_key
from .header import header_columns


@dataclass(frozen=True)
class FieldColumn:
    """One dynamic column of a tenant table."""

    name: str  # column name as stored (the normalised field id, case kept)
    raw_id: str | None  # raw form id whose answers fill it; None for columns outside the catalog
    type: str  # stored column type
    comment: str | None = None
    is_bridge: bool = False
    sqlized_id: str | None = None  # the field's normalised id; the stored name may differ in case

    @property
    def key_name(self) -> str:
        """What group keys hash: the same for a table deployed earlier and one built anew."""
        return self.sqlized_id or self.name


def element_array(doc: Column, spec: ProductSpec = AWARD) -> Column:
    """The object items of a document's elements as array<struct<id, answer>>."""
    objects = F.filter(J.object_items(doc, spec.elements_key, "id: variant, answer: variant"), lambda e: e.isNotNull())
    return F.transform(objects, lambda e: F.struct(J.string_only(e["id"]).alias("id"), e["answer"].alias("answer")))


def with_answers(documents: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """``documents`` with ``_answers``: a map from each element id of ``doc`` to all answers given under it.

    A row's elements are grouped once, so its many columns need not search them one by one.
    """
    listed = documents.withColumn("_e", element_array(F.col("doc"), spec))
    ids = F.array_distinct(F.filter(F.transform("_e", lambda e: e["id"]), lambda i: i.isNotNull()))
    answers = F.transform(ids, lambda i: F.transform(F.filter("_e", lambda e: e["id"] == i), lambda e: e["answer"]))
    return listed.withColumn("_answers", F.map_from_arrays(ids, answers)).drop("_e")


def field_value(answers: Column, raw_id: str, type_name: str) -> Column:
    """Greatest cast answer among those under exactly ``raw_id`` in a map of :func:`with_answers`."""
    return greatest_answer(F.try_element_at(answers, F.lit(raw_id)), type_name)


def greatest_answer(given: Column, type_name: str) -> Column:
    """Greatest cast answer in an array of answers; NULL without one."""
    t = spark_type(type_name)
    if t == "variant":
        texts = F.transform(given, lambda a: F.when(~F.is_variant_null(a), F.to_json(a)))
        return F.parse_json(F.array_max(texts))
    return F.array_max(F.transform(given, lambda a: cast_value(a, t)))


def _meta(comment: str | None) -> dict:
    return {"comment": comment} if comment is not None else {}


def laid_out(df: DataFrame, columns: list[tuple[str, str | None]]) -> DataFrame:
    """``df`` with its columns, in order, named and commented as in ``columns``."""
    fields = [StructField(n, f.dataType, True, _meta(c)) for (n, c), f in zip(columns, df.schema.fields, strict=True)]
    return df.toDF(*[n for n, _ in columns]).to(StructType(fields))


def _greatest_answers(ids: list[str], t: str) -> Column:
    """The greatest cast answer for each of ``ids``, in their order."""
    return F.transform(F.array(*map(F.lit, ids)), lambda i: greatest_answer(F.try_element_at("_answers", i), t))


def _stored_columns(columns: list[FieldColumn], spec: ProductSpec) -> list[tuple[str, str | None]]:
    return [*[(n, None) for n in spec.common_names], *[(c.name, c.comment) for c in columns]]


def merge_source(
    current: DataFrame, columns: list[FieldColumn], spec: ProductSpec = AWARD, empty_forms: bool = False
) -> DataFrame:
    """One wide row per current award with elements: common columns, then one per field.

    With ``empty_forms``, awards without elements are taken too, with NULL in every field.
    """
    taken = current if empty_forms else current.filter(F.col("element_count") > 0)
    src = with_answers(taken.select("doc"), spec)
    ids: dict[str, list[str]] = {}
    places = []
    for c in columns:
        t = spark_type(c.type)
        if c.raw_id is None:
            places.append(f"cast(null as {t})")
        else:
            own = ids.setdefault(t, [])
            places.append(f"_of_type_{list(ids).index(t)}[{len(own)}]")
            own.append(c.raw_id)
    values = [_greatest_answers(own, t).alias(f"_of_type_{k}") for k, (t, own) in enumerate(ids.items())]
    wide = src.select(*header_columns(F.col("doc"), spec), *values).filter(F.col(spec.id_column).isNotNull())
    return laid_out(wide.selectExpr(*spec.common_names, *places), _stored_columns(columns, spec))


def upsert(target: DataFrame | None, source: DataFrame, columns: list[FieldColumn], spec: ProductSpec = AWARD) -> DataFrame:
    """Merge ``source`` into ``target`` by award id.

    Matched rows take every common column and every column the source carries (NULLs
    included); columns the source does not carry keep the stored values; unmatched target rows
    stay; new awards are inserted.  Output columns: common, then ``columns`` in order.
    """
    types = [*spec.common_types.items(), *[(c.name, spark_type(c.type)) for c in columns]]
    given = {n: f"s{i}" for i, n in enumerate(source.columns)}
    rows = source.toDF(*given.values())
    if target is None:
        return laid_out(rows.selectExpr(*[f"cast({given.get(n, 'null')} as {t})" for n, t in types]), _stored_columns(columns, spec))
    kept = {n.lower(): f"t{i}" for i, n in enumerate(target.columns)}
    both = target.toDF(*kept.values()).join(
        rows.withColumn("present", F.lit(True)), F.expr(f"{kept[spec.id_column]} = {given[spec.id_column]}"), "full_outer"
    )
    values = []
    for n, t in types:
        old = kept.get(n.lower(), "null")
        values.append(f"cast({f'if(present, {given[n]}, {old})' if n in given else old} as {t})")
    return laid_out(both.selectExpr(*values), _stored_columns(columns, spec))


def fact_projection(
    inter: DataFrame, columns: list[FieldColumn], spec: ProductSpec = AWARD, keys_from_values: bool = False
) -> DataFrame:
    """The fact table: key, common columns, a group key per bridge field, then plain fields.

    Group keys hash the field's name, which joins them to the bridge tables, or with
    ``keys_from_values`` the field's stored value, which gives equal values of an award equal keys.
    """
    bridges = [c for c in columns if c.is_bridge and c.raw_id is not None]
    plain = [c for c in columns if not c.is_bridge and c.raw_id is not None]
    if keys_from_values:
        # As text: a string's content, else the value's JSON text; NULL for NULL and JSON null.
        values = [F.col(c.name) for c in bridges]
        hashed = [v if isinstance(inter.schema[c.name].dataType, VariantType) else v.cast("variant") for v, c in zip(values, bridges)]
    else:
        hashed = [F.lit(c.key_name) for c in bridges]
    keys = F.transform(
        F.array(*hashed), lambda x: concat_key("tenant_id", spec.id_column, J.text(x) if keys_from_values else x)
    )
    taken = inter.select(*spec.common_names, *[c.name for c in plain], *([keys.alias("_keys")] if bridges else []))
    common, fields = ([f"c{i}" for i in r] for r in (range(len(spec.common)), range(len(spec.common), len(spec.common) + len(plain))))
    placed = taken.toDF(*common, *fields, *["_keys"][: len(bridges)])
    named = [*[(n, None) for n in spec.common_names], *[(f"{c.name}_group_key", c.comment) for c in bridges], *[(c.name, c.comment) for c in plain]]
    return laid_out(placed.selectExpr(*common, *[f"_keys[{i}]" for i in range(len(bridges))], *fields), named)


# Items (text, json) of an array value, or a scalar as the only one; of equal texts the first, no nulls.
# An award's value is one row, so no shuffle is needed to find repeated items.
DISTINCT_ITEMS = """
    aggregate(
        transform(
            filter(coalesce(try_variant_get(value, '$', 'array<variant>'), array(value)), x -> not is_variant_null(x)),
            x -> struct(try_variant_get(x, '$', 'string') as text, to_json(x) as json)
        ),
        cast(array() as array<struct<text: string, json: string>>),
        (kept, x) -> if(exists(kept, y -> y.text = x.text), kept, array_append(kept, x))
    )
"""


def bridge_rows(inter: DataFrame, column: FieldColumn, spec: ProductSpec = AWARD) -> DataFrame:
    """Rows of one bridge table: one per distinct non-null item of an array, one per scalar."""
    # A bridge field whose deployed column kept a scalar type is read as a variant too.
    given = inter.select("tenant_id", spec.id_column, column.name, F.lit(column.key_name)).toDF("tenant", "award", "value", "field")
    items = given.where("value is not null").selectExpr("tenant", "award", "cast(value as variant) as value", "field")
    rows = items.selectExpr("tenant", "award", "field", f"explode({DISTINCT_ITEMS}) as item").selectExpr(
        "sha2(concat(tenant, award, field), 256)", "item.json", "sha2(concat(tenant, award, item.text), 256)", "award"
    )
    named = [(f"{column.name}_value", None), (f"{spec.bridge_table(column.name)}_key", None), ("_award_id", None)]
    return laid_out(rows, [(f"{column.name}_group_key", column.comment), *named])


def typed_arrays(wide: DataFrame, types: dict[str, str], key: str = "award_id") -> DataFrame:
    """Each row's values as one array per column type, the same columns for any table: (award_id, names, of_0, of_1...).

    ``names`` holds the lower-case column names in the order of all these values.
    """
    placed = wide.select(key, *types).toDF("award_id", *[f"c{i}" for i in range(len(types))])
    of_type = {t: [i for i, own in enumerate(types.values()) if spark_type(own) == t] for t in sorted(SPARK_TYPES)}
    listed = [*types]
    names = F.array(*[F.lit(listed[i].lower()) for own in of_type.values() for i in own]).cast("array<string>")
    arrays = [f"cast(array({', '.join(f'c{i}' for i in own)}) as array<{t}>) as of_{k}" for k, (t, own) in enumerate(of_type.items())]
    return placed.withColumn("names", names).selectExpr("award_id", "names", *arrays)


def listed_values(arrays: DataFrame) -> DataFrame:
    """One row per non-NULL value of :func:`typed_arrays`, with any further columns of its rows."""
    def texts_of(values: str, t: str) -> Column:
        return F.transform(values, lambda v: value_json(v, t))

    texts = F.concat(*[texts_of(f"of_{k}", t) for k, t in enumerate(sorted(SPARK_TYPES))])
    named = F.zip_with("names", texts, lambda n, v: F.struct(n.alias("column_name"), v.alias("value_json")))
    others = [c for c in arrays.columns if c != "names" and not c.startswith("of_")]
    return arrays.select(*others, F.explode(named).alias("c")).select(*others, "c.*").filter(F.col("value_json").isNotNull())


def long_form(wide: DataFrame, types: dict[str, str], key: str = "award_id") -> DataFrame:
    """One row per non-NULL cell: (key, lower-case column name, JSON text of the value)."""
    return listed_values(typed_arrays(wide, types, key))


def common_long(current: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Long form of the common columns of each current award's winning version."""
    wide = current.select(*header_columns(F.col("doc"), spec))
    return long_form(wide, spec.common_types, key=spec.id_column)
