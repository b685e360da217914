"""Version history of awards: ranks, consecutive-version differences, validity intervals.

Versions of an award are its distinct raw texts, ordered by the version ranking, least first.
One award id may hold a large share of all versions, so no task gets a whole award.  All versions
are sorted over ranges of (award, ranking) and stored; each range is a *chunk*.  Windows run inside
the chunks of an award, and what a chunk needs from those before or after it is one summary row each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..functions import json as J
from ..functions.arrays import array_difference
from ..session import stored
from .versions import distinct_versions, rank_asc, rank_desc
from .wide import element_array


def in_chunks(versions: DataFrame, chunks: int | None = None) -> DataFrame:
    """``versions`` with ``_chunk``: ranges of the order by award and ranking, stored once.

    Without ``chunks``, their number follows the session's shuffle partitions and the data's size.
    """
    order = [F.asc("award_id"), *rank_asc()]
    ranged = versions.repartitionByRange(chunks, *order) if chunks else versions.repartitionByRange(*order)
    return stored(ranged.withColumn("_chunk", F.spark_partition_id()), "versions")


def _from_other_chunks(rows: DataFrame, summary: Column, combine: Callable[[str], Column], later: bool = False) -> DataFrame:
    """``rows`` with ``_carried``: the ``summary`` of each earlier (or later) chunk of the award, combined."""
    nearest_last = F.desc("_chunk") if later else F.asc("_chunk")
    others = Window.partitionBy("award_id").orderBy(nearest_last).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("award_id", "_chunk").agg(summary.alias("_summary"))
    carried = chunks.withColumn("_carried", combine("_summary").over(others)).where("_carried IS NOT NULL").drop("_summary")
    return rows.join(carried, ["award_id", "_chunk"], "left")


def _inside(later: bool = False) -> Window:
    return Window.partitionBy("award_id", "_chunk").orderBy(*(rank_desc() if later else rank_asc()))


def with_neighbour(rows: DataFrame, columns: list[str], name: str, later: bool = False) -> DataFrame:
    """``rows`` with the struct ``name``: ``columns`` of the version before (or after), NULL if there is none."""
    value = F.struct(*columns)
    place = F.struct("version", "update_ts", "raw_sha256", value.alias("value"))
    edge = (F.min(place) if later else F.max(place))["value"]
    return (
        _from_other_chunks(rows, edge, F.last, later)
        .withColumn(name, F.coalesce(F.lag(value).over(_inside(later)), F.col("_carried")))
        .drop("_carried")
    )


def version_history(staged: DataFrame, chunks: int | None = None) -> DataFrame:
    """One row per distinct raw text with deliveries, load-time range, rank (1 = least) and latest flag."""
    return rank_versions(distinct_versions(staged), chunks)


def rank_versions(folded: DataFrame, chunks: int | None = None) -> DataFrame:
    """Rows of :func:`~formloom.operators.versions.distinct_versions` with their rank in the award and latest flag."""
    rows = with_neighbour(in_chunks(folded, chunks), ["raw_sha256"], "_next", later=True)
    rows = _from_other_chunks(rows, F.count(F.lit(1)), F.sum)
    return rows.select(
        "raw_sha256",
        "award_id",
        "tenant_id",
        "sqlized_tenant_id",
        "version",
        "update_ts",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_loaded",
        "last_loaded",
        (F.row_number().over(_inside()) + F.coalesce("_carried", F.lit(0))).cast("int").alias("rank"),
        F.col("_next").isNull().alias("is_latest"),
    )


def field_set_changes(staged: DataFrame, spec: ProductSpec = AWARD, chunks: int | None = None) -> DataFrame:
    """Ids gained and lost between consecutive versions, order and repeats kept."""
    ids = F.filter(F.transform(element_array(F.col("doc"), spec), lambda e: e["id"]), lambda x: x.isNotNull())
    listed = staged.withColumn("ids", F.coalesce(ids, F.array().cast("array<string>")))
    rows = in_chunks(distinct_versions(listed, keep=["ids"]), chunks)
    return with_neighbour(rows, ["raw_sha256", "ids"], "_prev").filter("_prev IS NOT NULL").select(
        "award_id",
        "raw_sha256",
        F.col("_prev.raw_sha256").alias("prev_raw_sha256"),
        "version",
        array_difference("_prev.ids", "ids").alias("gained"),
        array_difference("ids", "_prev.ids").alias("lost"),
    )


def _answer_texts(doc: Column, spec: ProductSpec) -> Column:
    """Answers of a document as array<struct<id, value>>; value is JSON text, NULL for a JSON null."""

    def answer(element: Column) -> Column:
        value = F.when(~F.is_variant_null(element["answer"]), F.to_json(element["answer"]))
        return F.struct(element["id"].alias("id"), value.alias("value"))

    answers = F.transform(F.filter(element_array(doc, spec), lambda e: e["id"].isNotNull()), answer)
    return F.coalesce(answers, F.array().cast("array<struct<id:string,value:string>>"))


def answer_changes(staged: DataFrame, spec: ProductSpec = AWARD, chunks: int | None = None) -> DataFrame:
    """Every id whose answer differs from the previous version's, compared as JSON values.

    Of an id that occurs twice in a document, the greatest answer counts.
    """
    answered = staged.withColumn("answers", F.sort_array(_answer_texts(F.col("doc"), spec)))
    last_of_id = F.filter("answers", lambda a, i: ~F.get("answers", i + 1)["id"].eqNullSafe(a["id"]))
    folded = distinct_versions(answered, keep=["answers"]).withColumn("answers", last_of_id)
    pairs = with_neighbour(in_chunks(folded, chunks), ["answers"], "_prev").filter("_prev IS NOT NULL")
    old, new = F.col("_prev.answers"), F.col("answers")
    changed = pairs.select("award_id", "raw_sha256", "update_ts", F.array_except(old, new).alias("o"), F.array_except(new, old).alias("n"))
    ids = F.array_union(F.transform("o", lambda a: a["id"]), F.transform("n", lambda a: a["id"]))

    def answer_of(answers: str) -> Column:
        return F.get(F.filter(answers, lambda a: a["id"] == F.col("form_id")), F.lit(0))["value"]

    both = changed.withColumn("form_id", F.explode(ids)).withColumns({"old_json": answer_of("o"), "new_json": answer_of("n")})
    # Object keys are sorted by the JSON writer, so equal JSON values have equal text.
    return both.filter(~F.col("old_json").eqNullSafe(F.col("new_json"))).select(
        "award_id", "raw_sha256", "form_id", "update_ts", "old_json", "new_json"
    )


def _status_versions(staged: DataFrame, spec: ProductSpec, chunks: int | None) -> DataFrame:
    """Distinct versions in chunks, with their status columns."""
    status = {c.name: J.text(J.get("doc", c.key)) for c in spec.common if c.name in ("status_key", "review_status")}
    return in_chunks(distinct_versions(staged.withColumns(status), keep=list(status)), chunks)


def header_history(staged: DataFrame, spec: ProductSpec = AWARD, chunks: int | None = None) -> DataFrame:
    """One row per version with its validity interval and current flag (slowly changing)."""
    return with_neighbour(_status_versions(staged, spec, chunks), ["update_ts"], "_next", later=True).select(
        "award_id",
        "raw_sha256",
        "tenant_id",
        "sqlized_tenant_id",
        "version",
        F.col("update_ts").alias("valid_from"),
        F.col("_next.update_ts").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        "status_key",
        "review_status",
    )


def status_transitions(staged: DataFrame, spec: ProductSpec = AWARD, chunks: int | None = None) -> DataFrame:
    """Counts of status changes between consecutive versions, per tenant of the later one."""
    pairs = with_neighbour(_status_versions(staged, spec, chunks), ["status_key"], "_prev").filter("_prev IS NOT NULL")
    changed = pairs.withColumn("from_status", F.col("_prev.status_key")).filter(~F.col("from_status").eqNullSafe(F.col("status_key")))
    return changed.groupBy("sqlized_tenant_id", "from_status", F.col("status_key").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def late_arrivals(staged: DataFrame, chunks: int | None = None) -> DataFrame:
    """Versions loaded after a higher-ranked version of the same award had been loaded."""
    loads = stored(staged.select("award_id", "raw_sha256", "version", "update_ts", "loaded_at").distinct(), "loads")
    folded = loads.groupBy("award_id", "raw_sha256", "version", "update_ts").agg(F.min("loaded_at").alias("first_loaded"))
    # Earliest load among higher-ranked versions: a running minimum from the top rank down.
    rows = _from_other_chunks(in_chunks(folded, chunks), F.min("first_loaded"), F.min, later=True)
    above = _inside(later=True).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("newer_loaded_at", F.least(F.min("first_loaded").over(above), F.col("_carried")))
    newer = rows.select("raw_sha256", "newer_loaded_at").filter("newer_loaded_at IS NOT NULL")
    return loads.join(newer, "raw_sha256").filter("newer_loaded_at < loaded_at").select(
        "award_id",
        "raw_sha256",
        "loaded_at",
        "newer_loaded_at",
        F.floor((F.unix_micros("loaded_at") - F.unix_micros("newer_loaded_at")) / 1_000_000).cast("bigint").alias("lag_seconds"),
    )
