"""Names: field ids to column names, tenant ids to schema names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import FIELD_NAME_MAX, RESERVED_WORDS, TENANT_ID_MAX


def normalize_field_id(c: Column | str) -> Column:
    """Turn a form field id into a safe column name; NULL stays NULL.

    Each run of characters other than ASCII letters and digits (underscores included) becomes
    one '_'; a leading '_' is added when the result is empty, starts with a digit or is a
    reserved word in any case; the result is cut to 250 characters.  Case is kept.
    """
    c = _col(c)
    r = F.regexp_replace(c, r"[^A-Za-z0-9]+", "_")
    r = F.when((r == "") | r.rlike(r"^[0-9]") | F.upper(r).isin(*RESERVED_WORDS), F.concat(F.lit("_"), r)).otherwise(r)
    return F.substring(r, 1, FIELD_NAME_MAX)


def normalize_tenant_id(c: Column | str) -> Column:
    """Tenant id to schema suffix: every '-' becomes '_', cut to 254 characters."""
    return F.substring(F.replace(_col(c), F.lit("-"), F.lit("_")), 1, TENANT_ID_MAX)


def tenant_schema(sqlized_tenant_id: Column | str) -> Column:
    """Upper-case analytics schema name of a normalised tenant id."""
    return F.upper(F.concat(F.lit("analytics_"), _col(sqlized_tenant_id)))


def tenant_schema_lower(sqlized_tenant_id: Column | str) -> Column:
    """Analytics schema name as the job writes it: 'analytics_' + lower-case tenant suffix."""
    return F.concat(F.lit("analytics_"), F.lower(_col(sqlized_tenant_id)))


def valid_schema_name(schema: Column | str) -> Column:
    """True when a schema name consists only of ASCII letters, digits and '_'."""
    return F.coalesce(_col(schema).rlike(r"^[A-Za-z0-9_]+$"), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
