"""The landing table of document versions: reading, parsing, validating, quarantining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..functions import json as J
from ..functions.keys import sha256_hex

LANDING_COLUMNS = ["raw", "loaded_at", "source_file"]
PARSED_COLUMNS = ["loaded_at", "source_file", "raw_sha256", "is_valid", "reason", "doc"]

# Rejection reasons, in the order they are checked.
REASONS = ("null_raw", "bad_json", "not_object", "missing_tenant", "missing_award")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing table (raw JSON text, load time, landing file) at ``path``."""
    return spark.read.parquet(path).select(*LANDING_COLUMNS)


def parse_documents(landing: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Parse every landing row and flag the rows that are not valid documents.

    One row per input row, repeats kept.  A valid document is strict JSON holding exactly one
    object, with no repeated key at any depth, and with non-empty string tenant and identity
    keys.  ``reason`` names the first failing check; ``doc`` is set for valid rows only.
    """
    # The parse and the checks sit behind one-item generators: a filter on validity cannot be
    # pushed below a generator, so Catalyst cannot copy either into a pushed-down filter.
    parsed = landing.select(
        "raw",
        "loaded_at",
        "source_file",
        sha256_hex("raw").alias("raw_sha256"),
    ).withColumn("_marked", J.evaluate_once(J.marked_parse("raw", "raw_sha256")))
    parsed = parsed.withColumn("_v", J.evaluate_once(J.whole_value("_marked", "raw_sha256")))
    checked = parsed.select(
        "loaded_at",
        "source_file",
        "raw_sha256",
        "_v",
        J.evaluate_once(
            F.when(F.col("raw").isNull(), "null_raw")
            .when(F.col("_v").isNull(), "bad_json")
            .when(F.regexp_extract("raw", r"^[ \t\n\r]*(.)", 1) != "{", "not_object")
            .when(J.nonempty_string(J.get("_v", spec.tenant_key)).isNull(), "missing_tenant")
            .when(J.nonempty_string(J.get("_v", spec.identity_key)).isNull(), "missing_award")
        ).alias("reason"),
    )
    return checked.select(
        "loaded_at",
        "source_file",
        "raw_sha256",
        F.col("reason").isNull().alias("is_valid"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("_v")).alias("doc"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """The rejected rows of :func:`parse_documents`, with their reason."""
    return parsed.filter(~F.col("is_valid")).select("loaded_at", "source_file", "raw_sha256", "reason")


def quarantine_report(parsed: DataFrame) -> DataFrame:
    """Rejected rows counted per landing file and reason, with the load-time range."""
    return (
        quarantine(parsed)
        .groupBy("source_file", "reason")
        .agg(
            F.count(F.lit(1)).alias("bad_rows"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
