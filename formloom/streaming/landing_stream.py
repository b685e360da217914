"""Continuous processing of the landing table with Structured Streaming.

The landing table's files are read as a stream; each micro-batch is handled in ``foreachBatch``:

* appends (parsed rows, quarantine, staging) go to a folder per batch id, written with
  overwrite, so a batch replayed after a restart replaces its own output instead of adding it
  twice;
* state (latest version per award, field definitions, daily keys) is merged with the batch and
  written as a new table version named after the batch id; a replayed batch whose version is
  already live is skipped.

Progress lives in the stream's checkpoint folder under the shared workspace, so a stopped job
resumes from the last committed batch.  All merges are order-independent, so results do not
depend on batch sizes or on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..operators import fields, versions
from ..plans.model import ModelJob, tables_long
from ..session import new_workspace, stored
from ..sources import landing as L
from ..sources.warehouse import Warehouse

LANDING_SCHEMA = "raw string, loaded_at timestamp, source_file string"
STREAM = "_stream"


class LandingStream:
    """One streaming job over a landing table, with its outputs in a warehouse folder.

    The table ``landing_table`` in ``landing_dir`` is one Parquet file or a folder of them.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, landing_table: str, root: str, spec: ProductSpec = AWARD):
        self.spark = spark
        self.landing_dir = landing_dir
        self.landing_table = landing_table
        self.wh = Warehouse(spark, root)
        self.root = root
        self.spec = spec

    def source(self, bytes_per_batch: int = 1 << 30) -> DataFrame:
        """New landing rows, in batches of whole files up to a size, so many small files cost few state merges."""
        # A file source takes a single file only by a pattern; braces make the table's name one.
        return (
            self.spark.readStream.schema(LANDING_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{self.landing_dir}/{{{self.landing_table}}}")
        )

    def run(self, name: str, handler) -> None:
        """Process everything available now, then stop; resumable from the checkpoint."""
        q = (
            self.source()
            .writeStream.foreachBatch(handler)
            .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    # ---- appends --------------------------------------------------------------------------
    def _append(self, df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{STREAM}/{table}/batch_id={batch_id}")

    def read_appended(self, table: str, schema: str) -> DataFrame:
        path = f"{self.root}/{STREAM}/{table}"
        return self.spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*").drop("batch_id")

    def parse_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_documents(batch, self.spec).persist()
        try:
            self._append(parsed, "parsed", batch_id)
            self._append(L.quarantine(parsed), "quarantine", batch_id)
        finally:
            parsed.unpersist()

    def stage_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_documents(batch, self.spec).persist()
        try:
            self._append(L.quarantine(parsed), "quarantine", batch_id)
            self._append(versions.stage(parsed, self.spec), "staging", batch_id, ["sqlized_tenant_id"])
        finally:
            parsed.unpersist()

    # ---- state merges -----------------------------------------------------------------------
    def latest_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.wh.version(STREAM, "latest") == f"v-batch-{batch_id}":
            return
        staged = versions.stage(L.parse_documents(batch, self.spec), self.spec)
        fresh = versions.latest_version(staged)
        state = self.wh.read(STREAM, "latest")
        if state is not None:
            fresh = fresh.unionByName(state)
        seen = fresh.groupBy("award_id").agg(F.sum("versions_seen").alias("versions_seen"))
        winners = versions.top_per_group(fresh.drop("versions_seen"), ["award_id"], versions.rank_desc())
        merged = winners.join(seen, "award_id").select(
            "award_id", "tenant_id", "version", "update_ts", "raw_sha256", F.col("versions_seen").cast("bigint")
        )
        self.wh.replace(merged, STREAM, "latest", f"batch-{batch_id}")

    def catalog_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the field history, after logging the columns it adds.

        The log is written first: a batch replayed after a stop either finds the old state and logs
        the same columns again, or finds itself merged and leaves both as they are.
        """
        if self.wh.version(STREAM, "field_history") == f"v-batch-{batch_id}":
            return
        staged = versions.stage(L.parse_documents(batch, self.spec), self.spec)
        fresh = fields.field_history(fields.form_elements(staged, self.spec))
        state = self.wh.read(STREAM, "field_history")
        before = None
        if state is not None:
            before = fields.current_definitions(state).select("sqlized_tenant_id", "sqlized_id")
            fresh = fresh.unionByName(state)
        history = fresh.groupBy(*[c for c in fresh.columns if c != "max_timestamp"]).agg(
            F.max("max_timestamp").alias("max_timestamp")
        )
        merged = stored(history.select(*fresh.columns), "field-history")
        now = fields.current_definitions(merged)
        new = now if before is None else now.join(before, ["sqlized_tenant_id", "sqlized_id"], "left_anti")
        self._append(new.select("sqlized_tenant_id", "sqlized_id", "id", "data_type", "comment"), "new_columns", batch_id)
        self.wh.replace(merged, STREAM, "field_history", f"batch-{batch_id}")

    def daily_keys_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = versions.stage(L.parse_documents(batch, self.spec), self.spec)
        keys = staged.select("sqlized_tenant_id", F.col("update_ts").cast("date").alias("day"), "raw_sha256", "award_id").distinct()
        self._append(keys, "daily_keys", batch_id)


def _stream(spark: SparkSession, data_dir: str, purpose: str) -> LandingStream:
    return LandingStream(spark, data_dir.rstrip("/"), "award_raw.parquet", new_workspace(spark, purpose))


def stream_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landing rows as they arrive; valid rows pass on, bad rows go to quarantine."""
    s = _stream(spark, data_dir, "stream-parse")
    s.run("parse", s.parse_batch)
    schema = "loaded_at timestamp, source_file string, raw_sha256 string, is_valid boolean, reason string, doc variant"
    return s.read_appended("parsed", schema)


def stream_stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the tenant-partitioned staging table up to date from the landing stream."""
    s = _stream(spark, data_dir, "stream-stage")
    s.run("stage", s.stage_batch)
    schema = (
        "tenant_id string, award_id string, version double, update_ts timestamp_ntz, loaded_at timestamp, "
        "source_file string, raw_sha256 string, element_count int, doc variant, sqlized_tenant_id string"
    )
    return s.read_appended("staging", schema).select(*versions.STAGED_COLUMNS)


def stream_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every award, kept current as versions stream in."""
    s = _stream(spark, data_dir, "stream-latest")
    s.run("latest", s.latest_batch)
    return s.wh.read(STREAM, "latest")


def stream_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's field catalog, kept current as new fields, renames and retypes arrive."""
    s = _stream(spark, data_dir, "stream-catalog")
    s.run("catalog", s.catalog_batch)
    return fields.current_definitions(s.wh.read(STREAM, "field_history"))


def stream_tenant_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily version and award counts per tenant; late rows update their own past day."""
    s = _stream(spark, data_dir, "stream-daily")
    s.run("daily", s.daily_keys_batch)
    keys = s.read_appended("daily_keys", "sqlized_tenant_id string, day date, raw_sha256 string, award_id string")
    return keys.groupBy("sqlized_tenant_id", "day").agg(
        F.countDistinct("raw_sha256").alias("versions"), F.countDistinct("award_id").alias("awards")
    )


def stream_upsert_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every tenant's intermediate, fact and bridge tables current from the landing stream.

    Each micro-batch appends its landing rows to a log and runs one incremental modelling run
    named after the batch id over the log: tenants without new rows are skipped, and a batch
    replayed after a restart resumes its own run instead of merging twice.
    """
    s = _stream(spark, data_dir, "stream-upsert")
    schemas = spark.read.parquet(f"{s.landing_dir}/deployed_schemas.parquet")
    columns = spark.read.parquet(f"{s.landing_dir}/deployed_columns.parquet")
    job = ModelJob(spark, s.wh, schemas, columns)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        s._append(batch, "landing", batch_id)
        job.run(s.read_appended("landing", LANDING_SCHEMA), f"batch-{batch_id}")

    s.run("upsert", merge_batch)
    return tables_long(s.wh, AWARD.inter_table)
