"""Incremental loading of the landing table: every file is parsed once.

A load takes the files that the ledger does not name yet, parses their rows, and brings staged
documents, quarantine, version history and latest awards up to date.  Staged documents and quarantined
rows are added as a folder of their own; history and latest awards are merged, and only awards
with new documents are ranked again.  The ledger is replaced last and names the folders that count, so a load
that stopped part-way leaves nothing behind that a reader sees, and the next one takes its files again.

Files have an order, by load time and then by name.  However many of them a load takes, the ledger says
what each changed after the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..operators import versions
from ..operators.history import rank_versions
from ..sources.landing import parse_documents, quarantine
from ..sources.warehouse import Warehouse

FILE = ["loaded_at", "source_file"]
LEDGER = (
    "source_file string, loaded_at timestamp, row_count bigint, rejected_rows bigint, new_versions bigint, "
    "repeated_rows bigint, new_awards bigint, changed_awards bigint, batch string"
)
TABLES = {
    "documents": "tenant_id string, sqlized_tenant_id string, award_id string, version double, update_ts timestamp_ntz, "
    "loaded_at timestamp, source_file string, raw_sha256 string, element_count int, doc variant",
    "quarantine": "loaded_at timestamp, source_file string, raw_sha256 string, reason string",
    "history": "raw_sha256 string, award_id string, tenant_id string, sqlized_tenant_id string, version double, "
    "update_ts timestamp_ntz, deliveries bigint, first_loaded timestamp, last_loaded timestamp, rank int, is_latest boolean",
    "latest": "award_id string, tenant_id string, version double, update_ts timestamp_ntz, raw_sha256 string, versions_seen bigint",
}


class LandingLoader:
    """Loads new landing files into the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, spec: ProductSpec = AWARD):
        self.spark = spark
        self.wh = warehouse
        self.spec = spec
        self.schema = f"_landing_{spec.name}"

    # ---- tables ---------------------------------------------------------------------------
    def _ledger(self) -> DataFrame:
        known = self.wh.read(self.schema, "ledger")
        return known if known is not None else self.spark.createDataFrame([], LEDGER)

    def ledger(self) -> DataFrame:
        """One row per loaded file: its rows, and the versions and awards that were new or changed by it."""
        return self._ledger().drop("batch")

    def _folder(self, table: str, batch: str) -> str:
        return f"{self.wh.table_dir(self.schema, table)}/{batch}"

    def _read(self, table: str, batches: list[str]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], TABLES[table])
        names = [c.split()[0] for c in TABLES[table].split(", ")]
        # Each folder is read as a table of its own, so that its partition folders are found.
        parts = [self.spark.read.schema(TABLES[table]).parquet(self._folder(table, b)).select(*names) for b in batches]
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found

    def _batches(self) -> list[str]:
        return sorted(r[0] for r in self._ledger().select("batch").distinct().collect())

    def documents(self) -> DataFrame:
        """Valid rows of all loaded files, as staged for the modelling job."""
        return self._read("documents", self._batches())

    def quarantined(self) -> DataFrame:
        """Rejected rows of all loaded files, with the reason."""
        return self._read("quarantine", self._batches())

    def _current(self, table: str) -> DataFrame:
        """A merged table as the last complete load left it."""
        version = self.wh.version(self.schema, "ledger")
        return self._read(table, [version.removeprefix("v-")] if version else [])

    def history(self) -> DataFrame:
        """Distinct document versions, ranked within their award."""
        return self._current("history")

    def latest(self) -> DataFrame:
        """The winning version of every award."""
        return self._current("latest")

    # ---- loading --------------------------------------------------------------------------
    def load(self, landing: DataFrame) -> int:
        """Load the files of ``landing`` that were not loaded before; returns how many there were."""
        ledger = self._ledger()
        known = ledger.select(*[F.col(c).alias(f"_{c}") for c in FILE])
        same = F.col("loaded_at").eqNullSafe(F.col("_loaded_at")) & F.col("source_file").eqNullSafe(F.col("_source_file"))
        batch = uuid.uuid4().hex
        parsed_folder = self._folder("parsed", batch)
        parse_documents(landing.join(F.broadcast(known), same, "left_anti"), self.spec).write.parquet(parsed_folder)
        parsed = self.spark.read.parquet(parsed_folder)
        if parsed.isEmpty():
            return 0

        def write(df: DataFrame, table: str, *partition_by: str) -> DataFrame:
            df.write.partitionBy(*partition_by).parquet(self._folder(table, batch))
            return self._read(table, [batch])

        write(quarantine(parsed), "quarantine")
        staged = write(versions.stage(parsed, self.spec), "documents", "sqlized_tenant_id")
        history, latest = self.history(), self.latest()
        write(merge_history(history, staged), "history", "sqlized_tenant_id")
        write(merge_latest(latest, staged), "latest")
        added = file_changes(parsed, staged, history, latest).withColumn("batch", F.lit(batch))
        self.wh.replace(ledger.unionByName(added), self.schema, "ledger", batch)
        return self.wh.read(self.schema, "ledger").where(F.col("batch") == batch).count()


def merge_history(history: DataFrame, staged: DataFrame) -> DataFrame:
    """The version history after further documents; awards without any keep their rows as they are."""
    touched = staged.select("award_id").distinct()
    added = versions.distinct_versions(staged)
    again = history.join(touched, "award_id", "left_semi").select(added.columns).unionByName(added)
    facts = ["award_id", "tenant_id", "sqlized_tenant_id", "version", "update_ts"]
    folded = again.groupBy("raw_sha256").agg(
        F.first(F.struct(*facts)).alias("_row"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    ranked = rank_versions(folded.select("raw_sha256", "_row.*", "deliveries", "first_loaded", "last_loaded"))
    return history.join(touched, "award_id", "left_anti").select(ranked.columns).unionByName(ranked)


def merge_latest(latest: DataFrame, staged: DataFrame) -> DataFrame:
    """The latest version of every award after further documents."""
    both = latest.unionByName(versions.latest_version(staged))
    best = F.max(F.struct("version", "update_ts", "raw_sha256", "tenant_id")).alias("_best")
    found = both.groupBy("award_id").agg(best, F.sum("versions_seen").alias("versions_seen"))
    return found.select("award_id", "_best.tenant_id", "_best.version", "_best.update_ts", "_best.raw_sha256", "versions_seen")


def file_changes(parsed: DataFrame, staged: DataFrame, history: DataFrame, latest: DataFrame) -> DataFrame:
    """What each new file changes, given the tables before them and the files before it."""
    file = F.struct(*FILE).alias("file")
    counts = parsed.groupBy(file).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(~F.col("is_valid")).alias("rejected_rows")
    )
    firsts = staged.groupBy("raw_sha256").agg(F.min(file).alias("file")).join(history, "raw_sha256", "left_anti")
    new_versions = firsts.groupBy("file").agg(F.count(F.lit(1)).alias("new_versions"))

    rank = F.struct("version", "update_ts", "raw_sha256")
    winners = staged.groupBy("award_id", file).agg(F.max(rank).alias("best"))
    known = winners.join(latest.select("award_id", rank.alias("stored")), "award_id", "left")
    award = Window.partitionBy("award_id").orderBy("file")
    after = known.withColumn("after", F.greatest("stored", F.max("best").over(award)))
    before = F.coalesce(F.lag("after").over(award), F.col("stored"))
    awards = after.withColumn("before", before).groupBy("file").agg(
        F.count_if(F.col("before").isNull()).alias("new_awards"),
        F.count_if(F.col("before.raw_sha256") != F.col("after.raw_sha256")).alias("changed_awards"),
    )
    found = counts.join(new_versions, "file", "left").join(awards, "file", "left").na.fill(0)
    repeated = F.col("row_count") - F.col("rejected_rows") - F.col("new_versions")
    return found.select(
        "file.source_file", "file.loaded_at", "row_count", "rejected_rows", "new_versions", repeated.alias("repeated_rows"), "new_awards", "changed_awards"
    )
