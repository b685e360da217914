"""Lazy wiring of the job's inputs and shared intermediate DataFrames.

:class:`Inputs` reads the landing table and the two deployment listings from one folder and
exposes the shared steps (parsed rows, staged versions, current awards, elements, catalog...)
as lazily built DataFrames.  Nothing runs until an action; a step used by two queries is one
plan, not two copies of code.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import AWARD, ProductSpec
from ..operators import answers, fields, header, versions
from ..sources import landing as L

LANDING_TABLE = "award_raw"
SCHEMAS_TABLE = "deployed_schemas"
COLUMNS_TABLE = "deployed_columns"


class Inputs:
    """The tables of one data folder and the shared steps built on them."""

    def __init__(self, spark: SparkSession, data_dir: str, spec: ProductSpec = AWARD, landing: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.spec = spec
        self._landing = landing

    # ---- tables -------------------------------------------------------------------------
    @cached_property
    def landing(self) -> DataFrame:
        if self._landing is not None:
            return self._landing
        return L.read_landing(self.spark, f"{self.data_dir}/{LANDING_TABLE}.parquet")

    @cached_property
    def deployed_schemas(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{SCHEMAS_TABLE}.parquet")

    @cached_property
    def deployed_columns(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{COLUMNS_TABLE}.parquet")

    # ---- shared steps -------------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return L.parse_documents(self.landing, self.spec)

    @cached_property
    def staged(self) -> DataFrame:
        return versions.stage(self.parsed, self.spec)

    @cached_property
    def latest(self) -> DataFrame:
        return versions.latest_version(self.staged)

    @cached_property
    def current(self) -> DataFrame:
        return versions.current_awards(self.staged)

    @cached_property
    def elements(self) -> DataFrame:
        return fields.form_elements(self.staged, self.spec)

    @cached_property
    def history(self) -> DataFrame:
        return fields.field_history(self.elements)

    @cached_property
    def definitions(self) -> DataFrame:
        return fields.current_definitions(self.history)

    @cached_property
    def catalog(self) -> DataFrame:
        return fields.field_catalog(self.definitions, self.deployed_columns, self.spec)

    @cached_property
    def flat(self) -> DataFrame:
        return answers.flatten_answers(self.current, self.spec)

    @cached_property
    def typed(self) -> DataFrame:
        return answers.typed_answers(self.flat, self.catalog)

    @cached_property
    def header(self) -> DataFrame:
        return header.award_header(self.staged, self.spec)
