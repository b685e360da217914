"""From raw documents to packed training sequences.

Five stages, in order: keep texts in a recognised language, keep texts of good quality, keep one
text of each near-duplicate group, remove texts that share passages with the benchmark, and pack
what is left into sequences.  Each stage's rows are written to the shared folder and read again,
so a lost executor or a restart costs one stage at most.

Every stage takes NULLs, empty texts, repeated rows, empty tables and further columns: texts
without letters have no language and leave in the first stage, and all columns of the documents
are passed on until the last stage, which returns the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm.decontamination import remove_contaminated
from formloom.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from formloom.llm.packing import pack_documents
from formloom.llm.quality import fit_quality, score_quality
from formloom.llm.queries import held_out
from formloom.llm.simhash import near_duplicate_groups
from formloom.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognised language; a missing ``lang`` becomes the predicted one."""
    model = fit_languages(docs.where(~held_out()).select("text", "lang"))
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    known = found.where(F.col("lang_pred") != UNDETERMINED)
    columns = [
        F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns
    ]
    return known.select(columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score passes, learned from those documents that have labels."""
    model = fit_quality(docs.where(~held_out()), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where("predicted = 1").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; of repeated rows, one."""
    keyed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    groups = near_duplicate_groups(keyed, doc_id="key", words=3, distance=2)
    first = stored(groups.where("key = component_id").groupBy("key").count(), "first-of-group")
    once = keyed.join(first.where("count = 1"), "key", "left_semi")
    repeated = keyed.join(first.where("count > 1"), "key", "left_semi").dropDuplicates(["key"])
    return once.unionByName(repeated).select("row.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row, and no whole shorter item, with the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, packed into sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", window=2048, end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
