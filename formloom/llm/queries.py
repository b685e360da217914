"""Queries over a data folder, one for each text operation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm.decontamination import find_passages, hit_words
from formloom.llm.language_id import fit_languages, identify_languages
from formloom.llm.html_text import extract_pages
from formloom.llm.merkle import document_leaves, merkle_proofs
from formloom.llm.jaccard import jaccard_groups
from formloom.llm.packing import pack_documents
from formloom.llm.licenses import scan_licenses
from formloom.llm.phrases import collocations
from formloom.llm.quality import fit_quality, score_quality
from formloom.llm.sharding import shard_documents
from formloom.llm.simhash import near_duplicate_groups
from formloom.llm.warc import read_warc, write_warc
from formloom.session import new_workspace


def held_out() -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and score of every document, with its held-out flag."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes, with its held-out flag."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs.where(~held_out()), labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest document id of its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, words=3, distance=2)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words shared with the benchmark."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    counted = found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit_words(F.col("matches")).cast("long").alias("n_hit"),
        items.alias("items"),
    )
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents packed into training sequences of 2048 tokens.

    ``tokenizers`` is the folder that holds byte_bpe_50k.tiktoken, by default $TOKENIZER_DIR.
    """
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks, window=2048, end_id=1)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, as they read back."""
    folder = new_workspace(spark, "warc")
    manifest = write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_warc(folder, manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, best match first."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(docs, threshold=0.8)
    best = F.get("licenses", F.lit(0))
    return found.select(
        "doc_id", best["license"].alias("license"), best["dice"].alias("dice"), F.size("licenses").alias("n_licenses"), "licenses"
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against texts of which a third were put in lower case."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    proofs = merkle_proofs(document_leaves(docs, tampered), "lang", ["doc_id"])
    digits = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "folded_root")}
    return proofs.select(
        "doc_id", digits["leaf"].alias("leaf"), digits["subroot"].alias("subroot"), digits["root"].alias("root"),
        F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"), digits["folded_root"].alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, among phrases that occur 100 times or more."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"), minimum=100, top=2000)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their different four-word sequences."""
    groups = jaccard_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
    return groups.select("doc_id", F.col("n").alias("n_shingles"), "component_id")
