"""Corpus jobs over a folder that holds the standard input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.decontamination import find_benchmark_items
from paperlake.llm.language_id import identify_languages, learn_dictionaries
from paperlake.llm.license_scan import scan_licenses
from paperlake.llm.line_templates import drop_template_lines
from paperlake.llm.mixing import mix_sources, repeating_weights, word_count
from paperlake.llm.ngram_join import ngram_components
from paperlake.llm.quality_rules import judge_documents
from paperlake.llm.repeated_passages import remove_repeated_passages
from paperlake.llm.resharding import reshard, rewrite_shards, shard_of_source, stored_size
from paperlake.llm.secret_scan import find_candidates, label_findings, scan_secrets, train_filter
from paperlake.session import new_work_root, shared_dir_for


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 13-word sequences that an earlier document holds."""
    return remove_repeated_passages(_documents(spark, sf_dir), window=13, keep_text=False).drop("kept_text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words to take of each document for a mix of one and a half corpus sizes, no source more than twice."""
    docs = _documents(spark, sf_dir).select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(docs, partial(repeating_weights, weights=(5, 2, 1), share=1.5, max_epochs=2))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def equal_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards of equal bytes, made from shards that hold whole sources.

    Shards that gain or lose documents are written anew, texts included, and
    described as their files hold them; the others stay in the documents table.
    """
    present, old_shard = f"{sf_dir}/documents.parquet", shard_of_source("source", 40).alias("old_shard")
    placed = reshard(_documents(spark, sf_dir).select("doc_id", "source", "text", stored_size("text").alias("size"), old_shard), 40, 40)
    target = f"{new_work_root(spark, 'shards')}/shards"
    folders = rewrite_shards(placed, dict.fromkeys(range(40), present), target)
    stay = [shard for shard, folder in folders.items() if folder == present]
    shards = placed.drop("old_shard").where(F.col("shard").isin(stay))
    if len(stay) < len(folders):
        written = spark.read.schema(shards.schema).parquet(target)
        shards = shards.unionByName(written) if stay else written
    law, none = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    checksum, slot = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.col("slot").cast("long").alias("slot")
    return shards.select("doc_id", stored_size("text").alias("size"), checksum, law, "shard", slot, none, old_shard)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    return judge_documents(_documents(spark, sf_dir)).drop("host", "row_hash", "common")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = docs.withColumn("held_out", held_out)
    dictionaries = learn_dictionaries(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), dictionaries).drop("text")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with the smallest id they reach over links of 85 % similarity on four-word shingles."""
    return ngram_components(_documents(spark, sf_dir), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with exchanged numbers or names."""
    return find_benchmark_items(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in documents, after a forest trained on findings labelled by form has removed false positives."""
    shared_dir_for(spark)
    candidates = find_candidates(_documents(spark, sf_dir)).checkpoint()
    return scan_secrets(candidates, train_filter(label_findings(candidates)))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in documents."""
    return scan_licenses(_documents(spark, sf_dir))


def lines_without_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return drop_template_lines(_documents(spark, sf_dir))
