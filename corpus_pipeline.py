"""The corpus pipeline: from raw documents to a mixed, sharded training corpus.

Each stage is a function of (spark, docs, tables folder). Its result is written
as Parquet and read again as the next stage's documents. Null and wordless texts
leave with the first stage; nulls in other columns and extra columns are carried
along. Rows that repeat, or share an id, become one in the second stage. An empty
table stays empty.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.decontamination import find_benchmark_items
from paperlake.llm.mixing import mix_sources, take_mix, tempered_targets, word_count
from paperlake.llm.ngram_join import ngram_components
from paperlake.llm.quality_rules import clean_documents
from paperlake.llm.resharding import reshard, shard_of_source, stored_size
from paperlake.session import new_work_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a source repeats everywhere.

    Equal rows get equal verdicts; documents without source count as one source.
    """
    cleaned = clean_documents(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 on five-word shingles, keep the one with the smallest id.

    One row stays of those that share this id. Rows without id link with nothing and all stay.
    """
    first = ngram_components(docs, size=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with exchanged numbers or names; rows without id stay."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources up to twice; the largest is taken once, so that no document is lost."""
    mixed = mix_sources(docs.withColumn("size", word_count("text")), partial(tempered_targets, power=0.7, max_epochs=2))
    return take_mix(mixed).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to 40 shards of equal bytes, starting from shards that hold whole sources."""
    sized = docs.withColumns({"size": stored_size("text"), "old_shard": shard_of_source("source", 40)})
    return reshard(sized, old_shards=40, new_shards=40)


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("resharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a tables folder; returns the sharded corpus."""
    root = new_work_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
    return docs
