"""Removal of lines made from templates that recur across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.session import new_work_root

LEADING = 3


def _tokens(line: Column) -> Column:
    """Words of a line, with digits as a placeholder."""
    return F.split(F.regexp_replace(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")), "[0-9]+", "0"), " ")


def drop_template_lines(
    df: DataFrame, min_documents: int = 10, agree: float = 0.6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the lines of a text whose template stands in at least ``min_documents`` documents.

    A parse tree of fixed depth sorts lines by their number of words and their
    first three words, digits being alike. In each leaf, a later word that
    ``min_documents`` lines have at its place is fixed, any other is a variable
    field. Lines with the same fixed words at the same places have one template,
    so a leaf can hold many. It counts only if at least ``agree`` of the words
    after the first three are fixed: lines that merely begin alike stay.

    Only leaves with enough lines are looked at word by word, and lines are
    counted per leaf, place and word in partial sums, so one line in a third of
    all documents is never gathered anywhere. Joins move rows by key whatever
    their size, since no side has a bound.

    Returns the id, ``n_lines`` (with a word), ``n_dropped`` and ``kept_text``,
    one row per input row. A null text stays null, with no lines. Equal rows
    count as one document and get the same result.
    """
    spark, root = df.sparkSession, new_work_root(df.sparkSession, "templates")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("row_hash", F.xxhash64("doc_id", "text"))
    lines = docs.select("row_hash", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    lines = lines.select("row_hash", "place", F.transform(_tokens(F.col("line")), lambda t: F.hash(t)).alias("tokens"))
    lines = lines.withColumn("leaf", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING)))
    often = lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf")
    recurring = written(lines.join(often.hint("merge"), "leaf"), "lines")

    words = recurring.select("leaf", F.posexplode("tokens").alias("at", "token")).where(F.col("at") >= LEADING)
    fixed = words.groupBy("leaf", "at", "token").count().where(F.col("count") >= min_documents)
    fixed = fixed.groupBy("leaf", "at").agg(F.collect_set("token").alias("fixed"))
    fixed = fixed.groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct("at", "fixed"))).alias("fixed"))
    placed = F.transform("tokens", lambda token, at: F.struct(at.alias("at"), token.alias("token")))
    same = F.filter(placed, lambda p: F.coalesce(F.array_contains(F.try_element_at("fixed", p.at), p.token), F.lit(False)))
    followed = recurring.join(fixed.hint("merge"), "leaf", "left").withColumn("same", same)
    followed = followed.where(F.size("same") >= agree * (F.size("tokens") - LEADING))
    followed = written(followed.select("row_hash", "place", F.xxhash64("leaf", "same").alias("template")), "followed")
    spread = followed.select("template", "row_hash").distinct().groupBy("template").count().where(F.col("count") >= min_documents)
    dropped = followed.join(spread.select("template").hint("merge"), "template").groupBy("row_hash").agg(F.collect_set("place").alias("gone"))

    joined = docs.join(dropped.hint("merge"), "row_hash", "left").withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    n_lines = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return joined.select(F.col("doc_id").alias(id_col), n_lines.cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("kept_text"))
