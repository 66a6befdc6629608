"""Report queries and the one-row metrics report.

Every part is a one-row (or short, bounded) DataFrame; the report puts
them side by side so nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAYER_COUNT_TABLES = [
    ("bronze_records", "raw_works"),
    ("silver_valid_works", "silver_works"),
    ("quarantined_records", "quarantine_works"),
    ("silver_authors", "silver_authors"),
    ("gold_month_rows", "gold_papers_by_month"),
    ("gold_topic_month_rows", "gold_topic_trends"),
]
TOP_PUBLISHERS = 5


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the row count of each layer table."""
    parts = [tables[name].agg(F.count(F.lit(1)).alias(label)) for label, name in LAYER_COUNT_TABLES]
    return side_by_side(parts)


def side_by_side(rows: list[DataFrame]) -> DataFrame:
    """Put one-row frames next to each other as one row.

    Each frame is an aggregate with exactly one row, so joining them on a
    constant gives one row; the planner broadcasts the one-row sides.
    """
    out = rows[0].withColumn("_one", F.lit(1))
    for r in rows[1:]:
        out = out.join(F.broadcast(r.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def publication_window(works: DataFrame) -> DataFrame:
    """Earliest and latest valid publication date; nulls when there are none."""
    return works.agg(F.min("published_date").alias("date_from"), F.max("published_date").alias("date_to"))


def ranking_order() -> list[Column]:
    return [F.desc("paper_count"), F.desc("total_citations"), F.asc("publisher")]


def top_publishers(ranking: DataFrame, k: int = TOP_PUBLISHERS) -> DataFrame:
    """The first ``k`` publishers of the ranking with rank, papers and citations."""
    top = ranking.orderBy(*ranking_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ranking_order())).cast("int").alias("rank"),
        "publisher",
        "paper_count",
        "total_citations",
    )


def topic_totals(trends: DataFrame) -> DataFrame:
    """Monthly topic paper counts summed per topic; ordered by count desc, topic."""
    return (
        trends.groupBy("topic")
        .agg(F.sum("paper_count").cast("bigint").alias("paper_count"))
        .orderBy(F.desc("paper_count"), F.asc("topic"))
    )


def latest_ingestion(ledger: DataFrame) -> DataFrame:
    """The last-started run, whatever its status; ties go to the greatest batch id."""
    return ledger.orderBy(F.desc("started_at"), F.desc("batch_id")).limit(1).select(
        "batch_id", "status", "fetched_count", "inserted_count", "updated_count", "completed_at"
    )


def inspect_quarantine(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows as a person reviews them: DOI and title as held, and the reasons."""
    return quarantine.select("doi", "title", "quarantine_reason")


def _ordered_array(df: DataFrame, fields: list[str], order_by: list[str], name: str) -> DataFrame:
    """A one-row frame with ``df``'s rows as an array of structs in the given order.

    Only used for the report's bounded lists (top publishers, topic totals):
    rows are sorted inside the array with ``array_sort`` on an order struct.
    """
    item = F.struct(F.struct(*order_by).alias("o"), F.struct(*fields).alias("v"))
    collected = df.agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return collected.select(F.transform("_items", lambda x: x["v"]).alias(name))


def metrics_report(
    tables: dict[str, DataFrame],
    ledger: DataFrame,
    generated_at: datetime | str | Column,
) -> DataFrame:
    """The one-row metrics report.

    Layer counts, the publication window, citation metrics, the top five
    publishers, per-topic totals, the latest run (null when the ledger is
    empty) and the generation time. Empty tables give counts 0, empty
    arrays and nulls.
    """
    counts = layer_counts(tables)
    window = publication_window(tables["silver_works"]).select(
        F.struct(F.col("date_from").alias("from"), F.col("date_to").alias("to")).alias("publication_window")
    )
    metrics = tables["gold_citation_metrics"].select(F.struct("*").alias("citation_metrics"))
    top = top_publishers(tables["gold_top_publishers"]).select(
        "rank", "publisher", "paper_count", "total_citations"
    )
    top_list = _ordered_array(top, ["publisher", "paper_count", "total_citations"], ["rank"], "top_publishers")
    totals = topic_totals(tables["gold_topic_trends"]).select(
        F.negative(F.col("paper_count")).alias("neg_count"), "topic", "paper_count"
    )
    topics_list = _ordered_array(totals, ["topic", "paper_count"], ["neg_count", "topic"], "topic_totals")
    latest = latest_ingestion(ledger).select(F.struct("*").alias("latest_ingestion"))
    latest_one = latest.agg(F.first("latest_ingestion", ignorenulls=True).alias("latest_ingestion"))
    at = generated_at if isinstance(generated_at, Column) else F.lit(generated_at).cast("timestamp")
    return side_by_side([counts, window, metrics, top_list, topics_list, latest_one]).withColumn("generated_at", at)
