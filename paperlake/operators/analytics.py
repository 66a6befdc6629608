"""Trend tables over valid works: months, publishers, citations and topics.

All aggregates are partial-then-final hash aggregates; the only holistic one
is the exact median, whose buffer grows with the number of distinct citation
counts, which stays small. Topic matching tests every title against the
keyword dictionary if that is small, or else looks keywords up in an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.functions.numbers import round2

# Dictionaries up to this many rows are compiled into literal LIKE tests.
MAX_INLINE_KEYWORDS = 2_000
# Longest piece of text by which a larger dictionary is indexed.
PIECE = 3


def papers_by_month(works: DataFrame) -> DataFrame:
    """Per month of publication: papers, citation sum and mean to 2 places.

    Months without works are absent. Rows are ordered by month.
    """
    return (
        works.groupBy(F.trunc("published_date", "month").alias("publication_month"))
        .agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.sum("citation_count").cast("bigint").alias("total_citations"),
            round2(F.avg("citation_count")).alias("average_citations"),
        )
        .orderBy("publication_month")
    )


def publisher_ranking(works: DataFrame) -> DataFrame:
    """Every publisher with papers, citations, mean and distinct venues.

    Ordered by paper count and citations descending, then name in binary
    order. There is no top-N cut.
    """
    return (
        works.groupBy("publisher")
        .agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.sum("citation_count").cast("bigint").alias("total_citations"),
            round2(F.avg("citation_count")).alias("average_citations"),
            F.count_distinct("venue").alias("venue_count"),
        )
        .orderBy(F.desc("paper_count"), F.desc("total_citations"), F.asc("publisher"))
    )


def citation_metrics(works: DataFrame) -> DataFrame:
    """One row: count, sum, mean, exact median, maximum and percentage cited.

    No works give count 0 and nulls elsewhere.
    """
    c = F.col("citation_count")
    n = F.count(F.lit(1))
    return works.agg(
        n.alias("paper_count"),
        F.sum(c).cast("bigint").alias("total_citations"),
        round2(F.avg(c)).alias("average_citations"),
        F.median(c).cast("double").alias("median_citations"),
        F.max(c).cast("bigint").alias("maximum_citations"),
        round2(F.try_divide(F.count_if(c > 0).cast("double") * F.lit(100.0), n.cast("double"))).alias(
            "cited_paper_percentage"
        ),
    )


def keyword_pattern(keyword: Column) -> Column:
    """A LIKE pattern for '%keyword%': '_' and '%' stay wildcards, a backslash is literal."""
    escaped = F.regexp_replace(F.lower(keyword), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def _pieces(text: Column, size: int | Column) -> Column:
    """All runs of ``size`` characters in ``text``; of size 0, the empty text alone."""
    size = F.lit(size)
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.greatest(F.length(text) - size, F.lit(0)) + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: text.substr(at, size)))


def _indexed_matches(works: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``works`` joined with the dictionary rows whose pattern fits, through an index on pieces of text.

    A title that fits a pattern holds every piece of its literal parts. Each
    pattern is found by the one that fewest titles hold, of up to
    ``PIECE`` characters, and the titles that hold it are then tested. Works
    are named by a hash in between; works that share one are tested each.
    """
    parts = F.split(F.lower("keyword"), "[%_]")
    patterns = dictionary.select("_pattern", parts.alias("parts")).distinct()
    patterns = patterns.withColumn("size", F.least(F.lit(PIECE), F.array_max(F.transform("parts", F.length))))
    pieces = patterns.select("_pattern", "size", F.explode(F.array_distinct(F.flatten(F.transform("parts", lambda p: _pieces(p, F.col("size")))))).alias("piece"))
    sizes = sorted(r.size for r in patterns.select("size").distinct().collect())
    named = works.withColumn("_work", F.xxhash64("source_record_key", "_title"))
    held = named.select("_work", F.explode(F.flatten(F.array(*[_pieces(F.col("_title"), size) for size in sizes]))).alias("piece"))
    often = held.groupBy("piece").agg(F.count(F.lit(1)).alias("titles"))
    index = pieces.join(often, "piece", "left").groupBy("_pattern").agg(
        F.min_by("piece", F.struct(F.coalesce("titles", F.lit(0)), "piece")).alias("piece")
    )
    candidates = held.distinct().join(index, "piece").select("_work", "_pattern")
    found = named.join(candidates, "_work").where("_title LIKE _pattern")
    return found.join(dictionary, "_pattern")


def match_topics(
    works: DataFrame,
    topics: DataFrame,
    max_inline: int = MAX_INLINE_KEYWORDS,
) -> DataFrame:
    """One row per (work, dictionary row) whose keyword occurs in the title, ignoring case.

    ``_`` in a keyword matches any one character and ``%`` any run; other
    characters, backslash included, match themselves. A null keyword matches
    nothing; a repeated dictionary row gives repeated matches.

    A dictionary of at most ``max_inline`` rows (checked by counting) is
    compiled into one literal ``LIKE`` test per row inside a narrow
    projection of the works, so each pattern is compiled once and plain
    keywords run as substring tests; the matched row numbers are exploded
    and joined to the broadcast dictionary. A larger dictionary is joined on
    pieces of text first, so that a title is only tested with keywords that it
    may hold.
    """
    dictionary = topics.where(F.col("keyword").isNotNull()).select(
        "topic", "keyword", keyword_pattern(F.col("keyword")).alias("_pattern")
    )
    w = works.select(
        "source_record_key",
        F.lower(F.col("title")).alias("_title"),
        F.trunc("published_date", "month").alias("publication_month"),
        "citation_count",
    )
    entries = dictionary.limit(max_inline + 1).collect()
    if len(entries) <= max_inline:
        if not entries:
            return w.limit(0).select(
                "source_record_key",
                F.lit(None).cast("string").alias("topic"),
                F.lit(None).cast("string").alias("keyword"),
                "publication_month",
                "citation_count",
            )
        hits = F.array_compact(
            F.array(*[F.when(F.col("_title").like(e._pattern), F.lit(i)) for i, e in enumerate(entries)])
        )
        spark = works.sparkSession
        numbered = spark.createDataFrame(
            [(i, e.topic, e.keyword) for i, e in enumerate(entries)], "_entry int, topic string, keyword string"
        )
        matched = w.select("*", F.explode(hits).alias("_entry")).join(F.broadcast(numbered), "_entry")
    else:
        matched = _indexed_matches(w, dictionary)
    return matched.select("source_record_key", "topic", "keyword", "publication_month", "citation_count")


def topic_trends(matches: DataFrame) -> DataFrame:
    """Per month and topic: distinct matching papers and the citation sum over matches.

    A paper matched twice within one topic (two keywords, or a repeated
    dictionary row) counts once in ``paper_count`` but twice in citations.
    Ordered by month, then paper count descending, then topic.
    """
    return (
        matches.groupBy("publication_month", "topic")
        .agg(
            F.count_distinct("source_record_key").alias("paper_count"),
            F.sum("citation_count").cast("bigint").alias("total_citations"),
        )
        .orderBy(F.asc("publication_month"), F.desc("paper_count"), F.asc("topic"))
    )


def coauthor_network(works: DataFrame) -> DataFrame:
    """One row per pair of ORCIDs credited on the same work, with their joint works and period.

    ORCIDs are trimmed; authors without one, or without any name, don't count.
    Rows that share a key are one work. ``orcid_a`` is the lesser in binary
    order. Pairs are made from each work's own list and counted before they are
    shuffled.
    """
    named = F.filter("authors", lambda a: a["given"].isNotNull() | a["family"].isNotNull())
    orcids = F.array_compact(F.transform(named, lambda a: F.nullif(F.trim(a["orcid"]), F.lit(""))))
    credited = works.select("source_record_key", "published_date", orcids.alias("orcids")).where(F.size("orcids") > 0)
    per_work = credited.groupBy("source_record_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("orcids")))).alias("orcids"),
        F.min("published_date").alias("first"),
        F.max("published_date").alias("last"),
    )
    firsts = per_work.select("*", F.posexplode("orcids").alias("place", "orcid_a"))
    pairs = firsts.select("orcid_a", F.explode(F.slice("orcids", F.col("place") + 2, F.size("orcids"))).alias("orcid_b"), "first", "last")
    return pairs.groupBy("orcid_a", "orcid_b").agg(
        F.count(F.lit(1)).alias("joint_papers"), F.min("first").alias("first_published"), F.max("last").alias("last_published")
    )


def unmatched_phrases(works: DataFrame, matches: DataFrame) -> DataFrame:
    """Two-word title phrases of works without a topic, with the number of works that hold each.

    Words are runs of letters, marks and digits in lower case. Ordered by
    count descending, then phrase; every phrase is listed.
    """
    unmatched = works.join(matches.select("source_record_key").distinct(), "source_record_key", "left_anti")
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    phrases = unmatched.select(words.alias("words")).select(F.explode(F.array_distinct(F.array_compact(pairs))).alias("phrase"))
    return phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("paper_count")).orderBy(F.desc("paper_count"), "phrase")


def author_productivity(authors: DataFrame, works: DataFrame) -> DataFrame:
    """Per ORCID: distinct valid works, their citation sum, and the latest spelling of the name.

    Authors without an ORCID are left out, since names alone do not identify
    a person. Positions of one work count once. Ordered by papers, then
    citations, descending, then ORCID.
    """
    per_work = (
        authors.where(F.col("orcid").isNotNull())
        .groupBy("orcid", "source_record_key")
        .agg(F.max("full_name").alias("full_name"))
    )
    cited = per_work.join(works.select("source_record_key", "citation_count", "published_date"), "source_record_key")
    return (
        cited.groupBy("orcid")
        .agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.sum("citation_count").cast("bigint").alias("total_citations"),
            F.max_by("full_name", F.struct("published_date", "source_record_key")).alias("latest_name"),
        )
        .orderBy(F.desc("paper_count"), F.desc("total_citations"), F.asc("orcid"))
    )


def venue_trends(works: DataFrame) -> DataFrame:
    """Per venue, publisher and month of publication: papers and citations.

    Venues compare exactly, as in the venue table; ordered by month, then
    papers descending, then venue and publisher.
    """
    return (
        works.groupBy(F.trunc("published_date", "month").alias("publication_month"), "venue", "publisher")
        .agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.sum("citation_count").cast("bigint").alias("total_citations"),
        )
        .orderBy(F.asc("publication_month"), F.desc("paper_count"), F.asc("venue"), F.asc("publisher"))
    )
