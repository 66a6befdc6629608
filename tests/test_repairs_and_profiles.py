"""Restored values, field profiles, co-authors, the keyword index and learned topics, against plain loops and made-up works."""

from __future__ import annotations

import fnmatch
import json
from collections import defaultdict
from datetime import date, datetime
from itertools import combinations

from paperlake.operators import topic_model
from paperlake.operators.analytics import coauthor_network, match_topics
from paperlake.operators.field_profile import profile_source_fields
from paperlake.operators.models import valid_works
from paperlake.plans import catalog
from paperlake.plans.ingest import ExtractionSpec, ingest_batch
from paperlake.sources.landed import ARRIVAL_ORDER
from tests.test_tables_unit import  topics

AS_OF = "2026-06-30"


def test_profile_of_nested_members(spark):
    at = [datetime(2026, 1, day) for day in (1, 2, 3)]
    records = [{"DOI": "x", "n": {"a": [1, [None, 2.5]]}}, {"DOI": None, "n.a": True, "author": [{"given": "G"}, {}]}, {"DOI": "y", "DOI2": {}}]
    df = spark.createDataFrame([(json.dumps(r), t) for r, t in zip(records, at, strict=True)], "payload string, landed_at timestamp").repartition(3)
    got = {(r.path, r.value_type): (r.record_count, r.first_landed_at, r.last_landed_at, r.requested) for r in profile_source_fields(df).collect()}
    assert got == {
        ("DOI", "string"): (2, at[0], at[2], True), ("DOI", "null"): (1, at[1], at[1], True),
        ("n", "object"): (1, at[0], at[0], False), ("n.a", "array"): (1, at[0], at[0], False), ("n.a", "boolean"): (1, at[1], at[1], False),
        ("n.a[]", "number"): (1, at[0], at[0], False), ("n.a[]", "array"): (1, at[0], at[0], False),
        ("n.a[][]", "null"): (1, at[0], at[0], False), ("n.a[][]", "number"): (1, at[0], at[0], False),
        ("author", "array"): (1, at[1], at[1], True), ("author[]", "object"): (1, at[1], at[1], True),
        ("author[].given", "string"): (1, at[1], at[1], True), ("DOI2", "object"): (1, at[2], at[2], False),
    }
    assert profile_source_fields(df.limit(0)).count() == 0


def test_coauthor_pairs_match_a_plain_loop(spark, sf001):
    works = valid_works(catalog.table(spark, sf001, "researcher_works", catalog.BRONZE_WORKS), AS_OF)
    pairs = defaultdict(list)
    for row in works.select("source_record_key", "published_date", "authors").collect():
        credited = {(a.orcid or "").strip(" ") for a in row.authors or [] if a.given is not None or a.family is not None} - {""}
        for pair in combinations(sorted(credited), 2):
            pairs[pair].append(row.published_date)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in coauthor_network(works).collect()}
    assert pairs and got == {pair: (len(dates), min(dates), max(dates)) for pair, dates in pairs.items()}
    assert coauthor_network(works.union(works)).agg({"joint_papers": "max"}).first()[0] == max(map(len, pairs.values()))


def test_keyword_index_finds_what_plain_patterns_find(spark):
    titles = ["Sea ice", "a\\b", "Ä", "xx", "", "deep sea [ice] 100%", "aab", "ice", "sea" * 50]
    works = spark.createDataFrame(
        [(f"k{i}", t, date(2025, 1, 2), i) for i, t in enumerate(titles * 2)], "source_record_key string, title string, published_date date, citation_count long"
    )
    works = works.union(works.limit(3))
    keywords = ["sea", "ICE", "s_a", "a", "", "%", "_", "__", "deep%ice", "\\", "ä", "a_b", "sea ice", "zebra", "%ice_", None, "sea"]
    got = sorted(map(tuple, match_topics(works, topics(spark, [("T", k) for k in keywords]), max_inline=1).select("source_record_key", "keyword").collect()))

    def fits(title, keyword):  # '[' is the one character that only the shell pattern treats in a way of its own
        return fnmatch.fnmatchcase(title.lower(), "*" + keyword.lower().replace("[", "[[]").replace("_", "?").replace("%", "*") + "*")

    rows = [(r.source_record_key, r.title) for r in works.collect()]
    assert got == sorted((key, k) for key, title in rows for k in keywords if k is not None and fits(title, k))


def test_topics_are_learned_from_titles(spark):
    words = {"Sea": ["reef", "tide", "coral"], "Sky": ["cloud", "storm", "wind"]}
    rows = [(f"k{i}", f"{keyword} {words[topic][i % 3]} study {i % 7}", topic) for i in range(120) for topic, keyword in [(("Sea", "ocean"), ("Sky", "air"))[i % 2]]]
    works = spark.createDataFrame(rows, "source_record_key string, title string, topic string")
    works = works.union(spark.createDataFrame([("n1", "Storm and WIND", None), ("n2", "storm and wind", None), ("n3", None, None)], works.schema))
    matches = works.where("topic is not null").select("source_record_key", "topic")
    found = topic_model.suggest_topics(works, matches, topic_model.learn_topics(works, matches))
    got = {r.source_record_key: r for r in found.collect()}
    assert len(got) == 123 and got["n1"].topic == "Sky" and not got["n1"].has_keyword
    assert (got["n1"].topic, got["n1"].score) == (got["n2"].topic, got["n2"].score)
    accuracy = topic_model.topic_accuracy(found, matches).first()
    assert accuracy.tested > 10 and accuracy.share == 1.0
    nothing = matches.limit(0)
    assert topic_model.learn_topics(works, nothing) is None
    assert {(r.topic, r.score) for r in topic_model.suggest_topics(works, nothing, None).collect()} == {(None, None)}


def test_a_load_cleans_only_lines_that_it_may_select(spark, sf001):
    warehouse = catalog.warehouse_for(spark, sf001, "test-selection")
    spec = ExtractionSpec(from_pub_date="2024-01-01", until_pub_date="2024-12-31")
    load = ingest_batch(warehouse, catalog.lines_of(spark, sf001), spec, "narrow", "2026-07-01T00:00:00Z")
    staged = spark.read.parquet(warehouse.batch_path("lines", "narrow"))
    assert 0 < load.fetched == staged.where("is_record").count() < catalog.records(spark, sf001).count()
    assert staged.where("not is_record").count() == catalog.reject_lines(spark, sf001).count()
