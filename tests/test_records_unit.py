"""Record detection and normalisation on small rows built here, odd rows included."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from paperlake.operators import normalize as N
from paperlake.sources import landed
from paperlake.schemas import LANDED_LINES

LANDED = datetime(2026, 6, 1, 12, 0, 0)


def lines_df(spark, payloads, file_name="landing/2026/06/01/part-00-a.jsonl"):
    rows = [(i + 1, file_name, i + 1, LANDED, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LANDED_LINES)


def normalized(spark, records):
    payloads = [r if isinstance(r, str) else json.dumps(r) for r in records]
    df = landed.record_lines(lines_df(spark, payloads))
    return {r.line_id: r for r in N.normalize_works(df).collect()}


def test_record_detection(spark):
    # Deliberately broken lines, made up for the test: BOM, NaN, repeated names, trailing text.
    payloads = [
        '{"DOI": "10.1/a"}',
        ' \t{"DOI": "10.1/b"}\r\n',
        "",
        "   ",
        "null",
        "[1, 2]",
        '"text"',
        "﻿{\"DOI\": \"10.1/c\"}",
        '{"a": NaN}',
        '{"a": 1, "a": 2}',
        '{"x": [{"b": 1, "b": 2}]}',
        '{"a": 1}{"b": 2}',
        '{"a": 1} {"b": 2}',
        '{"a": 1}]{"b": 2}',
        '{"a": 1},{"b": 2}',
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1}\x0c',
    ]
    df = lines_df(spark, payloads)
    records = {r.line_id for r in landed.record_lines(df).select("line_id").collect()}
    rejects = {r.line_id for r in landed.reject_lines(df).select("line_id").collect()}
    assert records == {1, 2}
    assert rejects == set(range(3, len(payloads) + 1))


def test_flattening_of_a_typical_record(spark):
    # A made-up work, with the values worked out by hand.
    rec = {
        "DOI": " 10.7777/Tide.9 ",
        "title": ["Tidal <i>mixing</i> &amp;\n salt", "Other title"],
        "container-title": ["Estuary Letters"],
        "published": {"date-parts": [[2019, 11]]},
        "is-referenced-by-count": "12",
        "references-count": -1,
        "author": [{"family": " Okoro "}, {"name": "Delta Survey"}],
    }
    (row,) = normalized(spark, [rec]).values()
    assert (row.source_record_key, row.doi) == ("10.7777/tide.9", "10.7777/tide.9")
    assert (row.title, row.venue, row.published_date) == ("Tidal mixing & salt", "Estuary Letters", date(2019, 11, 1))
    assert (row.citation_count, row.reference_count) == (12, -1)
    assert row.authors[0].family == "Okoro"


def test_digit_strings_end_with_their_last_digit(spark):
    recs = [
        {"DOI": "10.1/n", "is-referenced-by-count": "7\n", "published": {"date-parts": [["2024\n", 1, 1]]}},
        {"DOI": "10.1/d", "is-referenced-by-count": "7", "published": {"date-parts": [["2024", 1, 1]]}},
    ]
    rows = {r.doi: r for r in normalized(spark, recs).values()}
    assert (rows["10.1/n"].citation_count, rows["10.1/n"].published_date) == (None, None)
    assert (rows["10.1/d"].citation_count, rows["10.1/d"].published_date) == (7, date(2024, 1, 1))


def test_works_without_doi_share_a_key_by_title_publisher_and_date(spark):
    rec = {"title": ["Same title"], "publisher": "Same publisher", "published": {"date-parts": [[2024]]}}
    rows = normalized(spark, [rec, rec, dict(rec, DOI=None)])
    keys = {r.source_record_key for r in rows.values()}
    assert keys == {"missing-doi-2dd6711b99f8a36596a6d465"}
    assert all(r.doi is None for r in rows.values())


@pytest.mark.parametrize(
    "fields, expected",
    [
        ({"published": {"date-parts": [[2024, 14, 3]]}}, None),
        ({"published-print": {"date-parts": [[2023, 2, 29]]}, "published-online": {"date-parts": [[2024, 1, 1]]}}, None),
        ({"published-print": {"date-parts": [[]]}, "published-online": {"date-parts": [[2024, 5]]}}, date(2024, 5, 1)),
        ({"published-print": None, "published": {"date-parts": [[2020, 2, 29]]}}, date(2020, 2, 29)),
        ({"published": {"date-parts": [[None]]}}, None),
        ({"published": {"date-parts": [["2023", "9"]]}}, date(2023, 9, 1)),
        ({"published": {"date-parts": [["2023", " 9"]]}}, None),
        ({"published": {"date-parts": [[0, 1, 1]]}}, None),
        ({"published": {"date-parts": [[10000, 1, 1]]}}, None),
        ({"published": {"date-parts": []}}, None),
    ],
)
def test_publication_date(spark, fields, expected):
    (row,) = normalized(spark, [dict(fields, DOI="10.1/d")]).values()
    assert row.published_date == expected


@pytest.mark.parametrize(
    "value, expected",
    [(7, 7), ("7", 7), ("+7", 7), ("-1", -1), (-1, -1), ("", 0), (None, 0), (False, 0), (0, 0),
     ("n/a", None), ("12.0", None), (True, None), ({"n": 1}, None), (" 7", None), ("99999999999999999999", None)],
)
def test_counts(spark, value, expected):
    (row,) = normalized(spark, [{"DOI": "10.1/e", "is-referenced-by-count": value}]).values()
    assert row.citation_count == expected
    (absent,) = normalized(spark, [{"DOI": "10.1/e"}]).values()
    assert absent.citation_count == 0 and absent.reference_count == 0


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("H<sub>2</sub>O", "H 2 O"),
        ("&lt;i&gt;x&lt;/i&gt;", "x"),
        ("a&nbsp;b", "a b"),
        ("&amp;amp;", "&amp;"),
        ("  padded title\u001c ", "padded title"),
        ("caf&eacute; &#233; &#x41;", "café é A"),
        ("   ", None),
        ("<br>", None),
    ],
)
def test_clean_text(spark, raw, expected):
    (row,) = normalized(spark, [{"DOI": "10.1/f", "title": [raw], "publisher": raw}]).values()
    assert row.title == expected and row.publisher == expected


def test_first_value_and_doi_forms(spark):
    rows = normalized(
        spark,
        [
            {"DOI": "  10.5555/X  ", "title": [None, "later"], "container-title": [5]},
            {"DOI": 123, "title": [], "container-title": "not a list"},
            {"DOI": "   ", "title": "not a list"},
            {"DOI": "https://doi.example.org/10.5555/X"},
        ],
    )
    assert rows[1].doi == "10.5555/x" and rows[1].title is None and rows[1].venue == "5"
    assert rows[2].doi == "123" and rows[2].title is None and rows[2].venue is None
    assert rows[3].doi is None
    assert rows[4].doi == "https://doi.example.org/10.5555/x"


def test_authors(spark):
    # Names and the ORCID link are made up for the test.
    rec = {
        "DOI": "10.1/g",
        "author": [
            {"given": " Ada ", "family": "Love&amp;lace", "ORCID": "https://orcid.example.org/0000-0001"},
            {"name": "A group"},
            {"given": 5, "family": "Turing"},
            "not an object",
        ],
    }
    rows = normalized(spark, [rec, {"DOI": "10.1/h", "author": None}, {"DOI": "10.1/i"}])
    authors = [tuple(a) for a in rows[1].authors]
    assert authors == [
        ("Ada", "Love&lace", "https://orcid.example.org/0000-0001"),
        (None, None, None),
        (None, "Turing", None),
        (None, None, None),
    ]
    assert rows[2].authors == [] and rows[3].authors == []


def test_source_fields_and_stamp(spark):
    rec = {
        "DOI": "10.1/j",
        "type": "journal-article",
        "URL": "https://example.org/j",
        "subject": ["AI", 3, None, "ML"],
        "indexed": {"date-time": "2025-01-02T00:00:00Z"},
        "abstract": "kept in the payload",
    }
    bad_time = {"DOI": "10.1/k", "indexed": {"date-time": "2025-02-31T00:00:00Z"}}
    payloads = [json.dumps(rec), json.dumps(bad_time)]
    works = N.normalize_works(landed.record_lines(lines_df(spark, payloads)))
    rows = {r.line_id: r for r in N.stamp_batch(works, "batch-1", "2026-07-01T00:00:00Z").collect()}
    assert rows[1].subjects == ["AI", "ML"]
    assert rows[1].raw_payload == payloads[0]
    assert rows[1].indexed_at == datetime(2025, 1, 2)
    assert rows[2].indexed_at is None
    assert rows[1].batch_id == "batch-1" and rows[1].ingested_at == datetime(2026, 7, 1)


def test_source_fields_projection(spark):
    rec = {
        "DOI": 5,
        "title": ["a", 1, None],
        "published-print": {"date-parts": [[2020, "5", "x"]]},
        "is-referenced-by-count": "12",
        "references-count": "",
        "author": [{"given": "G", "family": 3, "ORCID": "o"}],
    }
    df = landed.record_lines(lines_df(spark, [json.dumps(rec)]))
    (row,) = landed.select_source_fields(df).collect()
    assert row.doi is None
    assert row.title == ["a", None, None]
    assert row.print_parts == [2020, 5, None]
    assert row.online_parts is None
    assert row.citations == 12 and row.references is None
    assert [tuple(a) for a in row.authors] == [("G", None, "o")]


def test_instants_read_as_utc_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from paperlake.functions.dates import iso_offset_text, iso_utc_seconds, parse_instant, parse_utc_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2025-01-02T03:04:05Z",), ("2025-06-17T03:28:24",), ("2025-06-16T14:06:30.250Z",)], "t string")
        rows = df.select(
            iso_utc_seconds(parse_utc_instant(F.col("t"))).alias("a"), iso_offset_text(parse_instant(F.col("t"))).alias("b")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [
        ("2025-01-02T03:04:05Z", "2025-01-02T03:04:05+00:00"),
        ("2025-06-17T03:28:24Z", "2025-06-17T03:28:24+00:00"),
        ("2025-06-16T14:06:30Z", "2025-06-16T14:06:30.250000+00:00"),
    ]


def test_read_landed_files_numbers_lines_per_file(spark):
    import os
    import tempfile

    # Landing files made up for the test; the second lands first.
    root = tempfile.mkdtemp(prefix="paperlake-landing-")
    files = {"b/late.jsonl": (2_000_000_000, ['{"DOI": "x"}', "not json", '{"DOI": "y"}']),
             "a/early.jsonl": (1_900_000_000, ['{"DOI": "z"}', "", '{"DOI": "w"}\r'])}
    for name, (mtime, lines) in files.items():
        full = os.path.join(root, name)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(lines) + "\n")
        os.utime(full, (mtime, mtime))
    rows = sorted(landed.read_landed_files(spark, root).collect(), key=lambda r: r.line_id)
    got = [(r.line_id, r.file_name.rsplit("/", 1)[-1], r.line_no, r.payload) for r in rows]
    assert got == [
        (1, "early.jsonl", 1, '{"DOI": "z"}'),
        (2, "early.jsonl", 2, ""),
        (3, "early.jsonl", 3, '{"DOI": "w"}\r'),
        (4, "late.jsonl", 1, '{"DOI": "x"}'),
        (5, "late.jsonl", 2, "not json"),
        (6, "late.jsonl", 3, '{"DOI": "y"}'),
    ]
    assert {r.line_id for r in landed.record_lines(landed.read_landed_files(spark, root)).collect()} == {1, 3, 4, 6}


def test_byte_order_marks_stay_with_their_lines(spark, tmp_path):
    # Made-up files: a mark before the first line, one inside a file, and files without, with and without an end of line.
    bodies = {"first": b"\xef\xbb\xbf{}\n{}\n", "inside": b"{}\n\xef\xbb\xbf{}", "none": b"{}\n{}", "ended": b"{}\n{}\n", "alone": b"\xef\xbb\xbf{}"}
    folder = tmp_path / "landed_at=20260102T030405.000006"
    folder.mkdir()
    for name, body in bodies.items():
        (folder / name).write_bytes(body)
    lines = landed.read_landed_files(spark, str(tmp_path))
    assert {r.landed_at.isoformat() for r in lines.collect()} == {"2026-01-02T03:04:05.000006"}
    records, rejects = landed.route_lines(lines, str(tmp_path / "out"))
    place = lambda rows: sorted((r.file_name.rsplit("/", 1)[-1], r.line_no) for r in rows.collect())
    assert place(rejects) == [("alone", 1), ("first", 1), ("inside", 2)]
    assert place(records) == [("ended", 1), ("ended", 2), ("first", 2), ("inside", 1), ("none", 1), ("none", 2)]
    assert sorted(r.arrival_seq for r in records.collect()) == list(range(1, 7))


def test_line_numbers_when_files_are_split_into_hot_and_cold(spark):
    from pyspark.sql import functions as F

    # Two files made up for the test: one large ("hot") and one small.
    rows = [("h", 0, 0, i) for i in range(30)] + [("c", 0, 0, i) for i in range(3)]
    df = spark.createDataFrame(rows, "file_name string, _split long, landed_at_s long, _position long")
    df = df.withColumn("landed_at", F.timestamp_seconds(F.when(F.col("file_name") == "c", 1).otherwise(2)))
    df = df.withColumn("payload", F.concat(F.col("file_name"), F.col("_position").cast("string"))).drop("landed_at_s")
    plain = {r.payload: (r.line_id, r.line_no) for r in landed.number_lines(df).collect()}
    split = {r.payload: (r.line_id, r.line_no) for r in landed.number_lines(df, max_broadcast_files=1, hot_file_rows=10).collect()}
    assert plain == split
    assert plain["c0"] == (1, 1) and plain["c2"] == (3, 3) and plain["h0"] == (4, 1) and plain["h29"] == (33, 30)
