"""Load jobs over the standard tables against a row-at-a-time computation."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pandas as pd
import pytest

from paperlake.plans import catalog


def state_key(query, start, until):
    text = "|".join([query or "", start or "", until or ""]).lower()
    return "crossref_indexed_at:" + hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def read_instant(text):
    if text is None:
        return None
    try:
        value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def stamped_records(spark, root):
    """The normalised records as plain rows; their values are tested on their own."""
    out = []
    for row in catalog.stamped(spark, root).collect():
        w = row.asDict()
        w["arrival"] = (row.landed_at, row.file_name, row.line_no)
        out.append(w)
    return out


def expected_load(spark, root, spec, state, known_keys, ignore_watermark=False):
    key = state_key(spec["query"], spec["from_pub_date"], spec["until_pub_date"])
    saved = state.get(key)
    mark = None if (spec["full_refresh"] or ignore_watermark) else read_instant(saved)
    words = (spec["query"] or "").lower().split()
    start = pd.Timestamp(spec["from_pub_date"]).date() if spec["from_pub_date"] else None
    until = pd.Timestamp(spec["until_pub_date"]).date() if spec["until_pub_date"] else None
    chosen = []
    for w in stamped_records(spark, root):
        if spec["work_type"] is not None and w["work_type"] != spec["work_type"]:
            continue
        d = w["published_date"]
        if d is not None and ((start and d < start) or (until and d > until)):
            continue
        if w["title"] is not None and not all(x in w["title"].lower() for x in words):
            continue
        if mark is not None and w["indexed_at"] is not None and w["indexed_at"] < mark:
            continue
        chosen.append(w)
    cap = spec["max_records"]
    if cap is not None and not pd.isna(cap):
        cap = int(cap)
        chosen.sort(key=lambda w: (w["indexed_at"] is None, w["indexed_at"] or datetime.min, w["source_record_key"].encode(), w["arrival"]))
        chosen = chosen[: max(cap, 0)]
    updated = sum(1 for w in chosen if w["source_record_key"] in known_keys)
    times = [w["indexed_at"] for w in chosen if w["indexed_at"] is not None]
    new_mark = max(times).strftime("%Y-%m-%dT%H:%M:%SZ") if times else saved
    return key, ("incremental" if mark else "full"), mark, len(chosen), len(chosen) - updated, updated, new_mark


def _inputs(root):
    specs = pd.read_parquet(f"{root}/extraction_specs.parquet")
    specs = specs.astype(object).where(specs.notna(), None)
    state = dict(pd.read_parquet(f"{root}/load_state.parquet")[["state_key", "state_value"]].values)
    known = set(pd.read_parquet(f"{root}/raw_works.parquet").source_record_key)
    return specs, state, known


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_all_specs_matches_row_rules(spark, data_dir, scale):
    root = str(data_dir / scale)
    specs, state, known = _inputs(root)
    got = {r.spec_id: r for r in catalog.ingest_all_specs(spark, root).collect()}
    for spec in specs.to_dict("records"):
        key, mode, mark, fetched, inserted, updated, new_mark = expected_load(spark, root, spec, state, known)
        r = got[spec["spec_id"]]
        assert (r.state_key, r.mode, r.fetched, r.inserted, r.updated, r.new_watermark) == (
            key, mode, fetched, inserted, updated, new_mark
        ), spec["spec_id"]
        assert r.watermark_used == mark


def test_rerun_brings_boundary_records_back_as_updates(spark, sf001):
    first, second = catalog.rerun_ingest(spark, sf001).orderBy("batch_id").collect()
    assert second.mode == "incremental"
    assert second.watermark_used.strftime("%Y-%m-%dT%H:%M:%SZ") == first.new_watermark
    assert second.inserted == 0 and second.updated == second.fetched > 0
    assert second.new_watermark == first.new_watermark


def test_ingest_batch_matches_its_spec_row(spark, sf001):
    specs, state, known = _inputs(sf001)
    spec = specs[specs.spec_id == 6].to_dict("records")[0]
    _, mode, mark, fetched, inserted, updated, new_mark = expected_load(spark, sf001, spec, state, known)
    (row,) = catalog.ingest_batch(spark, sf001).collect()
    assert (row.batch_id, row.mode, row.fetched, row.inserted, row.updated, row.new_watermark) == (
        "b-2026-07-01", mode, fetched, inserted, updated, new_mark
    )


def test_late_redeliveries_match_row_rules(spark, sf001):
    held = pd.read_parquet(f"{sf001}/raw_works.parquet")
    held_at = {k: (None if pd.isna(t) else t.tz_convert("UTC").tz_localize(None).to_pydatetime()) for k, t in zip(held.source_record_key, held.indexed_at)}
    last = {}
    for w in sorted(stamped_records(spark, sf001), key=lambda w: w["arrival"]):
        last[w["source_record_key"]] = w
    want = set()
    for key, w in last.items():
        at, mine = w["indexed_at"], held_at.get(key)
        if at is not None and mine is not None and at < mine:
            want.add(w["line_id"])
    got = {r.line_id for r in catalog.late_redeliveries(spark, sf001).collect()}
    assert got == want and want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_archive_matches_row_rules(spark, data_dir, scale):
    root = str(data_dir / scale)
    lines = pd.read_parquet(f"{root}/work_lines.parquet").sort_values(["landed_at", "file_name", "line_no"])
    # Keys held before each file: a file is one batch, so repeats inside it do not see each other.
    keys = {w["line_id"]: w["source_record_key"] for w in stamped_records(spark, root)}
    seen, counts, last, current, pending = set(), {}, {}, None, set()
    for row in lines.itertuples():
        if row.file_name != current:
            seen |= pending
            current, pending = row.file_name, set()
        c = counts.setdefault(row.file_name, [0, 0, 0, 0])
        key = keys.get(row.line_id)
        if key is None:
            c[3] += 1
            continue
        c[0] += 1
        c[2 if key in seen else 1] += 1
        pending.add(key)
        last[key] = row.line_id
    got = {r.file_name: list(r)[1:] for r in catalog.replay_archive(spark, root).collect()}
    assert got == counts
    assert len(last) > 0


def test_full_refresh_ignores_the_saved_watermark(spark, sf001):
    specs, state, known = _inputs(sf001)
    spec = specs[specs.spec_id == 9].to_dict("records")[0]
    assert spec["full_refresh"]
    _, mode, mark, fetched, inserted, updated, new_mark = expected_load(spark, sf001, spec, state, known)
    (row,) = catalog.full_refresh_ingest(spark, sf001).collect()
    assert (row.batch_id, row.mode, row.watermark_used) == ("b-2026-07-01-full", "full", None)
    assert (row.fetched, row.inserted, row.updated, row.new_watermark) == (fetched, inserted, updated, new_mark)
    assert mode == "full" and mark is None
