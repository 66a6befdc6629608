"""Profile of the members that landed records hold, to notice when the source changes its fields."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.sources.landed import REQUESTED_MEMBERS

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def member_types(record: dict) -> dict[tuple[str, str], bool]:
    """Every (path, value type) in a record, with whether one lies in a requested member.

    Member names are joined by '.', and '[]' after a name stands for an array's elements.
    """
    found: dict[tuple[str, str], bool] = {}
    left = [(name, value, name in REQUESTED_MEMBERS) for name, value in record.items()]
    while left:
        path, value, requested = left.pop()
        place = path, _TYPES.get(type(value), "number")
        found[place] = found.get(place, False) or requested
        if isinstance(value, dict):
            left += [(f"{path}.{name}", inner, requested) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner, requested) for inner in value]
    return found


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple[str, str], list] = {}
        for text, landed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for place, requested in member_types(json.loads(text, parse_int=float, strict=False)).items():
                row = seen.setdefault(place, [0, landed, landed, False])
                row[:] = row[0] + 1, min(row[1], landed), max(row[2], landed), row[3] or requested
        rows = [(path.encode("utf-8", "replace").decode(), kind, *row) for (path, kind), row in seen.items()]
        names = ["path", "value_type", "records", "first", "last", "requested"]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def profile_source_fields(records: DataFrame) -> DataFrame:
    """One row per path and value type that occurs in ``records`` (payload, landed_at), at any depth.

    With the number of records that hold it, their first and last landing, and
    whether it lies in a member that the loader reads. Each batch of records is
    reduced to its paths before anything is shuffled.
    """
    found = records.select("payload", F.unix_micros("landed_at").alias("landed")).mapInArrow(
        _profile, "path string, value_type string, records long, first long, last long, requested boolean"
    )
    return found.groupBy("path", "value_type").agg(
        F.sum("records").alias("record_count"),
        F.timestamp_micros(F.min("first")).alias("first_landed_at"),
        F.timestamp_micros(F.max("last")).alias("last_landed_at"),
        F.max("requested").alias("requested"),
    )
