"""A warehouse of layer tables on Parquet under one root folder.

Layout: ``<root>/<layer>/<name>`` for derived tables, which are replaced
whole on each build. The keyed work table and the saved state change with
every load, and Parquet cannot be overwritten while it is read, so each load
writes them to a fresh folder ``<root>/<layer>/<name>/_batches/<batch_id>``.
A load counts only once its ``success`` event is in the run log
(``<root>/ops/run_events``, one small file per event). That event names the
tables that the load wrote, so readers find the latest version with one
look-up, and a failed load leaves both tables as they were.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from paperlake.operators.incremental import run_ledger
from paperlake.schemas import BRONZE_WORKS, LAYER_TABLES, PIPELINE_STATE, RUN_EVENTS

VERSIONED = {"raw_works": BRONZE_WORKS, "pipeline_state": PIPELINE_STATE}
LOGGED = StructType([*RUN_EVENTS.fields, StructField("tables", ArrayType(StringType()))])


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


class Warehouse:
    """Layer tables, versioned keyed tables and the run log under ``root``.

    ``initial`` maps a versioned table name to the DataFrame it holds before
    the first successful load (for example an existing work table), and may
    hold ``run_events``, an existing run log that the ledger includes.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        self._event_seq = 0
        self._written: dict[str, set[str]] = {}  # tables that open loads have written
        self._lock = threading.Lock()

    # ---- paths -------------------------------------------------------
    def table_path(self, name: str, layer: str | None = None) -> str:
        return f"{self.root}/{layer or LAYER_TABLES[name]}/{name}"

    def version_path(self, name: str, batch_id: str) -> str:
        return f"{self.table_path(name)}/_batches/{batch_id}"

    def batch_path(self, kind: str, batch_id: str) -> str:
        """A per-batch folder such as the archive or rejects of one load."""
        return f"{self.root}/{kind}/{batch_id}"

    # ---- derived tables ----------------------------------------------
    def write_table(self, df: DataFrame, name: str, layer: str | None = None) -> str:
        """Replace the named table whole."""
        path = self.table_path(name, layer)
        df.write.mode("overwrite").parquet(path)
        return path

    def write_counted(self, df: DataFrame, name: str, counts: dict[tuple[str, str], Column]) -> tuple[int, dict[tuple[str, str], int]]:
        """Replace the named table whole; returns its rows and the given aggregates, gathered while it is written."""
        seen = Observation()
        named = [count.alias("_".join(key)) for key, count in counts.items()]
        self.write_table(df.observe(seen, F.count(F.lit(1)).alias("rows"), *named), name)
        return seen.get["rows"], {key: seen.get["_".join(key)] for key in counts}

    def read_table(self, name: str, schema: StructType | None = None, layer: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(name, layer))

    # ---- run log -----------------------------------------------------
    def _event_row(self, batch_id: str, status: str, event_at: datetime | None, fields: dict) -> tuple:
        with self._lock:
            self._event_seq += 1
            seq = self._event_seq
            tables = sorted(self._written.pop(batch_id, ())) if status == "success" else None
        at = event_at or utc_now()
        event_id = int(at.timestamp() * 1_000_000) * 1000 + seq % 1000
        return (
            event_id,
            batch_id,
            status,
            at,
            fields.get("query"),
            fields.get("incremental_from"),
            fields.get("fetched_count"),
            fields.get("inserted_count"),
            fields.get("updated_count"),
            fields.get("error_message"),
            tables,
        )

    def log_event(self, batch_id: str, status: str, event_at: datetime | None = None, **fields) -> None:
        """Append one event of a load run as its own small file."""
        self.log_events([(batch_id, status, fields)], event_at)

    def log_events(self, events: list[tuple[str, str, dict]], event_at: datetime | None = None) -> None:
        """Append several (batch_id, status, fields) events in one small file."""
        if not events:
            return
        rows = [self._event_row(b, s, event_at, f) for b, s, f in events]
        first = events[0]
        path = f"{self.table_path('run_events')}/{first[0]}-{first[1]}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, LOGGED).coalesce(1).write.mode("errorifexists").parquet(path)

    def own_events(self) -> DataFrame:
        """The events that this warehouse's loads have logged."""
        path = self.table_path("run_events")
        try:
            return self.spark.read.schema(LOGGED).parquet(f"{path}/*")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], LOGGED)

    def events(self) -> DataFrame:
        """Every logged event: the initial run log, if given, then this warehouse's own."""
        own = self.own_events().drop("tables")
        if "run_events" in self.initial:
            return self.initial["run_events"].select(*RUN_EVENTS.fieldNames()).unionByName(own)
        return own

    def ledger(self) -> DataFrame:
        return run_ledger(self.events())

    def committed(self) -> DataFrame:
        """This warehouse's successful loads: batch_id, tables and the order of their commits.

        An initial run log tells of loads whose versions are not kept here.
        """
        order = F.struct("event_at", "event_id").alias("commit_order")
        return self.own_events().where("status = 'success'").select("batch_id", "tables", order)

    def is_committed(self, batch_id: str) -> bool:
        return (
            self.events().where((F.col("status") == "success") & (F.col("batch_id") == batch_id)).limit(1).count() > 0
        )

    # ---- versioned keyed tables --------------------------------------
    def write_version(self, df: DataFrame, name: str, batch_id: str) -> str:
        """Write a load's new version of a keyed table; uncommitted leftovers are replaced.

        Readers see it once this warehouse logs the load's success.
        """
        path = self.version_path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        with self._lock:
            self._written.setdefault(batch_id, set()).add(name)
        return path

    def current(self, name: str, more: StructType | None = None) -> DataFrame:
        """The table as the latest successful load left it.

        ``more`` names columns that some loads keep beside the table's own; they are null where not kept.
        """
        schema = StructType([*VERSIONED[name].fields, *(more.fields if more else [])])
        wrote = self.committed().where(F.array_contains("tables", name))
        latest = wrote.agg(F.max_by("batch_id", "commit_order")).first()[0]
        if latest is not None:
            return self.spark.read.schema(schema).parquet(self.version_path(name, latest))
        if name not in self.initial:
            return self.spark.createDataFrame([], schema)
        missing = [f for f in (more.fields if more else []) if f.name not in self.initial[name].columns]
        return self.initial[name].withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
