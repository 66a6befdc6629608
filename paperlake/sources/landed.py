"""Landed JSON lines: records in arrival order, rejects, and source fields.

Each landed line carries its file, line number and landing time. A line is a
record when its payload is one JSON object (see ``parse_record``); other
lines go to the rejects output. Arrival order is landing time, then file
name, then line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from paperlake.functions import jsonfields as J
from paperlake.operators.ordering import with_global_rank
from paperlake.schemas import LANDED_LINES

ARRIVAL_ORDER = ["landed_at", "file_name", "line_no"]
LINE_COLUMNS = [f.name for f in LANDED_LINES.fields]


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines stored as a Parquet table, read with the fixed schema.

    Parsing and cleaning are CPU-bound, so a table stored in fewer splits
    than the cluster has cores (one large row group, say) is spread over
    all cores first; a table with enough splits is read as it is.
    """
    lines = spark.read.schema(LANDED_LINES).parquet(path)
    return spread(lines)


COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"

# A landing with at most this many files has its per-file table broadcast.
MAX_BROADCAST_FILES = 200_000
# Beyond that, files with more lines than this are broadcast on their own.
HOT_FILE_ROWS = 5_000_000


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files under ``path`` as landed lines.

    ``file_name`` is the file's path. ``landed_at`` is the time that a folder
    ``landed_at=YYYYMMDDTHHMMSS[.ffffff]`` above it names in UTC, else its
    modification time. Lines are split on '\\n' only. ``line_id`` is the line's
    1-based rank in arrival order (landing time, file, position) and ``line_no``
    its 1-based number within the file.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return number_lines(with_file_positions(file_columns(raw)))


def read_archived_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a load's archive; ``line_id`` is their rank in it, which is their arrival order.

    The archive's files were written together, so their names order them, not
    their modification times; ``landed_at`` is the same for all.
    """
    raw = file_columns(spark.read.option("lineSep", "\n").text(path))
    return number_lines(with_file_positions(raw.withColumn("landed_at", F.lit(0).cast("timestamp"))))


def file_columns(raw: DataFrame) -> DataFrame:
    """Text-source rows as payload, file name, landing time and split start.

    Works on a batch or a streaming text source; the file facts come from
    the source's ``_metadata`` column.
    """
    named = F.regexp_extract("_metadata.file_path", r"/landed_at=(\d{8}T\d{6}(?:\.\d{6})?)/", 1)
    named = F.try_to_timestamp(named, F.lit("yyyyMMdd'T'HHmmss[.SSSSSS]"))
    return raw.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file_name"),
        F.coalesce(named, "_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.when(~F.col("_metadata.file_path").rlike(COMPRESSED), F.col("_metadata.file_size")).alias("_size"),
    )


def with_file_positions(lines: DataFrame) -> DataFrame:
    """Add ``_position``, which orders the lines of one file split.

    Inside one split, lines are read in order and
    ``monotonically_increasing_id`` grows with them, so (split start,
    position) orders a file's lines. Must be applied to rows still in their
    scan partitions, before any shuffle.
    """
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return lines.withColumn("_position", position)


def number_lines(
    positioned: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES, hot_file_rows: int = HOT_FILE_ROWS
) -> DataFrame:
    """Landed lines from positioned rows: ``line_id`` by arrival, ``line_no`` within the file.

    The global rank is computed without one task, and each file's first
    rank comes from a per-file aggregate. The per-file table is broadcast
    when it has at most ``max_broadcast_files`` rows. Otherwise files with
    more than ``hot_file_rows`` lines, of which there are at most
    total/``hot_file_rows``, are broadcast (after a count check) and the
    rest are joined by file name, so no join group exceeds
    ``hot_file_rows`` lines.

    The text source drops a byte-order mark at the start of a file. A file that
    is so much larger than its lines gets it back on its first line, which then
    is no record, as elsewhere in a file.
    """
    size = F.max("_size") if "_size" in positioned.columns else F.lit(None)
    marked = F.coalesce((size - F.sum(F.octet_length("payload") + F.lit(1).cast("long"))).between(2, 3), F.lit(False))
    order = [F.col(c).asc() for c in ("landed_at", "file_name", "_split", "_position")]
    ranked = with_global_rank(positioned, order, "line_id")
    files = ranked.groupBy("file_name").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_lines"), marked.alias("_marked"))
    if files.limit(max_broadcast_files + 1).count() <= max_broadcast_files:
        numbered = ranked.join(F.broadcast(files.drop("_lines")), "file_name")
    else:
        hot = files.where(F.col("_lines") > hot_file_rows).drop("_lines")
        cold = files.where(F.col("_lines") <= hot_file_rows).drop("_lines")
        if hot.limit(max_broadcast_files + 1).count() <= max_broadcast_files:
            hot = F.broadcast(hot)
        numbered = ranked.join(hot, "file_name").unionByName(ranked.join(cold, "file_name"))
    numbered = numbered.withColumn("line_no", F.col("line_id") - F.col("_first") + 1)
    whole = F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "payload")).otherwise(F.col("payload"))
    return numbered.withColumn("payload", whole).select(*LINE_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def arrival_order() -> list[Column]:
    return [F.col(c).asc() for c in ARRIVAL_ORDER]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with ``record``, the payload as a variant, null for rejects."""
    return lines.withColumn("record", J.parse_record(F.col("payload")))


def record_lines(lines: DataFrame) -> DataFrame:
    """The record lines with their parsed ``record`` variant, in no order.

    The parse is a generator (a one-element array, emptied for rejects, then
    exploded) so that it runs once per line: a filter on a projected column
    would be pushed below the projection and parse every payload twice.
    """
    parsed = F.filter(F.array(J.parse_record(F.col("payload"))), lambda r: r.isNotNull())
    return lines.select("*", F.explode(parsed).alias("record"))


def read_records(lines: DataFrame) -> DataFrame:
    """Record lines, unchanged, with ``arrival_seq``: their 1-based arrival rank.

    Lines repeating an earlier payload stay as their own rows; text is kept
    exactly as received.
    """
    records = record_lines(lines).select(*LINE_COLUMNS)
    return with_global_rank(records, arrival_order(), "arrival_seq")


def route_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write record lines and rejects to folders of their own under ``root``, parsed once; both read back.

    Records come with their arrival rank, see ``read_records``.
    """
    spark = lines.sparkSession
    parsed = lines.withColumn("is_record", J.parse_record(F.col("payload")).isNotNull())
    parsed.write.partitionBy("is_record").parquet(f"{root}/lines")
    stored = spark.read.schema(StructType([*LANDED_LINES.fields, StructField("is_record", BooleanType())])).parquet(f"{root}/lines")
    records = with_global_rank(stored.where("is_record").select(*LINE_COLUMNS), arrival_order(), "arrival_seq")
    return records, stored.where("not is_record").select("line_id", "file_name", "line_no", "payload")


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not records: blank, invalid JSON, not an object, repeated names."""
    return parsed_lines(lines).where(F.col("record").isNull()).select("line_id", "file_name", "line_no", "payload")


# Top-level members that the loader reads; all others are kept in the payload only.
REQUESTED_MEMBERS = frozenset((
    "DOI", "title", "container-title", "publisher", "type", "published-print", "published-online", "published", "indexed",
    "is-referenced-by-count", "references-count", "subject", "author", "URL",
))


def select_source_fields(records: DataFrame, record: str = "record") -> DataFrame:
    """The fourteen requested source fields of each record, typed, not cleaned.

    Strings are kept only when they are JSON strings; arrays keep string
    elements and null the rest; date parts and counts are integers when they
    are JSON integers or digit strings.
    """
    v = F.col(record)

    def text(*members):
        return J.as_string(J.member(v, *members))

    def author(a: Column) -> Column:
        return F.struct(
            J.as_string(J.member(a, "given")).alias("given"),
            J.as_string(J.member(a, "family")).alias("family"),
            J.as_string(J.member(a, "ORCID")).alias("orcid"),
        )

    return records.select(
        "line_id",
        text("DOI").alias("doi"),
        J.as_string_array(J.member(v, "title")).alias("title"),
        J.as_string_array(J.member(v, "container-title")).alias("container_title"),
        text("publisher").alias("publisher"),
        text("type").alias("work_type"),
        J.integer_parts(J.member(v, "published-print")).alias("print_parts"),
        J.integer_parts(J.member(v, "published-online")).alias("online_parts"),
        J.integer_parts(J.member(v, "published")).alias("published_parts"),
        text("indexed", "date-time").alias("indexed_date_time"),
        J.as_integer(J.member(v, "is-referenced-by-count")).alias("citations"),
        J.as_integer(J.member(v, "references-count")).alias("references"),
        J.as_string_array(J.member(v, "subject")).alias("subject"),
        F.transform(J.as_array(J.member(v, "author")), author).alias("authors"),
        text("URL").alias("source_url"),
    )
