"""Convert CSV export files to and from a record table. See ``export_names`` for the file layout."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from hearthlog.functions.csv_text import has_unbalanced_quotes, has_valid_quoting
from hearthlog.functions.exact import trunc_div
from hearthlog.functions.text import occurrences
from hearthlog.operators.frames import create_summary_table
from hearthlog.operators.running import preceding_rows_window, sum_before
from hearthlog.operators.skew import skew_join, broadcast_if_small
from hearthlog.schemas import CSV_RECORDS, NUMBER, TEXT, TIME, schema
from hearthlog.sources.export_names import (
    get_export_path,
    is_completion_marker,
    natural_sort_key,
    normalize_path,
)
from hearthlog.sources.filesystem import Folder, escape_glob
from hearthlog.sources.scratch import materialize, materialize_with_count

# A restored export is split into part files only at multiples of this record number.
RECORDS_PER_PART_FILE = 250_000
# Quotes in an unquoted field make a record malformed regardless of what follows.
MALFORMED_RECORD_MARKER = 'malformed""'

FILE_LISTING_SCHEMA = schema(path=TEXT, modificationTime=TIME, length=NUMBER)

Paths = str | Sequence[str]

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_HIDDEN_CSV_PATTERN = r"(?i)(?:^|/)[._][^/]*\.csv[^/]*$"
_RECORD_KEYS = ["export_id", "record_no"]


class ExportBatch(NamedTuple):
    """The records and metadata read from a batch of exports.

    Attributes:
        records: Rows in the ``CSV_RECORDS`` schema. ``record_no`` is the record's first line
            number, and ``received_at`` is the file's modification time.
        exports: One row per export, with its ``export_id`` (1-based, in load order), its ``path``,
            and ``list_no``, the index of the input path that equals or contains it.
    """

    records: DataFrame
    exports: DataFrame


def read_export_files(spark: SparkSession, paths: Paths) -> ExportBatch:
    """Read files or folders with any name, in the order listed and then by ``natural_sort_key``.

    An export that is listed more than once is deduplicated, keeping its last position.

    Notes contain line breaks, which would limit Spark's CSV reader to one task per file. Instead,
    the files are read in parallel as blocks of lines. A line starts a record if an even number of
    quotes precedes it, which is computed from one small summary per block. Only the text of
    multiline records is sorted or shuffled.
    """
    lines = materialize(_read_lines(spark, paths))
    blocks, n_blocks = materialize_with_count(_compute_block_offsets(lines, paths))
    offsets = broadcast_if_small(blocks.drop("export_path", "list_no"), n_blocks)
    return ExportBatch(
        _assemble_records(lines.drop("path", "modified_at").join(offsets, "block")),
        blocks.filter("is_first").selectExpr(
            "export_id", "export_path AS path", "list_no"
        ),
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List files recursively as ``FILE_LISTING_SCHEMA`` rows, without opening them."""
    reader = spark.read.schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        _to_glob_patterns(paths), "binaryFile", recursiveFileLookup=True
    )
    return files.select(FILE_LISTING_SCHEMA.fieldNames())


def stream_file_listing(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream one row per file moved into ``folder``, with its relative path as ``name``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(Folder(spark, folder).uri) + 2))
    return files.select(*FILE_LISTING_SCHEMA.fieldNames(), relative_path.alias("name"))


def write_export_files(
    records: DataFrame, folder: str, records_per_piece: int = RECORDS_PER_PART_FILE
) -> None:
    """Restore archived ``CSV_RECORDS`` as export folders under a new folder, for replay.

    Files do not store record boundaries, so a record with a stray quote or line break could merge
    or split into valid records. Prefixing it with ``MALFORMED_RECORD_MARKER`` keeps it malformed.
    """
    text = col("csv_text")
    part_index = trunc_div(col("record_no"), records_per_piece)
    line = when(has_valid_quoting(text), text).otherwise(
        concat(lit(MALFORMED_RECORD_MARKER), text)
    )
    sorted_records = records.repartitionByRange(
        "export_id", part_index
    ).sortWithinPartitions(*_RECORD_KEYS)
    sorted_records.select("export_id", line).write.partitionBy("export_id").text(folder)
    markers = records.selectExpr(
        "export_id", "true AS complete", "'' AS line"
    ).distinct()
    markers.write.partitionBy("export_id", "complete").mode("append").text(folder)


def get_receipt_times(records: DataFrame) -> DataFrame:
    """Return each archived record's receipt time, keyed by restored export ``name`` and line."""
    n_lines = occurrences(col("csv_text"), "\n") + 1
    times = materialize(
        records.select(*_RECORD_KEYS, "received_at", n_lines.alias("n_lines"))
    )
    with_offsets = sum_before(
        times, ["export_id"], ["record_no"], lines_before=col("n_lines")
    )
    name_expr = "concat('export_id=', export_id) AS name"
    return materialize(
        with_offsets.selectExpr(
            name_expr, "lines_before + 1 AS record_no", "received_at"
        )
    )


def as_path_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def _to_glob_patterns(paths: Paths) -> list[str]:
    if hidden := [
        path for path in as_path_list(paths) if re.search(_HIDDEN_CSV_PATTERN, path)
    ]:
        raise ValueError(
            f"Spark passes over files whose names begin with . or _: {hidden}"
        )
    return [escape_glob(path) for path in as_path_list(paths)]


def _read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all lines with a per-task count of preceding *flips* (lines with unbalanced quotes).

    Each ``monotonically_increasing_id`` advances only for the rows that evaluate it. Using one per
    branch counts flips and other lines separately, without the shuffle that a window would need.
    """
    counter = monotonically_increasing_id
    raw_lines = spark.read.text(
        _to_glob_patterns(paths), lineSep="\n", recursiveFileLookup=True
    )
    lines = raw_lines.select(
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_modification_time").alias("modified_at"),
        counter().alias("line_id"),
        has_unbalanced_quotes(col("value")).alias("is_flip"),
        col("value").endswith("\r").alias("ends_in_cr"),
        col("value").alias("line"),
    )
    partition_offset = shiftleft(spark_partition_id().cast("long"), 33)
    flip_count = when(col("is_flip"), counter() - partition_offset).otherwise(
        col("line_id") - counter()
    )
    return lines.withColumn("earlier_flips", flip_count)


def _compute_block_offsets(lines: DataFrame, paths: Paths) -> DataFrame:
    """Return each block's export and the offsets that map per-task counts to per-export counts."""
    blocks = (
        lines.groupBy("block", "path", "block_start", "modified_at")
        .agg(
            count("*").alias("n_lines"),
            count_if("is_flip").alias("n_flips"),
            F.min("line_id").alias("first_id"),
            F.min("earlier_flips").alias("first_flips"),
            min_by("ends_in_cr", "line_id").alias("first_ends_in_cr"),
        )
        # Only one row per block remains, comparable to the listing Spark uses to plan the scan.
        .repartition(1)
        .withColumn("path", explode(array(normalize_path("path"))))
        .filter(~is_completion_marker("path"))
        .withColumns(
            {"export_path": get_export_path("path"), "piece": natural_sort_key("path")}
        )
    )
    load_order = Window.orderBy("list_no", natural_sort_key("export_path"))
    export_window = Window.partitionBy("export_id").orderBy("piece", "block_start")

    def sum_preceding(column: str) -> Column:
        return zeroifnull(
            F.sum(column).over(
                preceding_rows_window(["export_id"], ["piece", "block_start"])
            )
        )

    return (
        _with_path_index(blocks, paths)
        .withColumn("export_id", dense_rank().over(load_order).cast("long"))
        .select(
            "block",
            "export_id",
            "export_path",
            "list_no",
            (sum_preceding("n_lines") == 0).alias("is_first"),
            (sum_preceding("n_lines") + 1 - col("first_id")).alias("line_shift"),
            (sum_preceding("n_flips") - col("first_flips")).alias("flip_shift"),
            first("first_ends_in_cr").over(export_window).alias("is_crlf_file"),
            first("modified_at").over(export_window).alias("received_at"),
        )
    )


def _with_path_index(blocks: DataFrame, paths: Paths) -> DataFrame:
    spark = blocks.sparkSession
    index_by_uri = {
        Folder(spark, path).uri: index
        for index, path in enumerate(as_path_list(paths), 1)
    }
    if len(index_by_uri) <= 1:
        return blocks.withColumn("list_no", lit(len(as_path_list(paths))).cast("long"))
    path_lookup = create_summary_table(
        spark, index_by_uri.items(), schema(within=TEXT, list_no=NUMBER)
    )
    path_prefixes_expr = (
        "transform(split(path, '/'), (_, n) -> substring_index(path, '/', n + 1))"
    )
    return (
        blocks.withColumn("within", explode(expr(path_prefixes_expr)))
        .join(path_lookup, "within")
        .groupBy(blocks.columns)
        .agg(F.max("list_no").alias("list_no"))
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    flip_count = expr("earlier_flips + flip_shift")
    is_flip = col("is_flip")
    ends_record = (flip_count % 2 == 0) != is_flip
    has_crlf_ending = ends_record & col("is_crlf_file") & col("ends_in_cr")
    text = when(has_crlf_ending, expr("left(line, length(line) - 1)")).otherwise(
        col("line")
    )
    numbered_lines = lines.select(
        "export_id",
        expr("line_id + line_shift AS record_no"),
        "received_at",
        text.alias("csv_text"),
        (flip_count % 2 == 0).alias("begins_record"),
        ends_record.alias("ends_record"),
        trunc_div(flip_count, 2).alias("span_no"),
    )
    is_single_line = expr("begins_record AND ends_record")
    single_line_records = numbered_lines.filter(is_single_line).select(
        CSV_RECORDS.fieldNames()
    )
    return single_line_records.unionByName(
        _merge_multiline_records(numbered_lines.filter(~is_single_line))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records, regardless of how many lines they span.

    A stray quote would pull the rest of its file into one record, so quoting is first validated
    line by line. A malformed record keeps only its first line, which is itself malformed.
    """
    span_keys = ["export_id", "span_no"]
    balanced_line = expr(
        """concat(if(begins_record, '', '"'), csv_text, if(ends_record, '', '"'))"""
    )
    malformed_spans = materialize(
        lines.groupBy(span_keys)
        .agg(
            (
                ~bool_and(has_valid_quoting(balanced_line)) | ~bool_or("ends_record")
            ).alias("is_broken")
        )
        .filter("is_broken")
    )
    sorted_lines = sort_array(collect_list(struct("record_no", "csv_text")))["csv_text"]
    return materialize(
        skew_join(lines, malformed_spans, span_keys, "record_no", "left")
        .filter("begins_record OR is_broken IS NULL")
        .groupBy(*span_keys, "received_at")
        .agg(
            F.min("record_no").alias("record_no"),
            array_join(sorted_lines, "\n").alias("csv_text"),
        )
        .drop("span_no")
    )
