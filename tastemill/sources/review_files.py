"""Split CSV review exports into a header and numbered records per file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from tastemill.functions import csv_text
from tastemill.operators.frames import union_by_name, with_column_evaluated_once
from tastemill.operators.skew import join_lookup
from tastemill.sources.locations import Location
from tastemill.sources.workspace import create_scratch_table

WHOLE_FILE_BYTES = 64 * 2**20

_BLOCK_KEYS = ["file_name", "block"]


class CsvFiles(NamedTuple):
    """The headers and data records of a set of CSV files.

    ``headers``: one row per file, with ``file_name`` and ``header`` (the column names).
    ``records``: one row per data record, with ``file_name``, ``header``, a 1-based ``record_no``
    and the raw ``record`` text.
    """

    headers: DataFrame
    records: DataFrame


def parse_csv_texts(files: DataFrame) -> CsvFiles:
    """Split rows of ``file_name`` and ``csv_text`` into headers and records without a shuffle."""
    text = col("csv_text")
    headers = with_column_evaluated_once(
        files, "header", csv_text.column_names(csv_text.extract_first_record(text))
    )
    records = headers.select(
        "file_name",
        "header",
        posexplode(csv_text.records(text)).alias("record_no", "record"),
    )
    return CsvFiles(
        headers.select("file_name", "header"), records.filter(col("record_no") > 0)
    )


def read_csv_files(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> CsvFiles:
    """Read a CSV file or a directory of CSV files.

    Files up to ``whole_file_bytes`` are each parsed in a single task. Larger files are read as lines
    in parallel, so a large export is not limited to one task and does not have to fit in memory.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"The review input {path} does not exist")
    name = col("_metadata.file_path").alias("file_name")
    size = col("_metadata.file_size")
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    max_size = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .agg(F.max("length"))
        .first()[0]
    )
    if max_size is None:
        raise FileNotFoundError(f"The review input {path} holds no data")
    small = parse_csv_texts(
        files.filter(size <= whole_file_bytes).select(
            name, col("value").alias("csv_text")
        )
    )
    if max_size <= whole_file_bytes:
        return small
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        size > whole_file_bytes
    )
    order_cols = col("_metadata.file_block_start").alias(
        "block"
    ), monotonically_increasing_id().alias("line_no")
    large = _parse_csv_lines(
        lines.select(name, *order_cols, col("value").alias("line"))
    )
    return CsvFiles(
        union_by_name([small.headers, large.headers]),
        union_by_name([small.records, large.records]),
    )


def _parse_csv_lines(lines: DataFrame) -> CsvFiles:
    """Assemble lines into records. A line starts a record if an even number of quotes precedes it in its file."""
    lines = create_scratch_table(_with_block_counts(lines))
    offsets = create_scratch_table(_compute_block_offsets(lines))
    record_no = col("records_before") + col("records")[col("block_parity")] - 1
    lines = join_lookup(lines, offsets, _BLOCK_KEYS).withColumn("record_no", record_no)
    is_single_line = (col("parity") == col("block_parity")) & (col("quotes") % 2 == 0)
    multiline_text = array_join(
        sort_array(collect_list(struct("block", "line_no", "line")))["line"], "\n"
    )
    records = lines.filter(is_single_line & ~col("is_blank")).select(
        "file_name", "record_no", "line"
    )
    records = records.union(
        lines.filter(~is_single_line)
        .groupBy("file_name", "record_no")
        .agg(multiline_text)
    )
    records = records.select(
        "file_name", "record_no", regexp_replace("line", r"\r\z", "").alias("record")
    )
    headers_raw = (
        offsets.select("file_name")
        .distinct()
        .join(records.filter("record_no = 0"), "file_name", "left")
    )
    headers = create_scratch_table(
        headers_raw.select(
            "file_name", csv_text.column_names(col("record")).alias("header")
        )
    )
    return CsvFiles(
        headers, join_lookup(records.filter("record_no > 0"), headers, "file_name")
    )


def _with_block_counts(lines: DataFrame) -> DataFrame:
    """Add the quote ``parity`` before each line and a running count of ``records`` started, both per block.

    Whether a block starts inside a quoted field is not known yet, so records are counted for both cases.
    """
    window = Window.partitionBy(_BLOCK_KEYS).orderBy("line_no")
    line = col("line")
    is_first_line = (col("block") == 0) & (row_number().over(window) == 1)
    record_counts = [
        count_if((col("parity") == parity) & ~col("is_blank")).over(window)
        for parity in (0, 1)
    ]
    lines = lines.withColumn("quotes", regexp_count(line, lit('"'))).withColumns(
        {
            "line": when(is_first_line, csv_text.strip_byte_order_mark(line)).otherwise(
                line
            ),
            "parity": (F.sum("quotes").over(window) - col("quotes")) % 2,
        }
    )
    return lines.withColumn("is_blank", line.isin("", "\r")).withColumn(
        "records", array(*record_counts)
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's starting quote parity and record offset from the preceding blocks in its file."""
    preceding = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = lines.groupBy(_BLOCK_KEYS).agg(
        F.sum("quotes").alias("quotes"), F.max("records").alias("records")
    )
    blocks = blocks.withColumn(
        "block_parity", coalesce(F.sum("quotes").over(preceding) % 2, lit(0))
    )
    record_offset = coalesce(
        F.sum(col("records")[col("block_parity")]).over(preceding), lit(0)
    )
    return blocks.select(
        *_BLOCK_KEYS, "block_parity", record_offset.alias("records_before")
    )
