"""Reads CSV exports with Spark's CSV source, using one scan per distinct header and line separator.

Fields may contain line breaks, so each file is read by a single task. Lines may end in LF, CRLF or CR, and a quote
is treated as a literal unless it opens a field.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    raise_error,
    replace,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from fareline.functions import csv_text
from fareline.functions.cleaning import WHITE_SPACE, null_if_missing
from fareline.operators.barriers import with_pushdown_barrier
from fareline.operators.unions import union_all
from fareline.sources import files
from fareline.sources.layouts import ExportLayout
from fareline.workspace import stage

MALFORMED_RECORD_MESSAGE = "malformed CSV record"
MAX_HEADER_BYTES = 16 * 1024

# Prevents an unclosed quote from pulling the rest of a large file into one field.
MAX_FIELD_CHARS = 1 << 24

# Used to concatenate a record's values without changing their comma count.
_FIELD_SEPARATOR = "\x1f"


class _CsvFormat(NamedTuple):
    """The trimmed header names and line separator detected from a file's first record."""

    header: tuple[str, ...] = ()
    line_end: str = "\n"

    @property
    def fields(self) -> list[str]:
        """Positional column names, plus one extra because Spark only keeps the raw text of corrupt records."""
        return [f"field_{index}" for index in range(len(self.header) + 1)]


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the `*.csv` files directly inside `folder`."""
    return [path for path in files.list_files(spark, folder) if path.endswith(".csv")]


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], layout: ExportLayout
) -> DataFrame:
    """Read one row per CSV record, with the layout's columns as raw strings (null if absent).

    Adds three metadata columns: `file_name`; `position`, which orders records within a file; and
    `all_fields`, which holds every field of the record for deduplication and is only populated for
    files that lack the layout's first header (the order id).

    Evaluation fails on a record with extra fields or an unclosed quote.
    """
    scans = (
        _map_fields_by_header(_scan(spark, group_paths, csv_format), csv_format, layout)
        for csv_format, group_paths in _group_paths_by_format(spark, paths).items()
    )
    # Without the barrier, Spark would push the validation into every scan and compile it once per scan.
    return with_pushdown_barrier(union_all(scans), "text").select(
        *_build_validated_columns(layout)
    )


def read_numbered_records(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read a folder recursively into rows of `file_path`, `record_no` (zero-based) and `record_text`.

    Exports are archived and audited in this format. Line endings and empty lines are dropped.
    """
    paths_by_format = _group_paths_by_format(
        spark, files.list_files(spark, exports_dir, recursive=True)
    )
    single_field = csv_text.strip_carriage_return(col("field_0"))
    records = stage(
        union_all(
            _scan(spark, paths, csv_format._replace(header=()))
            for csv_format, paths in paths_by_format.items()
        ).select(
            substr("path", lit(len(files.qualify_path(spark, exports_dir)) + 2)).alias(
                "file_path"
            ),
            "position",
            coalesce("text", csv_text.format_csv_field(single_field), lit('""')).alias(
                "record_text"
            ),
        )
    )
    start_positions = records.groupBy("file_path").agg(F.min("position").alias("start"))
    return records.join(start_positions, "file_path").selectExpr(
        "file_path", "position - start AS record_no", "record_text"
    )


def _detect_csv_format(spark: SparkSession, path: str) -> _CsvFormat:
    sample = files.read_first_bytes(spark, path, MAX_HEADER_BYTES).decode(
        "utf-8-sig", "replace"
    )
    lines = io.StringIO(sample, newline="")
    header = tuple(
        name.strip(WHITE_SPACE) for name in next(filter(None, csv.reader(lines)), [])
    )
    if sample[: lines.tell()].endswith("\r"):
        return _CsvFormat(header, "\r")
    # Splitting on LF also handles CRLF and mixed endings, unless an empty first line's CR would be read as the header.
    return _CsvFormat(header, "\r\n" if sample.startswith("\r\n") else "\n")


def _group_paths_by_format(
    spark: SparkSession, paths: Sequence[str]
) -> dict[_CsvFormat, list[str]]:
    paths_by_format = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for path, csv_format in zip(
            paths, pool.map(partial(_detect_csv_format, spark), paths)
        ):
            paths_by_format[csv_format].append(path)
    return paths_by_format or {_CsvFormat(): []}


def _scan(spark: SparkSession, paths: list[str], csv_format: _CsvFormat) -> DataFrame:
    readable_paths, options = files.resolve_readable_paths(paths)
    reader = spark.read.schema(
        ", ".join(f"{column} string" for column in ("text", *csv_format.fields))
    ).options(**options)
    records = reader.csv(
        readable_paths,
        header=bool(csv_format.header),
        lineSep=csv_format.line_end,
        multiLine=True,
        escape='"',
        maxCharsPerColumn=MAX_FIELD_CHARS,
        columnNameOfCorruptRecord="text",
    )
    return records.filter(
        r"coalesce(text, field_0, 'kept') NOT IN ('', '\r')"
    ).selectExpr(
        f"{files.SOURCE_PATH_SQL} AS path",
        "monotonically_increasing_id() AS position",
        "*",
    )


def _map_fields_by_header(
    scan: DataFrame, csv_format: _CsvFormat, layout: ExportLayout
) -> DataFrame:
    source_fields = (
        (
            csv_format.fields[csv_format.header.index(name)]
            if name in csv_format.header
            else "NULL"
        )
        for name in layout.headers
    )
    mapped_df = scan.selectExpr(
        "path",
        "position",
        "text",
        f"{len(csv_format.header)} AS width",
        f"concat_ws('{_FIELD_SEPARATOR}', {', '.join(csv_format.fields)}) AS content",
        f"coalesce({', '.join(reversed(csv_format.fields))}) AS last_field",
        f"if({layout.headers[0] in csv_format.header}, NULL, array({', '.join(csv_format.fields)})) AS all_fields",
        *(
            f"string({field}) AS {column}"
            for field, column in zip(source_fields, layout.columns)
        ),
    )
    if layout.headers[0] in csv_format.header:
        return mapped_df
    return mapped_df.withColumn(
        "all_fields",
        transform("all_fields", lambda field: null_if_missing(_value(field))),
    )


def _value(field: Column) -> Column:
    """Strip the trailing CR left in the last field when CRLF lines are split on LF."""
    return when(
        field == col("last_field"), csv_text.strip_carriage_return(field)
    ).otherwise(field)


@cache
def _build_validated_columns(layout: ExportLayout) -> list[Column]:
    """Build columns validated against the raw text, as Spark reads empty fields as absent and closes quotes at EOF."""
    text = col("text")
    last_field = col("last_field")

    def raise_malformed_record(reason: str) -> Column:
        record = coalesce(text, translate("content", _FIELD_SEPARATOR, ","))
        return raise_error(
            format_string(
                f"{MALFORMED_RECORD_MESSAGE} in %s ({reason}): %.200s", "path", record
            )
        )

    def count_commas(column: str) -> Column:
        return octet_length(column) - octet_length(replace(column, lit(",")))

    is_multiline = last_field.contains("\n") | csv_text.strip_carriage_return(
        last_field
    ).contains("\r")
    position = (
        when(
            text.isNull()
            | (count_commas("text") - count_commas("content") >= col("width")),
            raise_malformed_record("surplus fields"),
        )
        .when(
            is_multiline & (array_join(csv_text.split_fields(text), ",") != text),
            raise_malformed_record("unbalanced quotes"),
        )
        .otherwise(col("position"))
    )
    return [
        substring_index("path", "/", -1).alias("file_name"),
        position.alias("position"),
        col("all_fields"),
        *(_value(col(column)).alias(column) for column in layout.columns),
    ]
