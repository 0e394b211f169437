"""Read and write hand-labelled chat as Excel-style CSV, with a header row and quotes escaped by doubling."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from chatgauge.frames import (
    broadcast_if_small,
    create_empty_df,
    create_small_df,
    union_all,
)
from chatgauge.functions.labels import TASKS
from chatgauge.sources.storage import materialize, read_first_bytes
from chatgauge.sources.tables import SCHEMAS

# Multiline CSV files are not splittable, so a corpus is written as many moderately sized files.
ROWS_PER_FILE = 1_000_000

_MAX_HEADER_BYTES = 1 << 14
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_labeled_csv(corpus_df: DataFrame, path: str) -> None:
    """Write a corpus, including ``row_id``, to a new directory of CSV files."""
    corpus_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def _build_csv_reader(spark: SparkSession, header: str) -> DataFrameReader:
    """Build a CSV reader with the line separator detected from ``header``.

    The separator is set explicitly because Spark's auto-detection also rewrites line endings inside quoted fields.
    A row that does not match the schema fails the job rather than producing misaligned columns.
    """
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    return spark.read.options(
        **_CSV_OPTIONS, lineSep=line_sep, multiLine=True, mode="FAILFAST"
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with nulls, matching CSV read behaviour."""
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the non-empty files at ``path`` by header line, escaping glob characters in their paths."""
    files_by_header = defaultdict(list)
    for file in spark.read.text(path).inputFiles():
        if header := read_first_bytes(spark, file, _MAX_HEADER_BYTES).partition(b"\n")[
            0
        ]:
            files_by_header[header.decode("utf-8-sig", "replace")].append(
                re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
            )
    return files_by_header


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with ``row_id``, ``message`` and the three label columns. Empty fields are read as null.

    Line endings (CRLF or LF) are detected from each file's header. A file with mismatched columns fails the job.
    """
    schema = SCHEMAS["labeled_chat"]
    files_by_header = _group_files_by_header(spark, path)
    dfs = [
        _build_csv_reader(spark, header).csv(files, schema, enforceSchema=False)
        for header, files in files_by_header.items()
    ]
    return empty_as_null(union_all(dfs or [create_empty_df(spark, schema)]))


def read_unnumbered_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("message", *TASKS),
    first_row_id: int = 0,
) -> DataFrame:
    """Read ``columns`` by name from CRLF or LF files and assign consecutive row IDs in file name order.

    Each task reads whole files and assigns increasing IDs to their records. The IDs are materialized and then
    adjusted by a per-file offset, which avoids sorting or collecting the records.
    """
    temp_columns = [f"field_{index}" for index in range(len(columns))]
    dfs = []
    for header, files in _group_files_by_header(spark, path).items():
        header_columns = next(csv.reader([header]))
        if missing := [name for name in columns if name not in header_columns]:
            raise ValueError(
                f"{files[0]} has no column {missing[0]!r}, only {header_columns}"
            )
        raw_df = _build_csv_reader(spark, header).csv(
            files, ", ".join(f"c{index} string" for index in range(len(header_columns)))
        )
        dfs.append(
            raw_df.select(
                "_metadata.file_path",
                *(f"c{header_columns.index(name)}" for name in columns),
            )
        )
    empty_df = create_empty_df(
        spark, ", ".join(f"{name} string" for name in ("file", *temp_columns))
    )
    combined_df = empty_as_null(
        union_all(df.toDF("file", *temp_columns) for df in dfs or [empty_df])
    )
    indexed_df = materialize(
        combined_df.withColumn("place", monotonically_increasing_id()), "csv-records"
    )
    file_offsets, next_id = [], first_row_id
    for file, min_id, row_count in sorted(
        indexed_df.groupBy("file").agg(F.min("place"), count("*")).collect()
    ):
        file_offsets.append((file, next_id - min_id))
        next_id += row_count
    joined_df = indexed_df.join(
        broadcast_if_small(
            create_small_df(spark, file_offsets, "file string, shift bigint")
        ),
        "file",
    )
    return joined_df.selectExpr("place + shift", *temp_columns).toDF("row_id", *columns)
