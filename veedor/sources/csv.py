"""Read and write the portal's CSV dialect: header, quoting, doubled quotes, multiline values."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from veedor.functions.expressions import named_columns
from veedor.operators.rows import union_all
from veedor.sources import files
from veedor.sources.datasets import COLUMN_ALIASES, Dataset, build_string_schema

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail fast on a page with a mismatched header or a truncated row.
PAGE_OPTIONS = {
    **_DIALECT,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?{}\[\]]")


def write_csv(
    df: DataFrame,
    output_dir: str,
    page_size: int = 0,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV files of at most ``page_size`` rows (0 for no limit) to a new directory."""
    writer = df.write.options(
        **_DIALECT, header=True, quoteAll=True, maxRecordsPerFile=page_size
    )
    writer.partitionBy(*partition_by).csv(output_dir, compression=compression)


def read_page_header(
    spark: SparkSession, dataset: Dataset, pages_dir: str
) -> list[str]:
    """Return the column names from one page's header, falling back to the pinned columns."""
    return spark.read.options(**PAGE_OPTIONS).csv(pages_dir).columns or list(
        dataset.columns
    )


def read_pages(spark: SparkSession, dataset: Dataset, pages_dir: str) -> DataFrame:
    """Read the pinned columns from pages that share a header. Empty strings become null."""
    schema = build_string_schema(read_page_header(spark, dataset, pages_dir))
    return dataset.pinned(
        spark.read.options(**PAGE_OPTIONS).schema(schema).csv(pages_dir)
    )


def _read_export_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    with files.open_lines(spark, path) as lines:
        non_blank_lines = filter(
            str.strip, (line.removeprefix("\ufeff") for line in lines)
        )
        return tuple(
            COLUMN_ALIASES.get(name, name)
            for name in next(csv.reader(non_blank_lines), ())
        )


def read_exports(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    name_pattern: str = "*.csv",
) -> DataFrame:
    """Recursively read CSV files into one all-string DataFrame, matching columns by header.

    Columns missing from a file are null for its rows, and any unrequested columns are ignored.
    A file with none of the requested columns is rejected. Files that share a header are read in
    a single scan, which fails on a row with too few or too many fields.
    """
    listing = spark.read.text(
        input_dir, recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    paths_by_header = defaultdict(list)
    for path in sorted(map(unquote, listing.inputFiles())):
        paths_by_header[_read_export_header(spark, path)].append(path)
    if not paths_by_header:
        raise FileNotFoundError(f"there is no file {name_pattern} below {input_dir}")

    def read_file_group(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        if not set(header) & set(columns):
            raise ValueError(
                f"the header of {paths[0]} has none of the expected columns"
            )
        positional_columns = [f"cell_{index}" for index in range(len(header))]
        reader = spark.read.schema(build_string_schema(positional_columns)).options(
            **PAGE_OPTIONS
        )
        escaped_paths = [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path) for path in paths]
        df = reader.csv(escaped_paths, enforceSchema=True)
        column_map = dict(zip(header, positional_columns))
        return df.select(
            *named_columns(
                **{name: column_map.get(name, "string(NULL)") for name in columns}
            )
        )

    return union_all(read_file_group(*group) for group in paths_by_header.items())
