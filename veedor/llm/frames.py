"""Shared DataFrame helpers for document row keys, session configuration and staging."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from veedor.functions.expressions import named_columns
from veedor.operators.joins import lookup_join
from veedor.operators.staging import staging

Stage = Callable[[DataFrame], DataFrame]

ROW_KEY = {
    "doc_id": "CAST(doc_id AS BIGINT)",
    "text_hash": "xxhash64(coalesce(text, ''))",
}
TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"

# Without shuffle file cleanup, files from every step accumulate until garbage collection runs.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def workspace(
    spark: SparkSession, settings: dict[str, str] | None = None
) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame and cleans up its shuffle files.

    Staged data is kept, and ``settings`` apply to the session, until the context exits.
    """
    settings = _LOW_DISK_USAGE_CONF | (settings or {})
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        with staging() as stage:
            yield stage
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_with_row_key(docs: DataFrame, **columns: str) -> DataFrame:
    """Select each document's row key and the given SQL expressions."""
    return docs.select(*named_columns(**ROW_KEY, **columns))


def join_on_row_key(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join two DataFrames on the row key using null-safe equality."""
    return lookup_join(df, results, list(ROW_KEY), how, null_safe=True)


def without(docs: DataFrame, rejected: DataFrame, **extra_keys: str) -> DataFrame:
    """Anti-join ``docs`` to ``rejected`` on the row key and ``extra_keys``, keeping all columns."""
    join_keys = [*ROW_KEY, *extra_keys]
    keyed_docs = select_with_row_key(docs, **extra_keys, row="struct(*)")
    return lookup_join(
        keyed_docs, rejected.select(*join_keys), join_keys, "left_anti", null_safe=True
    ).select("row.*")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the ``row`` struct and add ``extra_columns``, overwriting fields of the same name."""
    row = df["row"]
    for name in extra_columns:
        row = row.withField(name, df[name])
    return df.select(row.alias("row")).select("row.*")
