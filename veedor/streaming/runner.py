"""Helpers for streaming from a landing folder, running the query and tracking its batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from veedor.operators.ordering import greatest_row

# Holds the ID of the batch that wrote each row.
BATCH_ID_COLUMN = "lote"

# By default a file stream skips files whose timestamp is a week older than the newest it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.options(**MAX_FILE_AGE_OPTIONS).parquet(folder)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_batch_id(df: DataFrame, batch_id: int = -1) -> DataFrame:
    """Add the batch ID column; -1 marks rows that predate the stream."""
    return df.selectExpr("*", f"{batch_id}L AS {BATCH_ID_COLUMN}")


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current state of a change log: the row with the highest batch ID per key."""
    return greatest_row(changes, keys, [BATCH_ID_COLUMN])
