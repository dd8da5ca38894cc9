"""Resumable loading of a dataset's CSV pages into its raw table.

The stream's checkpoint tracks which pages are loaded, so IDs never need to be ordered. Each batch
of pages is appended to the raw table and then recorded in the load log. Both appends are keyed by
batch ID, so replaying a batch after a failure is idempotent.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import monotonically_increasing_id

from veedor.functions.expressions import named_columns
from veedor.sources.csv import PAGE_OPTIONS, read_page_header
from veedor.sources.datasets import Dataset, build_string_schema
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store
from veedor.streaming.load_log import Load
from veedor.streaming.runner import MAX_FILE_AGE_OPTIONS, run_available_now

PAGE_SIZE = 50_000

logger = logging.getLogger(__name__)


class FilterConflict(ValueError):
    """Raised when an unfinished load was started with a different filter."""


@dataclass(frozen=True)
class LoadProgress:
    """Rows committed so far, an upper bound on the total, and the throughput of this run."""

    dataset: str
    rows_loaded: int
    rows_at_most: int
    rows_per_second: float

    def __str__(self) -> str:
        progress = f"{self.rows_loaded} of at most {self.rows_at_most} rows loaded"
        return f"{self.dataset}: {progress}, {self.rows_per_second:.0f} rows/s"


def _append_pages(load: Load, dataset: Dataset, pages: DataFrame, batch_id: int) -> int:
    """Append and log a batch's filtered rows, returning the count observed during the write."""
    observation = Observation()
    last_id = f"max_by({dataset.row_id}, struct(landed, line))"
    filtered_rows = (
        pages.withColumn("line", monotonically_increasing_id())
        .filter(load.where or "true")
        .observe(observation, *named_columns(n_rows="count(*)", last_id=last_id))
    )
    load.store.append(dataset.table, dataset.pinned(filtered_rows), batch_id)
    load.note_batch(batch_id, **observation.get)
    return observation.get["n_rows"]


def load_dataset(
    store: Store,
    dataset: Dataset,
    pages_dir: str,
    where: str = "",
    page_size: int = PAGE_SIZE,
    restart: bool = False,
    pages_per_commit: int | None = None,
    on_progress: Callable[[LoadProgress], None] = logger.info,
) -> None:
    """Load the rows in ``pages_dir`` that match the SQL condition ``where``.

    An unfinished load is resumed, but only with its original filter. After a complete load, or with
    ``restart``, the raw table is truncated first. ``page_size`` is the number of rows in a full
    page. ``pages_per_commit`` pages, by default one per core of the cluster, are read in parallel
    and committed together, and ``on_progress`` is called for every commit.
    """
    spark = store.spark
    page_schema = build_string_schema(read_page_header(spark, dataset, pages_dir))
    # A missing column or a mistyped filter must fail before the old table is replaced.
    empty_df = dataset.pinned(
        create_local_dataframe(spark, [], page_schema).filter(where or "true")
    )

    load = None if restart else Load.unfinished(store, dataset)
    if load is None:
        store.write(dataset.table, empty_df)
        load = Load.begin(store, dataset, where)
    elif load.where != where:
        raise FilterConflict(
            f"the unfinished load of {dataset.name} has the filter {load.where!r};"
            " finish it under that filter, or restart"
        )

    max_rows = page_size * len(spark.read.text(pages_dir).inputFiles())
    rows_before, rows_this_run, start_time = None, 0, time.monotonic()

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        nonlocal rows_before, rows_this_run
        if rows_before is None:
            rows_before = load.rows_before(batch_id) if batch_id else 0
        rows_this_run += _append_pages(load, dataset, pages, batch_id)
        rows_per_second = rows_this_run / (time.monotonic() - start_time)
        on_progress(
            LoadProgress(
                dataset.name, rows_before + rows_this_run, max_rows, rows_per_second
            )
        )

    stream = (
        spark.readStream.schema(page_schema)
        .options(**PAGE_OPTIONS, **MAX_FILE_AGE_OPTIONS)
        .option(
            "maxFilesPerTrigger",
            pages_per_commit or spark.sparkContext.defaultParallelism,
        )
        .csv(pages_dir)
        .selectExpr("*", "_metadata.file_modification_time AS landed")
    )
    run_available_now(
        stream.writeStream.foreachBatch(process_batch),
        store.stream_checkpoint(dataset.table),
    )
    load.finish()
