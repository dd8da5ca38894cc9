"""Materialize intermediate results as Parquet in the cluster's shared storage.

A materialized table survives executor loss, truncates lineage in iterative algorithms, and gives
the optimiser accurate size statistics for choosing between broadcast and shuffle joins.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from veedor.sources.files import ScratchFolder


def _written(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back; the files are removed on application exit."""
    folder = ScratchFolder(rows.sparkSession)
    materialized_df = _written(rows, folder.path)
    folder.remove_on_exit()
    return materialized_df


@contextmanager
def staging(
    compression: str | None = None,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose files are removed when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: _written(
            rows, stack.enter_context(ScratchFolder(rows.sparkSession)), compression
        )
