"""Log-structured tables that are appended to in batches and support selective reads by key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from veedor.functions.expressions import named_columns
from veedor.operators.joins import lookup_join
from veedor.sources.store import Store
from veedor.streaming.runner import BATCH_ID_COLUMN, with_batch_id

# Rows are sorted by this hash of their key, so scans can use Parquet statistics for data skipping.
SHARD_COLUMN = "tramo"
_NUM_SHARDS = 1 << 16

MAX_BATCHES = 16


@dataclass(frozen=True)
class KeyedLog:
    """A stored table whose rows are tagged with the ID of the batch that appended them.

    After ``MAX_BATCHES`` appends it is compacted into one folder, retaining only the rows that
    ``fold`` returns. This bounds the number of folders per read and removes superseded rows.
    """

    store: Store
    table: str
    key: str
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a stream that writes to this table."""
        return self.store.path(f"{self.table}/checkpoint")

    def exists(self) -> bool:
        return self.store.exists(self.table)

    def start(self, rows: DataFrame) -> None:
        """Overwrite the table with initial rows that precede every batch."""
        self._rewrite(self._sharded(with_batch_id(rows)))

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append rows and return them as stored.

        Retrying a ``batch`` overwrites its previous attempt. If ``batch`` is omitted, the rows get
        a batch ID greater than any assigned before.
        """
        num_folders = len(self.store.current_folders(self.table))
        if num_folders > MAX_BATCHES:
            compaction_filter = (
                "true" if batch is None else f"{BATCH_ID_COLUMN} <> {batch}"
            )
            self._rewrite(
                self.fold(self.store.read(self.table).filter(compaction_filter))
            )
            num_folders = 1
        if batch is None:
            batch = int(self.store.version(self.table)[1:]) << 32 | num_folders
        sorted_rows = self._sharded(with_batch_id(rows, batch)).sortWithinPartitions(
            SHARD_COLUMN
        )
        return self.store.append(self.table, sorted_rows, batch).drop(
            SHARD_COLUMN, BATCH_ID_COLUMN
        )

    def read(self) -> DataFrame:
        """Read the table with ``fold`` applied."""
        return self.fold(self.store.read(self.table)).drop(
            SHARD_COLUMN, BATCH_ID_COLUMN
        )

    def rows_of(self, keys: DataFrame, where: str = "true") -> DataFrame:
        """Like ``read``, but only for the keys in ``keys``, which is evaluated twice."""
        distinct_keys = keys.select(self.key).distinct()
        shards = self._sharded(keys).select(SHARD_COLUMN).distinct().collect()
        shards_sql = ", ".join(str(shard) for (shard,) in shards) or "NULL"
        shard_rows = self.store.read(self.table).filter(
            f"{SHARD_COLUMN} IN ({shards_sql}) AND {where}"
        )
        return self.fold(lookup_join(shard_rows, distinct_keys, self.key, "semi")).drop(
            SHARD_COLUMN, BATCH_ID_COLUMN
        )

    def _sharded(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "*",
            *named_columns(**{SHARD_COLUMN: f"pmod(hash({self.key}), {_NUM_SHARDS})"}),
        )

    def _rewrite(self, rows: DataFrame) -> None:
        # The row hash acts as a salt, spreading a skewed key across several files.
        partitioned_rows = rows.repartitionByRange(
            SHARD_COLUMN, xxhash64(*rows.columns)
        )
        self.store.write(
            self.table, partitioned_rows.sortWithinPartitions(SHARD_COLUMN)
        )
