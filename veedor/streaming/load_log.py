"""The load log and the per-dataset load state derived from it."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns, is_in
from veedor.sources.datasets import Dataset
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store

LOAD_LOG_TABLE = "raw/load_log"

_SCHEMA = """dataset STRING, table_version STRING, where_sql STRING, batch BIGINT, n_rows BIGINT,
    last_id STRING, complete BOOLEAN, logged_at TIMESTAMP"""


class UnfinishedLoad(RuntimeError):
    """Raised when a raw table is only partially loaded."""


def _read_log_entries(store: Store) -> DataFrame:
    if store.exists(LOAD_LOG_TABLE):
        return store.read(LOAD_LOG_TABLE)
    return create_local_dataframe(store.spark, [], _SCHEMA)


def _build_load_filter(dataset: str, table_version: str) -> str:
    return f"dataset = {literal(dataset)} AND table_version = {literal(table_version)}"


def load_state(store: Store) -> DataFrame:
    """Summarize each dataset's latest load: filter, last ID, row count, status and timestamps."""
    aggregations = {
        "where_sql": "max(where_sql)",
        "last_id": "max_by(last_id, batch) FILTER (WHERE n_rows > 0)",
        "rows_loaded": "sum(n_rows)",
        "complete": "bool_or(complete)",
        "started_at": "min(logged_at)",
        "updated_at": "max(logged_at)",
    }
    return (
        _read_log_entries(store)
        .repartition("dataset")
        .groupBy("dataset", "table_version")
        .agg(*named_columns(**aggregations))
        .groupBy("dataset")
        .agg(
            *named_columns(
                latest=f"max(struct(table_version, {', '.join(aggregations)}))"
            )
        )
        .select("dataset", "latest.*")
    )


def require_complete_loads(store: Store, *datasets: Dataset) -> None:
    """Raise ``UnfinishedLoad`` if any of the datasets has a started but unfinished load."""
    dataset_filter = is_in("dataset", (dataset.name for dataset in datasets))
    incomplete_load = (
        load_state(store).filter(f"{dataset_filter} AND NOT complete").first()
    )
    if incomplete_load:
        raise UnfinishedLoad(
            f"the load of {incomplete_load.dataset} is not complete; run it again"
        )


@dataclass(frozen=True)
class Load:
    """A load into one version of a raw table. Logging a step again overwrites its entry."""

    store: Store
    dataset: str
    table_version: str
    where: str

    @classmethod
    def begin(cls, store: Store, dataset: Dataset, where: str = "") -> "Load":
        """Log the start of a load into a newly created raw table."""
        load = cls(store, dataset.name, store.version(dataset.table), where)
        load._note("start")
        return load

    @classmethod
    def unfinished(cls, store: Store, dataset: Dataset) -> "Load | None":
        """Return the incomplete load for the current raw table version, if there is one."""
        if not store.exists(dataset.table):
            return None
        version = store.version(dataset.table)
        state = (
            load_state(store).filter(_build_load_filter(dataset.name, version)).first()
        )
        if state is None or state.complete:
            return None
        return cls(store, dataset.name, version, state.where_sql)

    def note_batch(self, batch: int, n_rows: int, last_id: str | None = None) -> None:
        self._note(str(batch), batch, n_rows, last_id)

    def finish(self) -> None:
        self._note("end")

    def rows_before(self, batch: int) -> int:
        """Return the number of rows committed before ``batch``."""
        prior_batches_filter = f"{_build_load_filter(self.dataset, self.table_version)} AND batch < {batch}"
        return (
            _read_log_entries(self.store)
            .filter(prior_batches_filter)
            .selectExpr("sum(n_rows)")
            .first()[0]
        )

    def _note(
        self, step: str, batch: int = -1, n_rows: int = 0, last_id: str | None = None
    ) -> None:
        load_key = (self.dataset, self.table_version)
        entry = (
            *load_key,
            self.where,
            batch,
            n_rows,
            last_id,
            step == "end",
            datetime.now(UTC),
        )
        entry_df = create_local_dataframe(self.store.spark, [entry], _SCHEMA)
        self.store.append(LOAD_LOG_TABLE, entry_df, "-".join([*load_key, step]))
