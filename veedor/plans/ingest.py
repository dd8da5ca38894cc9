"""Stage one: ingest CSV pages into the raw tables."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal
from veedor.functions.published import as_date
from veedor.session import run_concurrently
from veedor.sources.csv import read_exports
from veedor.sources.datasets import DATASETS
from veedor.sources.store import Store
from veedor.streaming.load import PAGE_SIZE, LoadProgress, load_dataset, logger
from veedor.streaming.load_log import Load, load_state

# The datasets that the clean layer is built from.
MAIN_DATASETS = ("contratos", "procesos")
LOAD_STATE = "raw/load_state"


def load_datasets(
    store: Store,
    landing_dir: str,
    dataset_names: Sequence[str] = MAIN_DATASETS,
    where: str = "",
    page_size: int = PAGE_SIZE,
    restart: bool = False,
    pages_per_commit: int | None = None,
    on_progress: Callable[[LoadProgress], None] = logger.info,
) -> DataFrame:
    """Load each dataset from its folder of pages under ``landing_dir`` and write the load state.

    See ``load_dataset`` for the other parameters.
    """
    load_args = (where, page_size, restart, pages_per_commit, on_progress)

    def load(name: str) -> None:
        load_dataset(store, DATASETS[name], f"{landing_dir}/{name}", *load_args)

    run_concurrently(store.spark, *(partial(load, name) for name in dataset_names))
    return store.write(LOAD_STATE, load_state(store))


def contract_scope(department: str, signed_since: date) -> str:
    """Build a load filter for a department's contracts signed on or after ``signed_since``."""
    date_filter = f"{as_date('fecha_de_firma')} >= {literal(signed_since)}"
    return f"departamento = {literal(department)} AND {date_filter}"


def load_exports(
    store: Store, name: str, folder: str, file_pattern: str = "*.csv"
) -> DataFrame:
    """Overwrite a raw table from a folder of bulk exports, whose headers may differ."""
    dataset = DATASETS[name]
    exports_df = read_exports(store.spark, folder, dataset.columns, file_pattern)
    raw_df = store.write(dataset.table, exports_df)
    load = Load.begin(store, dataset)
    load.note_batch(0, raw_df.count())
    load.finish()
    return raw_df
