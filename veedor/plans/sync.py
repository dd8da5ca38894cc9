"""Daily sync of an existing store: upsert extracts, refresh both layers and report flag changes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from veedor.core.versions import ARRIVAL_TIME_COLUMN, upsert_pulls, mark_merged
from veedor.functions.expressions import literal, named_columns
from veedor.metrics.buyer_flags import FLAGS
from veedor.metrics.indicators import KEYS
from veedor.operators.joins import full_outer_join_all
from veedor.operators.staging import staging
from veedor.plans import layers, metrics
from veedor.session import run_concurrently
from veedor.snapshot import Snapshot
from veedor.sources import files
from veedor.sources.csv import read_pages
from veedor.sources.datasets import CONTRACTS, DATASETS, TENDERS, Dataset
from veedor.sources.store import Store
from veedor.streaming.load_log import load_state, require_complete_loads

PULL_LOG = "sync/entregas"
FLAG_CHANGES_TABLE = "sync/cambios"

# Metrics reported before and after a sync, mapped to their columns in the buyer-year table.
_METRIC_COLUMNS = {
    "n_contratos": "n_contratos",
    "n_competitivos": "rf01_n_competitivos",
    "valor": "valor_total_sano",
}


def read_landed_extracts(store: Store, landing_dir: str) -> dict[str, DataFrame]:
    """Read landed contract and tender CSV pages, using file modification time as arrival time."""
    folders = {
        dataset: f"{landing_dir}/{dataset.name}" for dataset in (CONTRACTS, TENDERS)
    }
    extracts = {
        dataset.name: read_pages(store.spark, dataset, folder).selectExpr(
            "*", f"_metadata.file_modification_time AS {ARRIVAL_TIME_COLUMN}"
        )
        for dataset, folder in folders.items()
        if files.glob_paths(store.spark, f"{folder}/*")
    }
    if not extracts:
        raise FileNotFoundError(
            f"there are no pages in {' or '.join(folders.values())}"
        )
    return extracts


def refresh_buyer_years(store: Store) -> DataFrame:
    """Rebuild the clean and metrics layers if stale, and return the buyer-year table."""
    snapshot = Snapshot(store.spark, store.root)
    metrics_store = layers.ensure_metrics_layer(
        snapshot, layers.ensure_clean_layer(snapshot, store), store
    )
    return metrics_store.read(metrics.BUYER_YEARS)


def compare_buyer_year_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before/after metrics and added/removed flags for each buyer-year in either table."""
    active_flags_sql = ", ".join(f"IF({flag}, {literal(flag)}, NULL)" for flag in FLAGS)
    compared_columns = {
        **_METRIC_COLUMNS,
        "banderas": f"array_compact(array({active_flags_sql}))",
    }
    tables_by_suffix = {"antes": before, "despues": after}
    suffixed_tables = [
        table.select(
            *KEYS,
            *named_columns(
                **{f"{name}_{suffix}": expr for name, expr in compared_columns.items()}
            ),
        )
        for suffix, table in tables_by_suffix.items()
    ]
    old_flags, new_flags = (
        f"coalesce(banderas_{suffix}, array())" for suffix in tables_by_suffix
    )
    return full_outer_join_all(suffixed_tables, KEYS).select(
        *KEYS,
        *(
            f"{name}_{suffix}"
            for name in _METRIC_COLUMNS
            for suffix in tables_by_suffix
        ),
        *named_columns(
            banderas_nuevas=f"array_except({new_flags}, {old_flags})",
            banderas_retiradas=f"array_except({old_flags}, {new_flags})",
        ),
    )


def _merge_extracts(
    store: Store, dataset: Dataset, pulled: DataFrame, run: str, scope: str
) -> None:
    """Store a run's extracts and upsert them into the raw table, applying its load filter."""
    incoming = pulled.select(
        *dataset.columns,
        *named_columns(**{ARRIVAL_TIME_COLUMN: f"timestamp({ARRIVAL_TIME_COLUMN})"}),
    )
    stored_batch = store.append(dataset.pulls_table, incoming, run)
    with staging() as stage:
        merged = upsert_pulls(dataset, store.read(dataset.table), stored_batch, stage)
        store.write(dataset.table, merged.filter(scope or "true"))
    mark_merged(store, dataset)
    log_columns = named_columns(
        run=literal(run),
        dataset=literal(dataset.name),
        n_rows="count(*)",
        last_received=f"max({ARRIVAL_TIME_COLUMN})",
        merged_at="now()",
    )
    store.append(PULL_LOG, stored_batch.agg(*log_columns), f"{run}-{dataset.name}")


def sync(store: Store, extracts: Mapping[str, DataFrame], run: str) -> DataFrame:
    """Upsert each dataset's extracts, refresh the clean and metrics layers and log flag changes.

    The baseline flags are saved under the run name before any data changes, and the upsert is
    idempotent, so an interrupted run can be completed by rerunning it.
    """
    require_complete_loads(store, CONTRACTS, TENDERS)
    baseline_table = f"sync/antes/{store.batch_name(run)}"
    if not store.exists(baseline_table):
        store.write(
            baseline_table,
            refresh_buyer_years(store).select(*KEYS, *_METRIC_COLUMNS.values(), *FLAGS),
        )
    load_filters = dict(
        load_state(store).select("dataset", "where_sql").take(len(DATASETS))
    )
    merge_tasks = (
        partial(
            _merge_extracts, store, DATASETS[name], df, run, load_filters.get(name, "")
        )
        for name, df in extracts.items()
    )
    run_concurrently(store.spark, *merge_tasks)
    flag_changes = compare_buyer_year_flags(
        store.read(baseline_table), refresh_buyer_years(store)
    )
    return store.append(
        FLAG_CHANGES_TABLE,
        flag_changes.select(*named_columns(run=literal(run)), "*"),
        run,
    ).drop("run")
