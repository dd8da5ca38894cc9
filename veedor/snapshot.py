"""Access to a data directory, with helpers that return clean data for standalone jobs."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.legacy import legacy_contracts
from veedor.core.tenders import TENDER_CLEANING
from veedor.core.versions import get_latest_records, with_arrival_time
from veedor.functions.procurement import IS_COMPETITIVE
from veedor.functions.published import as_boolean
from veedor.metrics.thresholds import Thresholds
from veedor.metrics.versions import VERSIONS, get_version, load_versions
from veedor.operators.staging import materialize
from veedor.plans import transform
from veedor.sources import files, lineage
from veedor.sources.datasets import CONTRACTS, DATASETS, TENDERS
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store


class Snapshot:
    """A data directory: either a store populated by a load job, or plain Parquet tables.

    Plain tables are named ``raw_<dataset>.parquet``, with the daily pulls in
    ``delta_<dataset>.parquet`` and the threshold versions in ``umbrales.parquet``.

    Methods that return clean data take the columns a job needs. They read only those columns from
    the store's clean layer if it is up to date, and otherwise clean the raw data on the fly.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.store = Store(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._plain(name))

    def raw(self, name: str) -> DataFrame:
        """Return a raw dataset as published, raising if a pinned column is missing."""
        dataset = DATASETS[name]
        if self._is_plain(dataset.table, f"raw_{name}"):
            return dataset.pinned(self.table(f"raw_{name}"))
        return dataset.pinned(self.store.read(dataset.table))

    def raw_states(self, *names: str) -> dict[str, str]:
        """Return a fingerprint per dataset that changes whenever its raw table does."""
        return {
            name: (
                files.get_path_fingerprint(self.spark, self._plain(f"raw_{name}"))
                if self._is_plain(DATASETS[name].table, f"raw_{name}")
                else self.store.state(DATASETS[name].table)
            )
            for name in names
        }

    def pulls(self, name: str) -> DataFrame:
        """Return all rows from a dataset's daily pulls, or an empty DataFrame if there are none."""
        dataset = DATASETS[name]
        if self._is_plain(dataset.pulls_table, f"delta_{name}"):
            return self.table(f"delta_{name}")
        if self.store.exists(dataset.pulls_table):
            return self.store.read(dataset.pulls_table)
        return with_arrival_time(create_local_dataframe(self.spark, [], dataset.schema))

    @cached_property
    def is_store(self) -> bool:
        return self.store.exists(CONTRACTS.table)

    @cached_property
    def has_clean_layer(self) -> bool:
        """Whether the directory has an up-to-date clean layer, cached on first access."""
        return self.is_store and lineage.is_current(
            self.store, transform.LAYER, self.raw_states(CONTRACTS.name, TENDERS.name)
        )

    def contracts(self, *columns: str, where: str = "true") -> DataFrame:
        """Return clean contracts. ``where`` is pushed down and must use passthrough columns."""
        if self.has_clean_layer:
            stored_df = self.store.read(transform.CONTRACTS)
            return stored_df.filter(where).select(
                *dict.fromkeys(columns or CONTRACT_CLEANING.columns)
            )
        return CONTRACT_CLEANING.clean(self.raw("contratos").filter(where), *columns)

    def tenders(self, *columns: str, where: str = "true") -> DataFrame:
        """Return clean tenders. ``where`` is pushed down and must use passthrough columns."""
        if self.has_clean_layer:
            stored_df = self.store.read(transform.TENDERS)
            return stored_df.filter(where).select(
                *dict.fromkeys(columns or TENDER_CLEANING.columns)
            )
        return TENDER_CLEANING.clean(self.raw("procesos").filter(where), *columns)

    def whole_contracts(self, stage_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return full clean contract rows without a shuffle; ``stage_fn`` stages the duplicates."""
        if self.has_clean_layer:
            return self.contracts()
        return CONTRACT_CLEANING.typed(
            CONTRACT_CLEANING.without_repeats(self.raw("contratos"), stage_fn)
        )

    def whole_tenders(self, stage_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return full clean tender rows without a shuffle; ``stage_fn`` stages the duplicates."""
        if self.has_clean_layer:
            return self.tenders()
        return TENDER_CLEANING.typed(
            TENDER_CLEANING.without_repeats(self.raw("procesos"), stage_fn)
        )

    def reusable(self, clean_df: DataFrame) -> DataFrame:
        """Materialize ``clean_df`` for reuse, unless it is already backed by the clean layer."""
        return clean_df if self.has_clean_layer else materialize(clean_df)

    def awarded_tenders(self, *columns: str, where: str = "true") -> DataFrame:
        """Return clean tenders that have been awarded."""
        is_awarded = "adjudicado" if self.has_clean_layer else as_boolean("adjudicado")
        return self.tenders(*columns, where=f"{where} AND {is_awarded}")

    def contested_tenders(self, *columns: str) -> DataFrame:
        """Return clean tenders that are competitive and awarded."""
        return self.awarded_tenders(*columns, where=IS_COMPETITIVE)

    def latest_tenders(self, *columns: str, with_pulls: bool = False) -> DataFrame:
        """Return the latest record per tender, cleaned. Rows without an id are all kept."""
        pull_dfs = [self.pulls("procesos")] if with_pulls else []
        return TENDER_CLEANING.typed(
            get_latest_records(TENDERS, self.raw("procesos"), *pull_dfs), *columns
        )

    def legacy_contracts(self, *columns: str) -> DataFrame:
        """Return clean contracts from the legacy platform."""
        return legacy_contracts(self.raw("legado"), *columns)

    def threshold_versions(self) -> DataFrame:
        if self._is_plain(VERSIONS, "umbrales"):
            return self.table("umbrales")
        return load_versions(self.store)

    def thresholds(self) -> Thresholds:
        """Return the current thresholds, which are the version with the highest id."""
        return get_version(self.threshold_versions())

    def _plain(self, name: str) -> str:
        return self.store.path(f"{name}.parquet")

    def _is_plain(self, table: str, parquet_name: str) -> bool:
        return not self.store.exists(table) and bool(
            files.glob_paths(self.spark, self._plain(parquet_name))
        )
