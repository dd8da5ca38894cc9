"""Stage 2: build the clean layer from the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from veedor.core import masters
from veedor.core.contracts import (
    CONTRACT_CLEANING,
    IS_UNIQUE,
    UNIQUE_CONTRACTS_VIEW,
    build_contract_table,
)
from veedor.core.tenders import TENDER_CLEANING
from veedor.core.versions import is_merged
from veedor.functions.expressions import literal, named_columns
from veedor.operators.rows import union_all
from veedor.operators.staging import staging
from veedor.session import run_concurrently
from veedor.sources import datasets, lineage
from veedor.sources.store import COMPRESSION, Store
from veedor.streaming.load_log import require_complete_loads

LAYER = "core"
CONTRACTS = "core/contratos"
TENDERS = "core/procesos"
BUYERS_TABLE = "core/entidades"
SUPPLIERS_TABLE = "core/contratistas"
TABLES = (CONTRACTS, TENDERS, BUYERS_TABLE, SUPPLIERS_TABLE)
UNIQUE_CONTRACTS_TABLE = f"core/{UNIQUE_CONTRACTS_VIEW}"

_PARTY_COLUMNS = (*masters.SUPPLIER_INPUTS, *masters.BUYER_CONTRACT_INPUTS)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, labeled with the last segment of its path."""
    return union_all(
        df.agg(
            *named_columns(tabla=literal(name.rpartition("/")[2]), n_filas="count(*)")
        )
        for name, df in tables.items()
    )


def write_master_tables(
    store: Store, contracts: DataFrame, tenders: DataFrame
) -> list[DataFrame]:
    """Write the buyer and supplier master tables from clean rows and return the stored tables."""
    return run_concurrently(
        store.spark,
        lambda: store.write(
            BUYERS_TABLE, masters.build_buyer_master(contracts, tenders)
        ),
        lambda: store.write(SUPPLIERS_TABLE, masters.build_supplier_master(contracts)),
    )


def build_core(
    store: Store,
    raw_contracts: DataFrame,
    raw_tenders: DataFrame,
    raw_states: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the four clean tables, define the unique contracts view and return row counts.

    Deduplication and name resolution use narrow projections, staged until the build ends, so full
    rows go directly from the raw table to the clean one. Other jobs reuse the layer as long as the
    raw tables still match ``raw_states``.
    """
    states = raw_states or {}

    def is_dataset_merged(dataset: datasets.Dataset) -> bool:
        return is_merged(store, dataset, states.get(dataset.name))

    with staging(COMPRESSION) as stage:
        deduped_contracts, deduped_tenders = run_concurrently(
            store.spark,
            lambda: CONTRACT_CLEANING.without_repeats(
                raw_contracts, stage, is_dataset_merged(datasets.CONTRACTS)
            ),
            lambda: TENDER_CLEANING.without_repeats(
                raw_tenders, stage, is_dataset_merged(datasets.TENDERS)
            ),
        )
        typed_contracts = CONTRACT_CLEANING.typed(deduped_contracts)
        typed_tenders = TENDER_CLEANING.typed(deduped_tenders)
        contract_parties = stage(
            CONTRACT_CLEANING.typed(deduped_contracts, *_PARTY_COLUMNS)
        )
        tender_buyers = TENDER_CLEANING.typed(
            deduped_tenders, *masters.BUYER_TENDER_INPUTS
        )
        buyers, suppliers = write_master_tables(store, contract_parties, tender_buyers)
        suppliers_with_variants = stage(
            masters.find_suppliers_with_name_variants(contract_parties, suppliers)
        )
        contracts, tenders = run_concurrently(
            store.spark,
            lambda: store.write(
                CONTRACTS,
                build_contract_table(typed_contracts, buyers, suppliers_with_variants),
            ),
            lambda: store.write(
                TENDERS, masters.with_buyer_name(typed_tenders, buyers)
            ),
        )
    store.define_view(UNIQUE_CONTRACTS_TABLE, CONTRACTS, IS_UNIQUE)
    lineage.record_build_lineage(store, LAYER, states, TABLES)
    return row_counts(
        {
            CONTRACTS: contracts,
            TENDERS: tenders,
            BUYERS_TABLE: buyers,
            SUPPLIERS_TABLE: suppliers,
            UNIQUE_CONTRACTS_VIEW: store.expose(UNIQUE_CONTRACTS_TABLE),
        }
    )


def transform(store: Store) -> DataFrame:
    """Rebuild the clean layer from the store's raw tables, failing if a load is incomplete."""
    sources = (datasets.CONTRACTS, datasets.TENDERS)
    require_complete_loads(store, *sources)
    states = {dataset.name: store.state(dataset.table) for dataset in sources}
    return build_core(
        store, *(store.read(dataset.table) for dataset in sources), states
    )
