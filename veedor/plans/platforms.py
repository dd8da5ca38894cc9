"""Build cross-platform contracts and metrics, stored separately from the current platform's."""

from pyspark.sql import DataFrame

from veedor.core import legacy
from veedor.core.contracts import IS_UNIQUE, UNIQUE_CONTRACTS_VIEW
from veedor.functions.expressions import named_columns
from veedor.metrics.buyer_flags import buyer_year_metrics
from veedor.metrics.indicators import KEYS, buyer_year_indicators
from veedor.metrics.supplier_share import supplier_share_metrics
from veedor.metrics.thresholds import Thresholds
from veedor.operators.joins import lookup_join
from veedor.operators.staging import staging
from veedor.plans import metrics, transform
from veedor.session import run_concurrently
from veedor.snapshot import Snapshot
from veedor.sources import lineage
from veedor.sources.store import Store

LAYER = "plataformas"
CONTRACTS = f"{LAYER}/contratos"
MATCHES = f"{LAYER}/pares_duplicados"
UNIQUE_CONTRACTS = f"{LAYER}/{UNIQUE_CONTRACTS_VIEW}"
BUYER_YEARS = f"{LAYER}/entidad_anio"
SUPPLIER_SHARES = f"{LAYER}/entidad_contratista_12m"
BUILD_RECORD = f"{LAYER}/build_info"


def unify_contracts(snapshot: Snapshot, core: Store, store: Store) -> DataFrame:
    """Write both platforms' contracts in the clean table's schema, unless already up to date.

    Duplicate pairs are stored for auditing, and a view filters out contracts marked as duplicates.
    """
    inputs = {
        **snapshot.raw_states("legado", "integrado"),
        "core": core.state(transform.CONTRACTS),
    }
    if not lineage.is_current(store, LAYER, inputs):
        current_contracts = core.read(transform.CONTRACTS)
        matches = store.write(
            MATCHES,
            legacy.find_cross_platform_duplicates(
                snapshot.raw("integrado"), current_contracts
            ),
        )
        with staging() as stage:
            unified = legacy.unify_platforms(
                current_contracts, snapshot.raw("legado"), matches, stage
            )
            store.write(CONTRACTS, unified)
        store.define_view(UNIQUE_CONTRACTS, CONTRACTS, IS_UNIQUE)
        lineage.record_build_lineage(store, LAYER, inputs, [MATCHES, CONTRACTS])
    store.expose(UNIQUE_CONTRACTS)
    return store.read(CONTRACTS)


def build_metrics(core: Store, store: Store, thresholds: Thresholds) -> DataFrame:
    """Write buyer-year flags and supplier shares for the unified contracts, and return the flags.

    Tenders and buyers come from the clean layer, so a buyer found only on the legacy platform has
    no level, and flags that depend on the level are not evaluated for it.
    """
    contracts = legacy.with_common_supplier_key(store.read(UNIQUE_CONTRACTS))
    tenders = core.read(transform.TENDERS)
    indicators = buyer_year_indicators(
        contracts, tenders, core.read(transform.BUYERS_TABLE)
    )
    year = named_columns(anio="year(fecha_de_firma)")
    legacy_by_buyer_year = contracts.filter("fuente = 'I'").groupBy(
        "nit_entidad", *year
    )
    buyer_years = buyer_year_metrics(indicators, thresholds)
    with_legacy_counts = lookup_join(
        buyer_years, legacy_by_buyer_year.count(), KEYS, null_safe=True
    ).select(*buyer_years.columns, *named_columns(n_legado="coalesce(count, 0)"))
    written_buyer_years, _, *input_counts = run_concurrently(
        store.spark,
        lambda: store.write(BUYER_YEARS, with_legacy_counts),
        lambda: store.write(
            SUPPLIER_SHARES, supplier_share_metrics(contracts, thresholds)
        ),
        contracts.count,
        tenders.count,
    )
    store.write(
        BUILD_RECORD, metrics.build_record(store.spark, thresholds, *input_counts)
    )
    return written_buyer_years
