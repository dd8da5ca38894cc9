"""Contract version history and its derived tables, updated incrementally from the daily pulls.

The history is append-only: the snapshot first, then one batch per run of pulls. A run reads and
recomputes only the affected contracts or buyers, and appends their new rows. Because it recomputes
from all their versions, late data, duplicate deliveries and reruns all produce the same tables.
"""

from functools import partial

from pyspark.sql import DataFrame

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.versions import ARRIVAL_TIME_COLUMN, RECENCY_COLUMNS, with_arrival_time
from veedor.functions.expressions import named_columns
from veedor.functions.procurement import addition_fraction, addition_grade, is_priced
from veedor.metrics import supplier_share
from veedor.metrics.thresholds import Thresholds
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import greatest_row
from veedor.operators.rows import union_all
from veedor.operators.staging import staging
from veedor.sources.datasets import CONTRACTS
from veedor.sources.store import Store
from veedor.streaming.keyed import KeyedLog
from veedor.streaming.runner import BATCH_ID_COLUMN, run_available_now, latest_changes

HISTORY_TABLE = "live/versiones_contratos"
QUARANTINE_TABLE = "live/contratos_sin_id"
BUYER_CONTRACTS_TABLE = "live/contratos_por_entidad"
ADDITIONS_TABLE = "live/adiciones"
SUPPLIER_SHARES_TABLE = "live/entidad_contratista_12m"

EXTRACT_SCHEMA = CONTRACTS.schema.add(ARRIVAL_TIME_COLUMN, "timestamp")

_CONTRACT_KEY = CONTRACTS.natural_key


def build_contract_versions(raw_contracts: DataFrame) -> DataFrame:
    """Select and clean the tracked columns of each raw contract row."""
    return CONTRACT_CLEANING.typed(
        with_arrival_time(raw_contracts),
        _CONTRACT_KEY,
        "socrata_updated_at",
        "socrata_id",
        ARRIVAL_TIME_COLUMN,
        "dias_adicionados",
        *supplier_share.INPUTS,
    )


def _get_history_log(store: Store) -> KeyedLog:
    return KeyedLog(store, HISTORY_TABLE, _CONTRACT_KEY)


def _get_quarantine_log(store: Store) -> KeyedLog:
    """Return the log of rows with no contract ID, which keeps only the latest per row ID."""
    deduplicate = partial(greatest_row, keys=["socrata_id"], by=RECENCY_COLUMNS)
    return KeyedLog(store, QUARANTINE_TABLE, "socrata_id", deduplicate)


def read_quarantined_rows(store: Store) -> DataFrame:
    """Read the rows excluded from this module's tables because they have no contract ID."""
    return _get_quarantine_log(store).read()


def get_or_create_history(store: Store, raw_contracts: DataFrame) -> DataFrame:
    """Return the stored history, initializing it from the snapshot if it does not exist."""
    history_log = _get_history_log(store)
    if not history_log.exists():
        with staging() as stage:
            versions = stage(build_contract_versions(raw_contracts))
            _get_quarantine_log(store).start(
                versions.filter(f"{_CONTRACT_KEY} IS NULL")
            )
            history_log.start(versions.dropna(subset=_CONTRACT_KEY))
    return history_log.read()


def _append_history(store: Store, versions: DataFrame) -> DataFrame:
    """Append incoming versions and return the full history of the affected contracts."""
    with staging() as stage:
        versions = stage(versions)
        _get_quarantine_log(store).append(versions.filter(f"{_CONTRACT_KEY} IS NULL"))
        return _get_history_log(store).rows_of(
            _get_history_log(store).append(versions.dropna(subset=_CONTRACT_KEY))
        )


def compute_contract_additions(history: DataFrame) -> DataFrame:
    """Compute the value and days added between each changed contract's first and last version."""
    versions = greatest_row(
        history, [_CONTRACT_KEY, "socrata_updated_at"], RECENCY_COLUMNS
    )
    terms = "struct(socrata_updated_at, valor_del_contrato, coalesce(dias_adicionados, 0L) AS days)"
    version_summary = versions.groupBy(_CONTRACT_KEY).agg(
        *named_columns(
            n_versiones="count(*)",
            valor_inicial=f"min({terms}).valor_del_contrato",
            valor_actual=f"max({terms}).valor_del_contrato",
            dias_nuevos=f"max({terms}).days - min({terms}).days",
        )
    )
    added_value = f"IF({is_priced('valor_actual')}, valor_actual - valor_inicial, NULL)"
    return version_summary.filter("n_versiones > 1").select(
        _CONTRACT_KEY,
        "n_versiones",
        "valor_inicial",
        "valor_actual",
        *named_columns(
            pct_adicion=addition_fraction(added_value, "valor_inicial"),
            nivel=addition_grade(added_value, "valor_inicial"),
        ),
        "dias_nuevos",
    )


def track_additions(
    store: Store, raw_contracts: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Process new rows from the ``pulls`` stream and return the current contract additions."""
    additions_log = KeyedLog(
        store,
        ADDITIONS_TABLE,
        _CONTRACT_KEY,
        partial(latest_changes, keys=[_CONTRACT_KEY]),
    )

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        additions_log.append(
            compute_contract_additions(_append_history(store, versions)), batch_id
        )

    if not additions_log.exists():
        additions_log.start(
            compute_contract_additions(get_or_create_history(store, raw_contracts))
        )
    run_available_now(
        build_contract_versions(pulls).writeStream.foreachBatch(process_batch),
        additions_log.checkpoint,
    )
    return additions_log.read()


def _get_buyer_contracts_log(store: Store) -> KeyedLog:
    """Return the log of each buyer's current contracts; ``vigente = false`` marks a tombstone."""

    def get_current_contracts(changes: DataFrame) -> DataFrame:
        return latest_changes(changes, ["nit_entidad", _CONTRACT_KEY]).filter("vigente")

    return KeyedLog(store, BUYER_CONTRACTS_TABLE, "nit_entidad", get_current_contracts)


def _get_supplier_shares_log(store: Store) -> KeyedLog:
    """Return the supplier shares log.

    A row with a null month is a tombstone for all of that buyer's rows from earlier batches.
    """

    def drop_superseded_rows(changes: DataFrame) -> DataFrame:
        tombstones = changes.filter("mes IS NULL").groupBy("nit_entidad")
        latest_tombstones = tombstones.agg(
            *named_columns(replaced_in=f"max({BATCH_ID_COLUMN})")
        )
        shares = lookup_join(
            changes.filter("mes IS NOT NULL"), latest_tombstones, "nit_entidad"
        )
        return shares.filter(f"({BATCH_ID_COLUMN} < replaced_in) IS NOT TRUE").drop(
            "replaced_in"
        )

    return KeyedLog(store, SUPPLIER_SHARES_TABLE, "nit_entidad", drop_superseded_rows)


def build_supplier_shares(
    store: Store, raw_contracts: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute and store trailing supplier shares from the latest version of each contract."""
    with staging() as stage:
        latest_versions = greatest_row(
            get_or_create_history(store, raw_contracts),
            [_CONTRACT_KEY],
            RECENCY_COLUMNS,
        )
        current_contracts = stage(
            latest_versions.selectExpr(
                _CONTRACT_KEY, *supplier_share.INPUTS, "true AS vigente"
            )
        )
        _get_buyer_contracts_log(store).start(current_contracts)
        _get_supplier_shares_log(store).start(
            supplier_share.supplier_share_metrics(current_contracts, thresholds)
        )
    return _get_supplier_shares_log(store).read()


def refresh_supplier_shares(
    store: Store, pulls: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Merge a run of pulls and replace the supplier shares of the affected buyers.

    A buyer is affected if any version of a pulled contract references it, so a contract reassigned
    to another buyer is removed from the previous buyer's metrics.
    """
    with staging() as stage:
        versions = stage(_append_history(store, build_contract_versions(pulls)))
        latest_versions = greatest_row(
            versions, [_CONTRACT_KEY], RECENCY_COLUMNS
        ).withColumnRenamed("nit_entidad", "owner")
        contract_buyer_pairs = (
            versions.select(_CONTRACT_KEY, "nit_entidad").dropna().distinct()
        )
        changes = lookup_join(
            contract_buyer_pairs, latest_versions, _CONTRACT_KEY
        ).selectExpr(
            _CONTRACT_KEY, *supplier_share.INPUTS, "nit_entidad <=> owner AS vigente"
        )
        affected_buyers = (
            _get_buyer_contracts_log(store)
            .append(changes)
            .select("nit_entidad")
            .distinct()
        )
        buyer_contracts = stage(
            _get_buyer_contracts_log(store).rows_of(affected_buyers)
        )
        recomputed_shares = supplier_share.supplier_share_metrics(
            buyer_contracts, thresholds
        )
        _get_supplier_shares_log(store).append(
            union_all([recomputed_shares, affected_buyers])
        )
    return _get_supplier_shares_log(store).read()
