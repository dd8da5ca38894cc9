"""Additional red-flag queries over a snapshot directory.

Queries that take ``root`` write their detail tables there, or to a new store if it is omitted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.participants import compute_member_weights
from veedor.core.purchase_plans import get_latest_plan_lines
from veedor.core.tenders import TENDER_CLEANING
from veedor.flags import (
    awards,
    beneficiaries,
    ceilings,
    execution,
    markets,
    newcomers,
    planning,
    procedures,
    relaunches,
    sanctions,
)
from veedor.functions.procurement import AS_OF, IS_COMPETITIVE, IS_DIRECT
from veedor.metrics import supplier_share
from veedor.metrics.tender_flags import SINGLE_BID_INPUTS
from veedor.operators.staging import materialize, staging
from veedor.snapshot import Snapshot
from veedor.sources.store import Store


def award_near_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag competitive tenders awarded at, just under or above their official budget."""
    tenders = Snapshot(spark, data_dir).contested_tenders(
        "adjudicado", *awards.BUDGET_COLUMNS
    )
    return awards.compare_awards_to_budget(tenders)


def award_contract_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contracts to their awards and flag large gaps in value or time."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.contracts("fecha_de_firma", *awards.GAP_COLUMNS)
    tenders = snapshot.awarded_tenders(
        "notice_uid", "adjudicado", "valor_total_adjudicacion", "fecha_adjudicacion"
    )
    return awards.find_award_contract_gaps(contracts, tenders)


def sole_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the suppliers in each buyer's single-bid tenders."""
    snapshot = Snapshot(spark, data_dir)
    competitive = snapshot.raw("procesos").filter(IS_COMPETITIVE)
    tenders = TENDER_CLEANING.typed(
        competitive, "nit_entidad", "id_del_proceso", *SINGLE_BID_INPUTS
    )
    return awards.rank_sole_bidders(tenders, snapshot.raw("proponentes"))


def direct_award_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each buyer's legal justifications for direct awards to the national distribution."""
    contracts = Snapshot(spark, data_dir).contracts(
        *procedures.JUSTIFICATION_INPUTS, where=IS_DIRECT
    )
    return procedures.summarize_direct_award_justifications(contracts)


def short_bidding_periods(
    spark: SparkSession, data_dir: str, min_peers: int = procedures.MIN_PEERS
) -> DataFrame:
    """Find unusually short bidding periods among at least ``min_peers`` similar competitive tenders."""
    tenders = Snapshot(spark, data_dir).latest_tenders(*procedures.PERIOD_INPUTS)
    return procedures.find_short_bidding_periods(tenders, min_peers)


def low_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tenders with few responses for their market, and markets that typically get few."""
    tenders = Snapshot(spark, data_dir).contested_tenders(
        "id_del_proceso",
        "codigo_principal_de_categoria",
        "departamento_entidad",
        "modalidad_de_contratacion",
        "adjudicado",
        "respuestas_al_procedimiento",
    )
    return markets.flag_low_competition(tenders)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration per product category and department."""
    contracts = Snapshot(spark, data_dir).contracts(
        "contratista_key", "valor_del_contrato", *markets.CONTRACT_MARKET_KEYS
    )
    return markets.compute_market_concentration(contracts)


def estimated_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of contract value per market."""
    contracts = Snapshot(spark, data_dir).contracts(
        "valor_del_contrato", *markets.CONTRACT_MARKET_KEYS
    )
    return markets.estimate_value_quantiles(contracts)


def estimated_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct supplier counts per department and year, over all raw rows."""
    raw_contracts = Snapshot(spark, data_dir).raw("contratos")
    contracts = CONTRACT_CLEANING.typed(
        raw_contracts, "departamento", "fecha_de_firma", "contratista_key"
    )
    return markets.estimate_supplier_counts(contracts)


def beneficiary_spend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute monthly spend per ultimate beneficiary and write the contract-to-member allocation."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.reusable(
        snapshot.contracts("id_contrato", *beneficiaries.INPUTS)
    )
    member_weights = compute_member_weights(snapshot.raw("grupos"))
    Store(spark, root).write(
        "flags/reparto",
        beneficiaries.allocate_contracts_to_members(contracts, member_weights),
    )
    return beneficiaries.compute_monthly_spend(contracts, member_weights)


def beneficiary_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month shares of buyer spend, after splitting consortia into members."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.reusable(snapshot.contracts(*beneficiaries.INPUTS))
    return beneficiaries.compute_trailing_shares(
        contracts, compute_member_weights(snapshot.raw("grupos"))
    )


def beneficiary_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly concentration per buyer, with and without splitting consortia."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.reusable(
        snapshot.contracts("contratista_key", *beneficiaries.INPUTS)
    )
    return beneficiaries.compute_yearly_concentration(
        contracts, compute_member_weights(snapshot.raw("grupos"))
    )


def rolling_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration per buyer over a rolling three-year window."""
    contracts = Snapshot(spark, data_dir).contracts(*supplier_share.INPUTS)
    return beneficiaries.compute_rolling_concentration(contracts)


def late_publication(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Summarize publication delays per buyer on the legacy platform and write per-contract delays."""
    legacy = Snapshot(spark, data_dir).legacy_contracts(
        "uid", "nit_entidad", "fecha_de_firma", "fecha_de_cargue"
    )
    delays = Store(spark, root).write(
        "flags/demoras", execution.compute_publication_delays(legacy)
    )
    return execution.summarize_delays_by_buyer(delays)


def value_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade value additions to legacy contracts against the legal cap."""
    legacy = Snapshot(spark, data_dir).legacy_contracts(*execution.ADDITION_COLUMNS)
    return execution.grade_value_additions(materialize(legacy))


def time_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag time extensions to legacy contracts, relative to their term."""
    legacy = Snapshot(spark, data_dir).legacy_contracts(*execution.EXTENSION_INPUTS)
    return execution.flag_time_additions(legacy)


def young_company_wins(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag large contracts won within a year of the company's entry in the business register."""
    snapshot = Snapshot(spark, data_dir)
    registrations = newcomers.get_first_registration_dates(
        snapshot.raw("matriculas"), as_of
    )
    return newcomers.flag_young_company_contracts(
        snapshot.reusable(snapshot.contracts(*newcomers.INPUTS)), registrations
    )


def newcomer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that win large contracts within a year of their first public contract."""
    snapshot = Snapshot(spark, data_dir)
    legacy = snapshot.legacy_contracts(*newcomers.SIGNATURE_INPUTS)
    return newcomers.find_newcomer_wins(
        snapshot.reusable(snapshot.contracts(*newcomers.INPUTS)), legacy
    )


def sanctioned_parties(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find contracts signed after a party was sanctioned, and quarantine invalid sanctions."""
    snapshot = Snapshot(spark, data_dir)
    parsed = sanctions.parse_sanctions(snapshot.raw("sanciones"))
    Store(spark, root).write(
        "flags/sanciones_ilegibles", sanctions.find_invalid_sanctions(parsed)
    )
    return sanctions.find_sanctioned_parties(snapshot.raw("contratos"), parsed)


def fines_and_bans(
    spark: SparkSession,
    data_dir: str,
    fines: DataFrame | None = None,
    bulletins: DataFrame | None = None,
) -> DataFrame:
    """Find contracts with fined or banned suppliers; inputs default to ``multas`` and ``boletines``."""
    snapshot = Snapshot(spark, data_dir)
    contract_columns = (
        "id_contrato",
        "nit_entidad",
        "fecha_de_firma",
        "documento_contratista",
    )
    return sanctions.find_fined_or_banned_suppliers(
        CONTRACT_CLEANING.typed(snapshot.raw("contratos"), *contract_columns),
        snapshot.raw("multas") if fines is None else fines,
        snapshot.raw("boletines") if bulletins is None else bulletins,
    )


def split_purchases(
    spark: SparkSession,
    data_dir: str,
    ceiling: int = ceilings.DEFAULT_CEILING,
    min_contracts: int = ceilings.MIN_SPLIT_CONTRACTS,
    days: int = ceilings.SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Find purchases split into small contracts with one supplier that together exceed the ceiling."""
    raw_contracts = Snapshot(spark, data_dir).raw("contratos")
    contracts = CONTRACT_CLEANING.typed(raw_contracts, *ceilings.SPLIT_INPUTS)
    return ceilings.find_split_purchases(contracts, ceiling, min_contracts, days)


def split_purchases_by_family(
    spark: SparkSession,
    data_dir: str,
    ceiling: int = ceilings.DEFAULT_CEILING,
    min_contracts: int = ceilings.MIN_SPLIT_CONTRACTS,
    days: int = ceilings.SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Find ``min_contracts`` or more small purchases in a product family that sum above the ceiling."""
    raw_contracts = (
        Snapshot(spark, data_dir).raw("contratos").filter(ceilings.IS_SMALL_PURCHASE)
    )
    contracts = CONTRACT_CLEANING.typed(raw_contracts, *ceilings.FAMILY_INPUTS)
    return ceilings.find_split_purchases_by_family(
        contracts, ceiling, min_contracts, days
    )


def ceiling_bunching(
    spark: SparkSession, data_dir: str, ceiling: int = ceilings.DEFAULT_CEILING
) -> DataFrame:
    """Measure bunching of each buyer's contract values just below the small-purchase ceiling."""
    contracts = Snapshot(spark, data_dir).contracts(
        "nit_entidad",
        "modalidad_de_contratacion",
        "valor_del_contrato",
        where=ceilings.IS_SIMPLIFIED_PROCEDURE,
    )
    return ceilings.compute_bunching(contracts, ceiling)


def inferred_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each buyer's yearly small-purchase ceiling from the procedures it uses."""
    snapshot = Snapshot(spark, data_dir)
    common_columns = ("nit_entidad", "modalidad_de_contratacion")
    return ceilings.infer_ceilings(
        snapshot.contracts(
            *common_columns,
            "fecha_de_firma",
            "valor_del_contrato",
            where=IS_COMPETITIVE
        ),
        snapshot.latest_tenders(
            *common_columns, "fecha_de_publicacion", "precio_base", with_pulls=True
        ),
    )


def own_ceiling_screen(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    usual_ceiling: int = ceilings.DEFAULT_CEILING,
) -> DataFrame:
    """Flag splits and bunching against each buyer-year's inferred ceiling, and write the splits."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.reusable(
        snapshot.contracts("modalidad_de_contratacion", *ceilings.SPLIT_INPUTS)
    )
    inferred = inferred_ceilings(spark, data_dir)
    effective_ceilings = materialize(
        ceilings.resolve_effective_ceilings(contracts, inferred, usual_ceiling)
    )
    with_ceiling = ceilings.with_buyer_ceiling(contracts, effective_ceilings)
    split_params = (ceilings.MIN_SPLIT_CONTRACTS, ceilings.SPLIT_WINDOW_DAYS)
    daily_totals = materialize(
        ceilings.aggregate_daily_purchases(
            with_ceiling, "contratista_key", *split_params
        )
    )
    Store(spark, root).write(
        "flags/fraccionamientos",
        ceilings.find_buyer_ceiling_splits(daily_totals, effective_ceilings),
    )
    return ceilings.compute_buyer_ceiling_flags(
        with_ceiling, daily_totals, effective_ceilings
    )


def unplanned_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each buyer's yearly contract value with no matching purchase plan line."""
    snapshot = Snapshot(spark, data_dir)
    plan_lines = materialize(get_latest_plan_lines(snapshot.raw("plan")))
    return planning.compute_unplanned_spend(
        snapshot.contracts(*planning.INPUTS), plan_lines
    )


def relaunch_chains(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_gap_days: int = relaunches.MAX_GAP_DAYS,
) -> DataFrame:
    """Find chains of tenders cancelled and relaunched for one purchase, including rows from pulls.

    Chains are identified by tender id, so rows with a null id are written to a separate table.
    """
    tenders = Snapshot(spark, data_dir).latest_tenders(
        *relaunches.INPUTS, with_pulls=True
    )
    with staging() as stage:
        tenders = stage(tenders)
        Store(spark, root).write(
            "flags/procesos_sin_id", tenders.filter("id_del_proceso IS NULL")
        )
        return relaunches.find_relaunch_chains(
            tenders.dropna(subset="id_del_proceso"), max_gap_days
        )
