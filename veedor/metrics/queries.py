"""Standalone queries that build metrics tables and individual flags from a snapshot directory.

Queries use the snapshot's current thresholds. Those that accept ``root`` write their result there,
or to a new store if it is omitted.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from veedor.core import masters
from veedor.metrics import (
    buyer_flags,
    calibration,
    composite,
    contract_flags,
    indicators,
    supplier_share,
    tender_flags,
)
from veedor.metrics.calibration import Floors
from veedor.metrics.thresholds import THRESHOLDS_FILE, latest_versions, threshold_rows
from veedor.operators.joins import lookup_join, full_outer_join_all
from veedor.operators.staging import staging
from veedor.plans import metrics as tables
from veedor.session import map_concurrently
from veedor.snapshot import Snapshot
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store


def _load_inputs_with_levels(
    snapshot: Snapshot,
    contract_columns: Sequence[str] = (),
    tender_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load contracts and tenders, cleaned once for reuse, and each buyer's administrative level."""
    cleaned_dfs = (
        snapshot.contracts("nit_entidad", "orden", *contract_columns),
        snapshot.tenders("nit_entidad", "ordenentidad", *tender_columns),
    )
    contracts, tenders = map_concurrently(snapshot.reusable, cleaned_dfs)
    return contracts, tenders, masters.resolve_buyer_levels(contracts, tenders)


def _indicator_inputs(
    snapshot: Snapshot,
    contract_columns: tuple[str, ...] = (),
    tender_columns: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Call ``_load_inputs_with_levels`` with all indicator input columns plus the given ones."""
    return _load_inputs_with_levels(
        snapshot,
        indicators.CONTRACT_INPUTS + contract_columns,
        indicators.TENDER_INPUTS + tender_columns,
    )


def threshold_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table with one row per threshold value and version."""
    return threshold_rows(Snapshot(spark, data_dir).threshold_versions())


def tender_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flag tenders with a single bid or an unusually short or long time to award."""
    snapshot = Snapshot(spark, data_dir)
    flagged = tender_flags.tender_metrics(
        snapshot.tenders(*tender_flags.INPUTS), snapshot.thresholds()
    )
    return Store(spark, root).write(tables.TENDERS, flagged)


def contract_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each contract's extension in days, relative to its original term."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.contracts(*contract_flags.INPUTS)
    flagged = contract_flags.contract_metrics(contracts, snapshot.thresholds())
    return Store(spark, root).write(tables.CONTRACTS, flagged)


def supplier_shares(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each supplier's share of a buyer's spend over the trailing twelve months."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.reusable(snapshot.contracts(*supplier_share.INPUTS))
    shares = supplier_share.supplier_share_metrics(contracts, snapshot.thresholds())
    return Store(spark, root).write(tables.SUPPLIER_SHARES, shares)


def buyer_year_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure single bids, direct awards, concentration, seasonality and opacity per buyer-year."""
    snapshot = Snapshot(spark, data_dir)
    contracts, tenders, _ = _indicator_inputs(
        snapshot, masters.BUYER_CONTRACT_INPUTS, masters.BUYER_TENDER_INPUTS
    )
    buyers = masters.build_buyer_master(contracts, tenders)
    buyer_indicators = indicators.buyer_year_indicators(contracts, tenders, buyers)
    flagged = buyer_flags.buyer_year_metrics(buyer_indicators, snapshot.thresholds())
    return Store(spark, root).write(tables.BUYER_YEARS, flagged)


def single_bid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of awarded competitive tenders with a single bid, per buyer-year."""
    snapshot = Snapshot(spark, data_dir)
    _, tenders, levels = _load_inputs_with_levels(
        snapshot, tender_columns=indicators.TENDER_INPUTS
    )
    shares = lookup_join(indicators.tender_shares(tenders), levels, "nit_entidad")
    return buyer_flags.select_flag(shares, snapshot.thresholds(), "rf01_flag")


def direct_award_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of directly awarded contracts per buyer-year, by count and value."""
    snapshot = Snapshot(spark, data_dir)
    contracts, _, levels = _load_inputs_with_levels(
        snapshot, indicators.CONTRACT_INPUTS
    )
    shares = lookup_join(indicators.contract_shares(contracts), levels, "nit_entidad")
    return buyer_flags.select_flag(
        shares, snapshot.thresholds(), "rf02_flag", *buyer_flags.ACTIVITY
    )


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of spend among suppliers per buyer-year."""
    snapshot = Snapshot(spark, data_dir)
    concentration = indicators.supplier_concentration(
        snapshot.contracts(*supplier_share.INPUTS)
    )
    return buyer_flags.select_flag(concentration, snapshot.thresholds(), "rf06_flag")


def december_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of contract value signed in December per buyer-year."""
    snapshot = Snapshot(spark, data_dir)
    contracts, _, levels = _load_inputs_with_levels(
        snapshot, indicators.CONTRACT_INPUTS
    )
    shares = lookup_join(indicators.contract_shares(contracts), levels, "nit_entidad")
    return buyer_flags.select_flag(shares, snapshot.thresholds(), "rf08_flag")


def pre_election_spike(
    spark: SparkSession,
    data_dir: str,
    ban_starts: Sequence[date] = indicators.BAN_STARTS,
) -> DataFrame:
    """Flag spikes in direct awards just before the pre-election ban on them starts."""
    snapshot = Snapshot(spark, data_dir)
    contracts, _, levels = _load_inputs_with_levels(
        snapshot, indicators.CONTRACT_INPUTS
    )
    ratios = lookup_join(
        indicators.pre_election_ratio(contracts, ban_starts), levels, "nit_entidad"
    )
    return buyer_flags.select_flag(
        ratios, snapshot.thresholds(), "rf08_flag_preelectoral"
    )


def opacity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer-year by how much of its published data lacks a supplier or valid amount."""
    snapshot = Snapshot(spark, data_dir)
    share_dfs = [
        indicators.contract_shares(snapshot.contracts(*indicators.CONTRACT_INPUTS)),
        indicators.tender_shares(snapshot.tenders(*indicators.TENDER_INPUTS)),
    ]
    scored = indicators.with_opacity_score(
        full_outer_join_all(share_dfs, indicators.KEYS)
    )
    return buyer_flags.select_flag(scored, snapshot.thresholds(), "rf19_no_evaluable")


def threshold_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer-year flags that differ between the two latest threshold versions."""
    snapshot = Snapshot(spark, data_dir)
    versions = latest_versions(snapshot.threshold_versions(), 2)
    if len(versions) < 2:
        schema = "nit_entidad STRING, anio INT, bandera STRING, antes BOOLEAN, despues BOOLEAN"
        return create_local_dataframe(spark, [], schema)
    current, previous = versions
    buyer_indicators = indicators.buyer_year_indicators(*_indicator_inputs(snapshot))
    return buyer_flags.flag_changes(buyer_indicators, previous, current)


def buyer_cutoffs(
    spark: SparkSession, data_dir: str, min_samples: Floors = Floors()
) -> DataFrame:
    """Compute cutoffs for the buyer-year indicators per administrative level."""
    buyer_indicators = indicators.buyer_year_indicators(
        *_indicator_inputs(Snapshot(spark, data_dir))
    )
    return calibration.buyer_cutoffs(buyer_indicators, min_samples)


def row_cutoffs(
    spark: SparkSession, data_dir: str, min_samples: Floors = Floors()
) -> DataFrame:
    """Compute exact cutoffs for days to award and extensions across all tenders and contracts."""
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.contracts(*calibration.CONTRACT_INPUTS)
    return calibration.row_cutoffs(
        contracts, snapshot.tenders(*calibration.TENDER_INPUTS), min_samples
    )


def calibrated_thresholds(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    min_samples: Floors = Floors(),
) -> DataFrame:
    """Calibrate and write a complete thresholds file, and return its values."""
    contracts, tenders, levels = _indicator_inputs(
        Snapshot(spark, data_dir),
        calibration.CONTRACT_INPUTS,
        calibration.TENDER_INPUTS,
    )
    buyer_indicators = indicators.buyer_year_indicators(contracts, tenders, levels)
    store = Store(spark, root)
    thresholds = calibration.calibrate(
        store, buyer_indicators, contracts, tenders, min_samples
    )
    thresholds.write(spark, store.path(THRESHOLDS_FILE))
    return store.read(calibration.CUTOFFS)


def composite_risk(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank buyers per year by share of flags raised, and write the ranking with its thresholds."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, root)
    thresholds = snapshot.thresholds()
    contracts, tenders, levels = _indicator_inputs(snapshot)
    buyer_indicators = indicators.buyer_year_indicators(contracts, tenders, levels)
    scores = composite.risk_scores(
        buyer_flags.with_flags(buyer_indicators, thresholds),
        supplier_share.supplier_share_metrics(contracts, thresholds),
    )
    table = "metrics/ranking"
    with staging() as stage:
        ranking = store.write(table, composite.risk_ranking(stage(scores)))
    thresholds.write(spark, store.path(f"{table}/umbrales-{store.version(table)}.json"))
    return ranking
