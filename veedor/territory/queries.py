"""Territorial comparisons on a snapshot folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from veedor.functions.procurement import AMOUNT_CAP
from veedor.snapshot import Snapshot
from veedor.sources.reports import publish_table
from veedor.sources.store import Store
from veedor.territory import single_bids, spending
from veedor.territory.scope import (
    CANDIDATE_DEPARTMENTS,
    PILOT_DEPARTMENT,
    DEFAULT_START_DATE,
)


def department_comparison(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: date = DEFAULT_START_DATE,
    cap: int = AMOUNT_CAP,
) -> DataFrame:
    """Compare the departments, and write a report with its parameters under ``root``."""
    snapshot = Snapshot(spark, data_dir)
    comparison = spending.compare_departments(
        snapshot.raw("contratos"), snapshot.raw("procesos"), since, cap
    )
    return publish_table(
        Store(spark, root), "territories", comparison, since=since, cap=cap
    )


def modality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract count and value by department and procedure type."""
    return spending.compute_modality_mix(Snapshot(spark, data_dir).raw("contratos"))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers in each of the fourteen highest-spending departments."""
    return spending.rank_top_suppliers(Snapshot(spark, data_dir).raw("contratos"))


def direct_heavy_buyers(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = CANDIDATE_DEPARTMENTS,
) -> DataFrame:
    """Compare direct awards with all contracts per buyer in the candidate departments."""
    return spending.aggregate_direct_awards_by_buyer(
        Snapshot(spark, data_dir).raw("contratos"), candidates
    )


def single_bid_by_modality(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = CANDIDATE_DEPARTMENTS,
) -> DataFrame:
    """Return single-bid rates per procedure type, nationally and in the candidate departments."""
    return single_bids.aggregate_by_modality(
        Snapshot(spark, data_dir).raw("procesos"), candidates
    )


def single_bid_by_buyer(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = CANDIDATE_DEPARTMENTS,
) -> DataFrame:
    """Return single-bid rates and awarded value per buyer in the candidate departments."""
    return single_bids.aggregate_by_buyer(
        Snapshot(spark, data_dir).raw("procesos"), candidates
    )


def single_bid_by_municipality(
    spark: SparkSession, data_dir: str, department: str = PILOT_DEPARTMENT
) -> DataFrame:
    """Return single-bid rates per municipality in a department, by default the pilot."""
    return single_bids.aggregate_by_municipality(
        Snapshot(spark, data_dir).raw("procesos"), department
    )


def single_bid_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly single-bid rates per department alongside the national rate."""
    return single_bids.aggregate_by_year(Snapshot(spark, data_dir).raw("procesos"))
