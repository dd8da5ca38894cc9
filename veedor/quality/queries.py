"""Data quality jobs on a snapshot. Jobs that accept ``root`` write there, or to a new store."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from veedor.core.participants import deduplicate_bids
from veedor.functions.procurement import AS_OF
from veedor.operators.rows import union_all
from veedor.quality import anchors, dates, links, profile, samples
from veedor.session import run_concurrently
from veedor.snapshot import Snapshot
from veedor.sources.datasets import CONTRACTS, DATASETS, TENDERS
from veedor.sources.reports import publish_summary
from veedor.sources.store import Store


def quality_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count known data quality issues in the raw tables and write the counts as JSON."""
    snapshot = Snapshot(spark, data_dir)
    check_results = profile.run_quality_checks(
        snapshot.raw("contratos"), snapshot.raw("procesos")
    )
    return publish_summary(Store(spark, root), "quality", check_results)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and placeholders in each source column of contracts and tenders."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        profile.profile_column_completeness(dataset, snapshot.raw(dataset.name))
        for dataset in (CONTRACTS, TENDERS)
    )


def contract_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw contracts by signature year and by length of the buyer's tax ID."""
    return profile.compute_contract_histograms(
        Snapshot(spark, data_dir).raw("contratos")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contract and tender IDs in the raw tables."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        profile.profile_duplicate_keys(dataset, snapshot.raw(dataset.name))
        for dataset in (CONTRACTS, TENDERS)
    )


def export_contract_sample(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    size: int = samples.CONTRACTS_PER_YEAR,
) -> DataFrame:
    """Sample each year's first contracts and export their full rows as CSV, partitioned by year."""
    raw = Snapshot(spark, data_dir).raw("contratos")
    store = Store(spark, root)
    sample = store.write(
        "samples/contratos", samples.sample_contracts_per_year(raw, size)
    )
    store.export_csv(
        "samples/contratos_csv", samples.join_raw_columns(raw, sample, "anio"), ["anio"]
    )
    return sample


def tender_sample(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    size: int = samples.TENDER_SAMPLE_SIZE,
) -> DataFrame:
    """Sample the most recently published tenders and export their full rows as CSV."""
    raw = Snapshot(spark, data_dir).raw("procesos")
    store = Store(spark, root)
    sample = store.write("samples/procesos", samples.sample_latest_tenders(raw, size))
    store.export_csv("samples/procesos_csv", samples.join_raw_columns(raw, sample))
    return sample


def validate_signature_dates(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Count signature dates by validation status; write the cleaned sources and rejected dates."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, root)
    tables, dataset_results = {}, []
    for name, column in dates.SIGNATURE_DATE_COLUMNS.items():
        raw = snapshot.raw(name)
        tables[f"screened/{name}"] = dates.nullify_invalid_dates(raw, column, as_of)
        dataset_results.append(dates.validate_dates(DATASETS[name], raw, column, as_of))
    validation_results = union_all(dataset_results)
    tables["screened/fechas_descartadas"] = dates.filter_rejected_dates(
        validation_results
    )
    run_concurrently(
        spark, *(partial(store.write, name, df) for name, df in tables.items())
    )
    return dates.summarize_date_validation(validation_results)


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute join key match rates between sources."""
    return links.compute_join_coverage(
        links.build_join_key_pairs(Snapshot(spark, data_dir).raw)
    )


def bidder_count_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the declared bidder counts used by the single-bid flag against bid records."""
    snapshot = Snapshot(spark, data_dir)
    tenders = snapshot.awarded_tenders(
        "id_del_proceso",
        "modalidad_de_contratacion",
        "adjudicado",
        "proveedores_unicos_con",
    )
    return links.reconcile_bidder_counts(
        tenders, deduplicate_bids(snapshot.raw("proponentes"))
    )


def raw_anchors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recompute the benchmarks from the raw tables and write the actual and expected values."""
    snapshot = Snapshot(spark, data_dir)
    benchmarks = anchors.raw_anchors(
        snapshot.raw("contratos"), snapshot.raw("procesos")
    )
    return publish_summary(Store(spark, root), "raw_anchors", benchmarks)
