"""Tests for the side outputs written by the quality and territory jobs."""

from datetime import date

from tests.comparison import assert_rows
from veedor.quality import queries
from veedor.snapshot import Snapshot
from veedor.sources.csv import read_exports
from veedor.sources.datasets import CONTRACTS
from veedor.territory.queries import department_comparison


def test_sample_export_is_complete_and_partitioned_by_year(spark, tiny_data_dir, store):
    sample = queries.export_contract_sample(spark, tiny_data_dir, store.root, size=3)
    assert sample.groupBy("anio").count().groupBy().max("count").first()[0] == 3
    (export_dir,) = store.current_folders("samples/contratos_csv")
    exported = read_exports(spark, f"{export_dir}/anio=2024", CONTRACTS.columns)
    id_columns = ["socrata_id", "id_contrato"]
    assert_rows(
        exported.select(id_columns),
        sample.filter("anio = 2024").select(id_columns).collect(),
    )


def test_date_validation_keeps_all_rows_and_records_rejected_dates(
    spark, tiny_data_dir, store
):
    summary = queries.validate_signature_dates(
        spark, tiny_data_dir, store.root, as_of=date(2004, 2, 29)
    )
    counts = dict(
        summary.filter("tabla = 'raw_contratos'").select("estado", "n").collect()
    )
    n_rows = Snapshot(spark, tiny_data_dir).raw("contratos").count()
    output_counts = store.read("screened/contratos").selectExpr(
        "count(*)", "count(fecha_de_firma)"
    )
    rejected = store.read("screened/fechas_descartadas").filter(
        "tabla = 'raw_contratos'"
    )
    assert counts["futura"] > 0
    assert output_counts.first() == (n_rows, counts["valida"])
    assert (
        rejected.dropna(subset="texto").count()
        == n_rows - counts["valida"] - counts["nula"]
    )


def test_territory_report_records_parameters(spark, tiny_data_dir, store):
    comparison = department_comparison(
        spark, tiny_data_dir, store.root, date(2025, 1, 1), cap=1
    )
    report = store.read_report("territories")
    assert (report["since"], report["cap"]) == ("2025-01-01", 1)
    report_df = spark.read.json(report["rows_folder"])
    assert report_df.count() == comparison.filter("valor <= 0").count() > 0
