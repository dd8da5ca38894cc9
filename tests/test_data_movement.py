"""Tests for shuffles, broadcasts and writes in the store build jobs. All rows are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_rows
from tests.rows import LOW_THRESHOLDS, contract, raw_table, make_tender, write_snapshot
from veedor.core import legacy, masters, versions
from veedor.core import queries as core
from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.tenders import TENDER_CLEANING
from veedor.metrics.supplier_share import supplier_share_metrics
from veedor.metrics.versions import save_version
from veedor.operators import grouping, joins
from veedor.operators.positions import BLOCK_ROWS, deduplicate_by_key
from veedor.operators.staging import materialize
from veedor.plans import queries as plans
from veedor.plans import sync, transform
from veedor.review import queries as review
from veedor.sources.csv import write_csv
from veedor.sources.datasets import CONTRACTS, TENDERS
from veedor.sources.store import Store
from veedor.streaming.load import load_dataset

LONG_TEXT_COLUMNS = {"descripcion_del_proceso", "nombre_del_procedimiento"}
LATER_UPDATE = {"socrata_updated_at": "2026-07-02T00:00:00.000Z"}


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the query plan of every Parquet write in the test, including staging writes."""
    query_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        query_plans.append(
            spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return query_plans


@pytest.fixture
def folder(tmp_path):
    return write_snapshot(
        tmp_path / "data", contratos=[contract(1)], procesos=[make_tender(1)]
    )


def count_shuffles_with_columns(query_plans, columns):
    """Count the shuffles whose input includes any of the given columns."""
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(query_plans)
    )
    assert shuffle_inputs
    return sum(
        bool(columns & set(re.findall(r"(\w+)#", line))) for line in shuffle_inputs
    )


def pulled(spark, day, rows):
    arrival_time_expr = (
        f"TIMESTAMP '2026-07-{day:02d}' AS {versions.ARRIVAL_TIME_COLUMN}"
    )
    return raw_table(spark, CONTRACTS, rows).selectExpr("*", arrival_time_expr)


def test_sync_resolves_supplier_names_and_shuffles_only_null_key_rows(
    session, written, tmp_path
):
    def make_row(contract_id, supplier_id, name):
        return contract(
            contract_id, documento_proveedor=supplier_id, proveedor_adjudicado=name
        )

    store = Store(session, tmp_path)
    suppliers = [
        (7, "Uno"),
        (7, "UNO"),
        (8, "Dos"),
        (8, None),
        (9, "Tres"),
        (6, None),
        (0, "X"),
    ]
    existing = [
        make_row(contract_id, *supplier)
        for contract_id, supplier in enumerate(suppliers)
    ]
    store.write(CONTRACTS.table, raw_table(session, CONTRACTS, existing))
    store.write(TENDERS.table, raw_table(session, TENDERS, []))
    save_version(store, LOW_THRESHOLDS)
    sync.sync(
        store, {"contratos": pulled(session, 2, [make_row(7, 7, "Uno")])}, "day-2"
    )
    (full_row_plan,) = (
        plan
        for plan in written
        if ") Exchange" in plan
        and count_shuffles_with_columns([plan], LONG_TEXT_COLUMNS)
    )
    assert "PushedFilters: [IsNull(id_contrato)]" in full_row_plan
    clean_df = store.read(transform.CONTRACTS)
    assert all(path.endswith(".zstd.parquet") for path in clean_df.inputFiles())
    assert_rows(
        clean_df.selectExpr("int(id_contrato)", "nombre_contratista_canonico"),
        enumerate(["Uno", "Uno", "Dos", "Dos", "Tres", None, None, "Uno"]),
    )


@pytest.mark.parametrize("budget", [0, 2**30], ids=["shuffled", "broadcast"])
def test_deduplicates_by_key_across_blocks_files_and_tables(spark, monkeypatch, budget):
    monkeypatch.setattr(joins, "broadcast_budget", lambda _: budget)
    n_rows = 5 * BLOCK_ROWS
    df = materialize(
        spark.range(0, n_rows, 1, 2).selectExpr("id", "nullif(id * id % 9001, 0) k")
    )
    result = deduplicate_by_key(
        [df, df.filter("id % 3 = 0")], ["k"], materialize, ["id"]
    )
    assert_rows(
        result.select("k", "id"),
        {n * n % 9001 or None: n for n in range(n_rows)}.items(),
    )


def test_upsert_of_materialized_tables_keeps_latest_rows(spark):
    def make_row(contract_id, row_id, label, **fields):
        return contract(contract_id, socrata_id=row_id, rama=label, **fields)

    existing = [
        make_row(None, "a", "old"),
        make_row(2, "c", "lesser"),
        make_row(2, "d", "kept"),
        make_row(1, "e", "held"),
    ]
    first_pull = pulled(
        spark,
        2,
        [make_row(None, "a", "changed", **LATER_UPDATE), make_row(1, "e", "pulled")]
        * 2,
    )
    second_pull = pulled(
        spark, 3, [make_row(None, "a", "stale"), make_row(1, "e", "pulled again")]
    )
    merged = raw_table(spark, CONTRACTS, existing)
    for updates in map(materialize, (second_pull, first_pull)):
        merged = versions.upsert_pulls(
            CONTRACTS, materialize(merged), updates, materialize
        )
    assert merged.columns == first_pull.columns
    assert_rows(merged.select("rama"), [("changed",), ("kept",), ("pulled again",)])


def test_merged_table_deduplicates_null_keys_and_append_resets_merged_state(
    spark, store
):
    df = raw_table(spark, CONTRACTS, [contract(None), contract(None), contract(1)])
    raw_df = store.write(CONTRACTS.table, df)
    versions.mark_merged(store, CONTRACTS)
    assert versions.is_merged(store, CONTRACTS, store.state(CONTRACTS.table))
    deduplicated = CONTRACT_CLEANING.without_repeats(raw_df, materialize, merged=True)
    assert_rows(deduplicated.select("id_contrato"), [(None,), ("1",)])
    store.append(CONTRACTS.table, df, "again")
    assert not versions.is_merged(store, CONTRACTS, store.state(CONTRACTS.table))


def test_loads_gzipped_pages_and_fails_on_truncated_files(spark, store, tmp_path):
    rows = [contract(n, objeto_del_contrato=f'línea {n}\n"otra"') for n in range(5)]
    raw_df = raw_table(spark, CONTRACTS, rows)
    pages_dir = str(tmp_path / "pages")
    write_csv(raw_df.coalesce(1), pages_dir, page_size=3, compression="gzip")
    load_dataset(store, CONTRACTS, pages_dir)
    assert_rows(store.read(CONTRACTS.table), raw_df.collect())

    # Simulate an interrupted download by truncating a page.
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut/page.csv.gz").write_bytes(
        min(Path(pages_dir).glob("*.gz")).read_bytes()[:-30]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|Unexpected end of input"):
        load_dataset(store, CONTRACTS, str(tmp_path / "cut"))


def test_review_queue_shuffles_contracts_once_per_large_source(
    session, written, folder
):
    assert review.write_contract_queue(session, folder).count() == 1
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0
    assert count_shuffles_with_columns(written, {"urlproceso"}) == 4


def test_bidders_query_uses_sort_merge_join_without_broadcast(spark, written, folder):
    core.bidders(spark, folder)
    (plan,) = written
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_supplier_profiles_do_not_shuffle_full_rows(session, written, folder):
    assert review.write_supplier_profiles(session, folder).count() == 1
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0


def test_cross_platform_metrics_do_not_shuffle_full_rows(session, written, folder):
    assert plans.both_platform_metrics(session, folder).count() == 1
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0


def test_unified_contracts_do_not_shuffle_full_current_platform_rows(
    session, written, folder
):
    assert core.unified_contracts(session, folder).count() == 1
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0


def test_recalibration_does_not_shuffle_full_rows(session, written, folder):
    assert plans.recalibrate_and_rebuild(session, folder).count() == 9
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0


def test_rebuild_metrics_does_not_shuffle_full_rows(session, written, folder):
    assert_rows(plans.rebuild_metrics(session, folder).select("n_filas"), [(1,)] * 4)
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0


def test_publish_thresholds_does_not_shuffle_full_rows(session, written, folder):
    changes = plans.publish_thresholds(session, folder)
    assert_rows(
        changes.select("version_id", "vigente").distinct(), [(1, False), (2, True)]
    )
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0


def test_rebuild_core_deduplicates_without_shuffling_full_rows(
    session, written, tmp_path
):
    contracts = [
        contract(1),
        contract(1),
        contract(1, saldo_cdp=5),
        contract(None),
        contract(None),
    ]
    folder = write_snapshot(
        tmp_path, contratos=contracts, procesos=[make_tender(1), make_tender(1)]
    )
    counts = dict(plans.rebuild_core(session, folder).collect())
    assert (counts["contratos"], counts["procesos"]) == (3, 1)
    assert count_shuffles_with_columns(written, LONG_TEXT_COLUMNS) == 0


def test_profiles_count_bids_across_codes_without_contract_id_shuffle(
    session, written, tmp_path
):
    contracts = [
        contract(n, documento_proveedor=7, codigo_proveedor=f"c{n}") for n in (1, 2)
    ]
    tenders = [make_tender(n, adjudicado="Si", codigoproveedor="c2") for n in (1, 2, 3)]
    bid_keys = [("1", "c1"), ("1", "c1"), ("2", "c1"), ("2", "c2"), ("4", "c1")]
    bids = [
        {"id_procedimiento": tender_id, "codigo_proveedor": code}
        for tender_id, code in bid_keys
    ]
    folder = write_snapshot(
        tmp_path, contratos=contracts, procesos=tenders, proponentes=bids
    )
    profiles = review.write_supplier_profiles(session, folder)
    assert_rows(profiles.select("n_ofertas", "n_ganadas", "n_sin_rival"), [(3, 2, 1)])
    (plan,) = (plan for plan in written if "n_con_sancion" in plan)
    assert count_shuffles_with_columns([plan], {"id_contrato"}) == 0


def test_legacy_contracts_are_deduplicated_without_shuffling_full_rows(
    session, written, tmp_path
):
    def make_row(uid, status="Celebrado"):
        return {"uid": uid, "estado_del_proceso": status, "nit_de_la_entidad": "555"}

    rows = [
        make_row("a", "Convocado"),
        make_row("b"),
        make_row("b"),
        make_row("b", "Liquidado"),
        make_row("c"),
    ]
    folder = write_snapshot(
        tmp_path, contratos=[contract(1)], procesos=[make_tender(1)], legado=rows
    )
    yearly_metrics = plans.both_platform_metrics(session, folder)
    assert_rows(yearly_metrics.select("n_contratos", "n_legado"), [(1, 0), (3, 3)])
    assert (
        count_shuffles_with_columns(
            written, {"detalle_del_objeto_a_contratar", "objeto_del_contrato"}
        )
        == 0
    )


def count_executed_shuffles(df):
    """Execute the DataFrame and count its shuffles; a reused exchange counts once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0].count("- Exchange ")


def test_cross_platform_matching_shuffles_ids_and_originals_once(session, tmp_path):
    match_fields = {
        "nit_de_la_entidad": "555",
        "documento_proveedor": "7",
        "fecha_de_firma_del_contrato": "2024-03-01",
        "valor_contrato": "10",
    }
    keys = [("I", "old"), ("I", "old"), ("II", "1"), ("II", "2"), ("II", "3")]
    rows = [
        {"origen": origin, "numero_del_contrato": key, **match_fields}
        for origin, key in keys
    ]
    folder = write_snapshot(
        tmp_path, contratos=[contract(n) for n in (2, 2, 3)], integrado=rows
    )
    paths = (f"{folder}/raw_{name}.parquet" for name in ("integrado", "contratos"))
    matches = legacy.find_cross_platform_duplicates(*map(session.read.parquet, paths))
    assert_rows(matches, [("old", "2")])
    assert count_executed_shuffles(matches) == 5


def test_recalibration_computes_indicators_once(session, written, folder):
    assert plans.recalibrate_and_rebuild(session, folder).count() == 9
    assert sum("AS rf08_pct_diciembre#" in plan for plan in written) == 1


def materialize_contracts(session, rows):
    return materialize(CONTRACT_CLEANING.typed(raw_table(session, CONTRACTS, rows)))


def test_supplier_shares_join_buyer_totals_without_rebalance(session):
    rows = [contract(n, documento_proveedor=n, valor_del_contrato=n) for n in (1, 3)]
    shares = supplier_share_metrics(
        materialize_contracts(session, rows), LOW_THRESHOLDS
    )
    assert_rows(shares.select("rf05_share"), [(0.25,), (0.75,)])
    assert count_executed_shuffles(shares) == 5


def test_supplier_master_shuffles_once_and_preaggregates_skewed_keys(
    session, monkeypatch
):
    parties = [(7, "Uno", 1), (7, "UNO", 2), (7, "Uno", 2), (8, None, 1), (0, "X", 1)]
    rows = [
        contract(
            n,
            documento_proveedor=supplier_id,
            proveedor_adjudicado=name,
            nit_entidad=buyer,
        )
        for n, (supplier_id, name, buyer) in enumerate(parties)
    ]
    contracts = materialize_contracts(session, rows)
    master = masters.build_supplier_master(contracts)
    summary = master.select(
        "documento", "nombre_canonico", "n_contratos", "n_entidades"
    )
    assert_rows(summary, [("7", "Uno", 3, 2), ("8", None, 1, 1)])
    assert count_executed_shuffles(master) == 1

    monkeypatch.setattr(grouping, "DOMINANT_ROWS", 2)
    skewed_master = masters.build_supplier_master(contracts)
    assert count_executed_shuffles(skewed_master) > 1
    assert (
        skewed_master.sort("documento").collect() == master.sort("documento").collect()
    )


def test_buyer_master_aggregates_rows_before_exploding_attributes(session):
    attributes = [("A", "x"), ("A", "y"), ("A", "z"), ("B", "z"), ("B", "z")]
    rows = [
        contract(n, nombre_entidad=name, sector=sector, valor_del_contrato=10)
        for n, (name, sector) in enumerate(attributes)
    ]
    tenders = materialize(TENDER_CLEANING.typed(raw_table(session, TENDERS, [])))
    master = masters.build_buyer_master(materialize_contracts(session, rows), tenders)
    columns = ("nombre_canonico", "sector", "n_contratos", "int(valor_contratado_sano)")
    assert_rows(master.selectExpr(*columns), [("A", "z", 5, 50)])
    plan = master._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
