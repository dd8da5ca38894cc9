"""Test table scans, rebuild conditions and the daily sync against a built store."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_rows
from tests.rows import DIRECT, LOW_THRESHOLDS, contract, raw_table, make_tender
from veedor.core.queries import linked_orders
from veedor.core.versions import ARRIVAL_TIME_COLUMN, get_latest_records, upsert_pulls
from veedor.flags import queries as flags
from veedor.metrics.versions import save_version
from veedor.plans import metrics, sync, transform
from veedor.review.queries import CONTRACT_QUEUE_TABLE, write_contract_queue
from veedor.snapshot import Snapshot
from veedor.sources import datasets
from veedor.sources.datasets import CONTRACTS, TENDERS
from veedor.sources.store import Store

MARKET = {"codigo_de_categoria_principal": "roads", "departamento": "Boyacá"}
NOTICE = {"urlproceso": "CO1.NTC.1"}
LATER_UPDATE = {"socrata_updated_at": "2026-07-02T00:00:00.000Z"}


def pulled(spark, day, rows):
    arrival_time = lit(datetime(2026, 7, day, tzinfo=UTC))
    return raw_table(spark, CONTRACTS, rows).withColumn(
        ARRIVAL_TIME_COLUMN, arrival_time
    )


def build(spark, root):
    store = Store(spark, root)
    rows_by_dataset = {
        CONTRACTS: [
            contract("suspect", nombre_entidad="Alcaldía", **NOTICE, **MARKET),
            contract("plain", documento_proveedor="7", valor_del_contrato=50, **MARKET),
            contract(None, nit_entidad=None, **NOTICE),
        ],
        TENDERS: [
            make_tender(1, 1, precio_base=100, valor_total_adjudicacion=100, **NOTICE),
            make_tender(1, 3, precio_base=100, valor_total_adjudicacion=60, **NOTICE),
            make_tender(2, 1, adjudicado="No"),
        ],
        datasets.BUSINESS_REGISTER: [],
    }
    for dataset, rows in rows_by_dataset.items():
        store.write(dataset.table, raw_table(spark, dataset, rows))
    save_version(store, LOW_THRESHOLDS)
    sync.refresh_buyer_years(store)
    return store


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return build(spark, tmp_path_factory.mktemp("built"))


def test_job_scans_only_required_clean_layer_columns(spark, built):
    market_df = flags.market_concentration(spark, built.root)
    assert_rows(
        market_df, [("roads", "Boyacá", 2, 2, 150, 5 / 9, "NIT:900373913", None)]
    )
    assert all(f"/{transform.CONTRACTS}/" in path for path in market_df.inputFiles())
    scan = market_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.requiredSchema().size() == 4
    bands_df = flags.award_near_budget(spark, built.root).select("banda")
    assert_rows(bands_df, [("pegado",), ("normal",)])


def test_new_session_can_query_unique_contracts_view(spark, built):
    session = spark.newSession()
    Store(session, built.root).expose(transform.UNIQUE_CONTRACTS_TABLE)
    assert session.sql("SELECT * FROM contratos_unicos").count() == 3


def test_review_queue_reuses_stored_build(spark, built):
    queue_df = write_contract_queue(spark, built.root).drop(
        "nit_entidad", "contratista_key"
    )
    assert_rows(
        queue_df.drop("fecha_de_firma", "valor_del_contrato", "urlproceso"),
        [
            ("suspect", True, True, True, None, None, None, 3, 3, False, True),
            ("plain", None, None, False, None, None, None, 1, 0, False, None),
            (None, True, True, None, None, None, None, 2, 2, True, None),
        ],
    )
    assert (
        built.version(transform.CONTRACTS)
        == built.version(metrics.BUILD_RECORD)
        == "v000001"
    )
    build_info_df = built.read(f"{CONTRACT_QUEUE_TABLE}_build_info").drop(
        "table_version"
    )
    assert_rows(build_info_df, built.read(metrics.BUILD_RECORD).collect())


def test_orders_fines_and_bulletins_are_read_from_the_store(spark, built):
    rows_by_dataset = {
        datasets.STORE_ORDERS: [{"id_orden": "o", "entidad": "ALCALDIA"}],
        datasets.FINES: [{"documento": "7", "fecha": "2024-01-01", "valor": 5}],
        datasets.BULLETINS: [],
    }
    for dataset, rows in rows_by_dataset.items():
        built.write(dataset.table, raw_table(spark, dataset, rows))
    assert_rows(
        linked_orders(spark, built.root).select("nit_entidad"), [("800197268",)]
    )
    assert_rows(
        flags.fines_and_bans(spark, built.root).select("id_contrato"), [("plain",)]
    )


def test_interrupted_sync_is_detected_and_retry_reports_same_changes(
    spark, tmp_path, monkeypatch
):
    store = build(spark, tmp_path)
    updated_contract = contract(
        "plain",
        valor_del_contrato=900,
        modalidad_de_contratacion=DIRECT,
        **LATER_UPDATE,
    )
    pulls = {"contratos": pulled(spark, 2, [updated_contract])}

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(transform, "build_core", raise_connection_error)
        sync.sync(store, pulls, "day-2")
    interrupted_snapshot = Snapshot(spark, store.root)
    assert not interrupted_snapshot.has_clean_layer
    assert_rows(
        interrupted_snapshot.contracts("valor_del_contrato"), [(100,), (100,), (900,)]
    )

    expected_changes = [
        ("800197268", 2024, 2, 2, 2, 2, 150, 1000, ["rf02_flag"], ["rf06_flag"])
    ]
    assert_rows(sync.sync(store, pulls, "day-2"), expected_changes)
    assert_rows(store.read(sync.FLAG_CHANGES_TABLE).drop("run"), expected_changes)
    assert Snapshot(spark, store.root).has_clean_layer


def test_upsert_keeps_null_id_rows_and_handles_out_of_order_pulls(spark):
    def make_row(contract_id, row_id, label, **fields):
        return contract(contract_id, socrata_id=row_id, rama=label, **fields)

    existing_rows = [
        make_row(None, "a", "old"),
        make_row(None, "b", "alone"),
        make_row("b", "c", "lesser row id"),
    ]
    snapshot_df = raw_table(
        spark,
        CONTRACTS,
        [*existing_rows, make_row("b", "d", "kept"), make_row(1, "e", "snapshot")],
    )
    first_pull_df = pulled(
        spark,
        2,
        [make_row(None, "a", "changed", **LATER_UPDATE), make_row(1, "e", "pulled")],
    )
    second_pull_df = pulled(
        spark, 3, [make_row(None, "a", "stale"), make_row(1, "e", "pulled again")]
    )
    expected = [("changed",), ("alone",), ("kept",), ("pulled again",)]
    merged_df = snapshot_df
    for pull_df in (second_pull_df, first_pull_df):
        merged_df = upsert_pulls(CONTRACTS, merged_df, pull_df, lambda keys: keys)
    assert_rows(merged_df.select("rama"), expected)
    assert_rows(
        get_latest_records(
            CONTRACTS, snapshot_df, first_pull_df, second_pull_df
        ).select("rama"),
        expected,
    )
