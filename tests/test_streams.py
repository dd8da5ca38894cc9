"""Tests for streaming jobs and incremental refresh, covering restarts, replays and late data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_rows
from tests.rows import DIRECT, LOW_THRESHOLDS, contract, raw_table, make_tender
from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.versions import get_latest_records
from veedor.metrics import supplier_share
from veedor.sources.datasets import CONTRACTS, TENDERS
from veedor.streaming import alerts, history, keyed, totals
from veedor.streaming.runner import read_parquet_stream, latest_changes


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that adds a file to a dataset's landing folder and returns its stream."""

    def add_file(dataset, rows, schema=None):
        landing_dir = str(tmp_path / dataset.name)
        raw_table(spark, dataset, rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        return read_parquet_stream(spark, landing_dir, schema or dataset.schema)

    return add_file


@pytest.fixture
def crash_after_writing(store, monkeypatch):
    """Provide a job runner that fails after a batch is written but before its checkpoint commit."""

    def run_with_failure(job, *inputs):
        original_append = store.append

        def append_and_fail(*args):
            original_append(*args)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(store, "append", append_and_fail)
            job(store, *inputs)

    return run_with_failure


def _make_contract_version(contract_id, day, **overrides):
    return contract(
        contract_id, socrata_updated_at=f"2026-07-{day:02d}T00:00:00.000Z", **overrides
    )


def test_monthly_totals_deduplicate_across_restart(store, land, crash_after_writing):
    direct_award = {"modalidad_de_contratacion": DIRECT}
    stream = land(
        CONTRACTS, [contract(1, **direct_award), contract(2, nit_entidad="No Definido")]
    )
    crash_after_writing(totals.update_monthly_totals, stream)
    invalid_fields = {
        "fecha_de_firma": None,
        "documento_proveedor": "0",
        "valor_del_contrato": "6e11",
    }
    stream = land(
        CONTRACTS,
        [
            contract(1, **direct_award),
            contract(1, rama="x"),
            contract(3, **invalid_fields),
        ],
    )
    assert_rows(
        totals.update_monthly_totals(store, stream),
        [
            ("800197268", date(2024, 5, 1), 2, 0, 200, 100),
            ("800197268", None, 1, 1, 0, 0),
        ],
    )


def test_alerts_are_emitted_once_regardless_of_arrival_order(
    store, land, crash_after_writing
):
    notice1, notice2, notice3 = ({"urlproceso": f"x?n=CO1.NTC.{n}"} for n in (1, 2, 3))
    contracts = land(CONTRACTS, [contract("c1", **notice1), contract("c3", **notice3)])
    tenders = land(
        TENDERS, [make_tender("t2", 1, **notice2), make_tender("t3", 1, **notice3)]
    )
    crash_after_writing(alerts.update_alerts, contracts, tenders)
    land(
        CONTRACTS,
        [
            contract("c2", **notice2),
            contract("c3", **notice3),
            contract(None, **notice2),
        ],
    )
    land(
        TENDERS,
        [
            make_tender("t1", 1, **notice1),
            make_tender("t3", 5, **notice3),
            make_tender("t4", 2, **notice1),
        ],
    )
    assert_rows(
        alerts.update_alerts(store, contracts, tenders),
        [(f"c{n}", f"t{n}", f"CO1.NTC.{n}") for n in (1, 2, 3)],
    )


def test_late_arriving_version_can_become_baseline(
    spark, store, land, crash_after_writing
):
    snapshot = raw_table(
        spark,
        CONTRACTS,
        [
            _make_contract_version("a", 5),
            _make_contract_version("b", 5),
            _make_contract_version(None, 5),
        ],
    )
    amended = _make_contract_version(
        "a", 9, valor_del_contrato=120, dias_adicionados=30
    )
    extracts = land(
        CONTRACTS,
        [amended, _make_contract_version("b", 5), _make_contract_version(None, 9)],
        history.EXTRACT_SCHEMA,
    )
    crash_after_writing(history.track_additions, snapshot, extracts)
    assert_rows(
        history.track_additions(store, snapshot, extracts),
        [("a", 2, 100, 120, 0.2, "ninguno", 30)],
    )
    land(CONTRACTS, [amended, _make_contract_version("a", 1, valor_del_contrato=80)])
    assert_rows(
        history.track_additions(store, snapshot, extracts),
        [("a", 3, 80, 120, 0.5, "fuerte", 30)],
    )
    assert history.read_quarantined_rows(store).count() == 2


def test_refresh_handles_buyer_change_and_is_idempotent(spark, store):
    rows = [
        _make_contract_version("moves", 5, nit_entidad="1"),
        _make_contract_version(
            "stays", 5, nit_entidad="2", fecha_de_firma="2024-09-01"
        ),
        _make_contract_version("untouched", 5, nit_entidad="3"),
    ]
    changes = [
        _make_contract_version("moves", 9, nit_entidad="2"),
        _make_contract_version("stays", 1, valor_del_contrato=7),
    ]
    snapshot = raw_table(spark, CONTRACTS, rows)
    extracts = raw_table(spark, CONTRACTS, changes)
    merged = CONTRACT_CLEANING.typed(
        get_latest_records(CONTRACTS, snapshot, extracts), *supplier_share.INPUTS
    )
    expected = supplier_share.supplier_share_metrics(merged, LOW_THRESHOLDS).collect()
    assert sorted((row.nit_entidad, row.valor_12m) for row in expected) == [
        ("2", Decimal(100)),
        ("2", Decimal(200)),
        ("3", Decimal(100)),
    ]
    history.build_supplier_shares(store, snapshot, LOW_THRESHOLDS)
    for _ in range(2):
        assert_rows(
            history.refresh_supplier_shares(store, extracts, LOW_THRESHOLDS), expected
        )
    base_dir, *batch_dirs = store.current_folders(history.SUPPLIER_SHARES_TABLE)
    assert base_dir.endswith("v000001")
    affected_buyers = zip(["1", "2", "800197268"])
    assert_rows(
        spark.read.parquet(*batch_dirs).select("nit_entidad").distinct(),
        affected_buyers,
    )


def test_key_lookup_avoids_full_scan(spark, store):
    log = keyed.KeyedLog(store, "log", "id")
    log.start(spark.range(400_000))
    matched = log.rows_of(spark.range(7, 8))
    assert_rows(matched, [(7,)])
    scan = matched._jdf.queryExecution().sparkPlan().collectLeaves().head()
    scan.executeColumnar().count()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000


def test_batches_are_compacted_and_replay_at_compaction_is_idempotent(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BATCHES", 2)
    append_log = keyed.KeyedLog(store, "plain", "id")
    upsert_log = keyed.KeyedLog(
        store, "latest", "key", lambda df: latest_changes(df, ["key"])
    )
    append_log.start(spark.range(0))
    upsert_log.start(spark.range(0).selectExpr("id % 2 AS key", "id"))
    for batch_id in (0, 1, 1, 2, 3, 3):
        append_log.append(spark.range(batch_id, batch_id + 1), batch_id)
        upsert_log.append(
            spark.range(9 - batch_id, 10 - batch_id).selectExpr("id % 2 AS key", "id")
        )
        assert len(store.current_folders("plain")) <= 3
    assert_rows(append_log.read(), zip(range(4)))
    assert_rows(upsert_log.read(), [(0, 6), (1, 7)])
    assert store.read("latest").count() <= 4
