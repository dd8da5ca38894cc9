"""End-to-end tests that run CLI commands in sequence against a single store."""

import json

import pytest

from tests.comparison import assert_rows
from tests.rows import LOW_THRESHOLDS, contract, make_tender, write_page
from veedor.cli import main
from veedor.metrics.versions import VERSIONS
from veedor.plans import metrics, sync
from veedor.sources.datasets import CONTRACTS, TENDERS


@pytest.fixture
def run(store, capsys):
    def run_command(*args):
        main(["--store", store.root, *map(str, args)])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def landing(tmp_path):
    pilot = {"departamento": "Boyacá", "valor_del_contrato": "2e11"}
    contracts = [
        contract(1, **pilot),
        contract(1, **pilot),
        contract(2, fecha_de_firma="2019-1-1"),
    ]
    tenders = [make_tender(n, n, departamento_entidad="Boyacá") for n in (1, 2, 3)]
    write_page(
        tmp_path / "landing" / "contratos" / "1.csv", CONTRACTS.columns, contracts
    )
    write_page(tmp_path / "landing" / "procesos" / "1.csv", TENDERS.columns, tenders)
    return tmp_path / "landing"


def _anchor_values(anchors):
    return {row["anchor"]: row["got"] for row in anchors}


def test_full_build_then_individual_stages_and_jobs(
    spark, store, run, landing, tmp_path
):
    thresholds_path = LOW_THRESHOLDS.write(spark, str(tmp_path / "low.json"))
    report = run("build", "--landing", landing, "--thresholds", thresholds_path)
    assert [(row["n_local"], row["diff"]) for row in report["row_counts"]] == [
        (3, 0),
        (3, 0),
    ]
    assert _anchor_values(report["raw_anchors"])["boyaca_valor_bn"] == 0.4
    assert _anchor_values(report["metrics_anchors"])["boyaca_valor_bn_sano"] == 0.2
    assert _anchor_values(report["metrics_anchors"])["boyaca_sb_pct"] == 33.3

    assert run("adopt", thresholds_path) == {"version_id": 1}
    counts = run("metrics", "--calibrate", "--floors", 1, 1, 1)
    assert {row["tabla"]: row["n_filas"] for row in counts}["entidad_anio"] == 2
    calibrated = store.read(metrics.BUILD_RECORD).first().umbrales
    assert calibrated != LOW_THRESHOLDS.text
    saved_versions = store.read(VERSIONS).drop("guardado_en")
    assert_rows(saved_versions, [(1, LOW_THRESHOLDS.text), (2, calibrated)])
    run("metrics", "--version", 1)
    assert store.read(metrics.BUILD_RECORD).first().umbrales == LOW_THRESHOLDS.text

    result = run("run", "metrics.tender_metrics")
    assert result["rows"] == spark.read.parquet(*result["folders"]).count() == 3
    assert run("run", "metrics.threshold_lookup")["rows"] > len(LOW_THRESHOLDS.rows())

    single_bid = make_tender(2, 1, socrata_updated_at="2026-07-02T00:00:00.000Z")
    write_page(
        tmp_path / "pulls" / "procesos" / "1.csv", TENDERS.columns[::-1], [single_bid]
    )
    flag_changes = run("sync", "--landing", tmp_path / "pulls", "--name", "2026-07-02")
    assert flag_changes == {"banderas_nuevas": 1, "banderas_retiradas": 0}
    assert_rows(
        store.read(sync.PULL_LOG).select("dataset", "n_rows"), [("procesos", 1)]
    )


def test_verify_reuses_the_load_filter(run, landing):
    predicate = "as_date(fecha_de_firma) >= '2022-01-01'"
    (state,) = run(
        "load", "--landing", landing, "--dataset", "contratos", "--where", predicate
    )
    assert (state["rows_loaded"], state["complete"]) == (2, True)
    report = run("verify", "--landing", landing)
    counts = {
        row["dataset"]: (row["status"], row["diff"]) for row in report["row_counts"]
    }
    assert (counts["contratos"], counts["procesos"]) == (
        ("loaded", 0),
        ("not loaded", None),
    )
    assert report["metrics_anchors"] == {"status": "metrics not built"}


@pytest.mark.parametrize(
    ("command", "missing"),
    [
        ("transform", "raw/contratos"),
        ("metrics", "umbrales.json"),
        ("run core.x", "core.x"),
    ],
)
def test_command_reports_missing_input(run, capsys, command, missing):
    with pytest.raises(SystemExit):
        run(*command.split())
    assert missing in capsys.readouterr().err
