"""Tests for the metrics layer, using synthetic buyers designed to trigger or avoid one flag each."""

import json
from datetime import date

import pytest
from pytest import approx

from tests.comparison import assert_rows
from tests.rows import (
    DIRECT,
    LOW_THRESHOLDS,
    TENDER,
    contract,
    collect_by_key,
    raw_table,
    make_tender,
)
from veedor.metrics import calibration, composite
from veedor.metrics.indicators import buyer_year_indicators
from veedor.metrics.thresholds import REQUIRED_THRESHOLDS, Thresholds, threshold_rows
from veedor.plans import metrics, transform, verify
from veedor.sources.datasets import CONTRACTS, TENDERS
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store

MAIN = "800197268"
SEASONAL = "1"
OPAQUE = "2"
CAPTURED = "3"
EXTENDING = "4"
RUSHING = "5"
OUTLIER_AMOUNT = 600_000_000_000

# Buyer, supplier, signature date, amount, procedure type and contract type.
SIGNED_CONTRACTS = [
    (MAIN, "11", "2024-05-06", 100, TENDER, "Obra"),
    (MAIN, "12", "2024-05-06", 300, DIRECT, "Prestación de servicios"),
    (MAIN, "13", "2024-05-06", 400, DIRECT, "Obra"),
    (SEASONAL, "11", "2024-12-15", 600, TENDER, "Obra"),
    (SEASONAL, "11", "2024-03-10", 400, TENDER, "Obra"),
    (SEASONAL, "11", None, 50, DIRECT, None),
    (OPAQUE, "No Definido", "2024-05-06", 100, TENDER, "Obra"),
    (OPAQUE, "No Definido", "2024-05-06", 100, TENDER, "Obra"),
    (OPAQUE, "12", "2024-05-06", 0, TENDER, "Obra"),
    (OPAQUE, "11", "2024-05-06", OUTLIER_AMOUNT, TENDER, "Obra"),
    (CAPTURED, "13", "2023-08-10", 300, TENDER, "Obra"),
    (CAPTURED, "11", "2024-01-10", 100, TENDER, "Obra"),
    (CAPTURED, "No Definido", "2024-03-10", 400, TENDER, "Obra"),
    (CAPTURED, "11", "2024-05-10", OUTLIER_AMOUNT, TENDER, "Obra"),
    (CAPTURED, "11", "2024-06-10", 500, TENDER, "Obra"),
    (CAPTURED, "11", "2025-01-31", 1, TENDER, "Obra"),
    (RUSHING, "11", "2021-03-10", 120, DIRECT, "Obra"),
    (RUSHING, "11", "2021-06-15", 100, DIRECT, "Obra"),
    (RUSHING, "11", "2021-12-15", 500, DIRECT, "Obra"),
]
SIGNED_CONTRACT_COLUMNS = (
    "nit_entidad",
    "documento_proveedor",
    "fecha_de_firma",
    "valor_del_contrato",
    "modalidad_de_contratacion",
    "tipo_de_contrato",
)


def _make_extended_contract(contract_id, added_days, **overrides):
    term_dates = {
        "fecha_de_inicio_del_contrato": "2024-01-01",
        "fecha_de_fin_del_contrato": "2024-12-31",
    }
    return contract(
        contract_id,
        nit_entidad=EXTENDING,
        dias_adicionados=added_days,
        **term_dates | overrides,
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    contracts = [
        *(
            contract(n, **dict(zip(SIGNED_CONTRACT_COLUMNS, row)))
            for n, row in enumerate(SIGNED_CONTRACTS)
        ),
        _make_extended_contract("long", 150),
        _make_extended_contract("short", 60),
        _make_extended_contract("none", None),
        _make_extended_contract("longer than its term", 365),
        _make_extended_contract("undated", 150, fecha_de_fin_del_contrato=None),
        _make_extended_contract("without peers", 1, tipo_de_contrato="Otro"),
    ]
    tenders = [
        make_tender("hasty", 1, fecha_adjudicacion="2024-03-11"),
        make_tender("usual", fecha_adjudicacion="2024-05-10"),
        make_tender(
            "slow",
            1,
            fecha_adjudicacion="2024-12-26",
            proveedores_unicos_con="No Definido",
        ),
        make_tender(
            "direct",
            1,
            fecha_adjudicacion="2024-03-02",
            modalidad_de_contratacion=DIRECT,
        ),
        make_tender("open", adjudicado="No"),
        make_tender("never single", nit_entidad="6"),
        make_tender("always single", 1, nit_entidad="7"),
    ]
    store = Store(spark, tmp_path_factory.mktemp("metrics"))
    transform.build_core(
        store,
        raw_table(spark, CONTRACTS, contracts),
        raw_table(spark, TENDERS, tenders),
    )
    metrics.build_metrics(store, LOW_THRESHOLDS)
    return store


@pytest.fixture(scope="module")
def years(built):
    return collect_by_key(built.read(metrics.BUYER_YEARS), "nit_entidad", "anio")


def test_tender_flags(built):
    tenders = built.read(metrics.TENDERS).filter(f"nit_entidad = '{MAIN}'")
    assert_rows(
        tenders.select(
            "id_del_proceso", "rf01_single_bid", "rf07_dias", "rf07_ventana"
        ),
        [
            ("hasty", True, 10, "corta"),
            ("usual", False, 70, None),
            ("slow", True, 300, "larga"),
            ("direct", None, 1, None),
            ("open", None, None, None),
        ],
    )


def test_extension_flag_requires_valid_term_and_peer_group(built):
    contracts = built.read(metrics.CONTRACTS).filter(f"nit_entidad = '{EXTENDING}'")
    assert_rows(
        contracts.select("id_contrato", "rf11_pct_prorroga", "rf11_flag"),
        [
            ("long", 150 / 215, True),
            ("short", 60 / 305, False),
            ("none", 0.0, False),
            ("longer than its term", None, None),
            ("undated", None, None),
            ("without peers", 1 / 364, None),
        ],
    )


def test_single_bid_flag_requires_minimum_tender_count(years):
    assert (years[MAIN, 2024].rf01_share, years[MAIN, 2024].rf01_flag) == (
        approx(2 / 3),
        True,
    )
    assert (years["7", 2024].rf01_share, years["7", 2024].rf01_flag) == (1.0, None)


def test_strict_direct_award_shares_exclude_services_from_numerator_only(years):
    row = years[MAIN, 2024]
    assert (row.rf02_pct_directa_n, row.rf02_pct_directa_valor) == approx(
        (2 / 3, 0.875)
    )
    assert row.rf02_pct_directa_n_estricta == approx(1 / 3)
    assert (row.rf02_pct_directa_valor_estricta, row.rf02_flag) == (0.5, True)


def test_undated_contracts_are_grouped_under_null_year(years):
    row = years[SEASONAL, None]
    assert (row.rf02_pct_directa_n, row.rf02_pct_directa_n_estricta) == (1.0, 0.0)
    assert (row.rf06_hhi, row.rf06_flag, row.rf08_pct_diciembre) == (1.0, None, 0.0)


def test_supplier_concentration(years):
    row = years[MAIN, 2024]
    assert (row.rf06_hhi, row.rf06_n_contratistas, row.rf06_flag) == (0.40625, 3, True)


def test_december_share(years):
    seasonal = years[SEASONAL, 2024]
    non_seasonal = years[MAIN, 2024]
    assert (seasonal.rf08_pct_diciembre, seasonal.rf08_flag) == (0.6, True)
    assert (non_seasonal.rf08_pct_diciembre, non_seasonal.rf08_flag) == (0.0, False)


def test_pre_election_spike_is_attributed_to_election_year_without_contracts(years):
    row = years[RUSHING, 2022]
    assert row.rf08_ratio_preelectoral == approx((500 / 2) / (720 / 12))
    assert row.rf08_flag_preelectoral is True
    assert (row.n_contratos, row.rf19_no_evaluable) == (None, False)


def test_buyer_with_poor_data_quality_is_not_evaluable(years):
    row = years[OPAQUE, 2024]
    assert (row.rf19_pct_contratistas_no_resueltos, row.rf19_pct_valor_cero) == (
        0.5,
        0.25,
    )
    assert (row.rf19_pct_valor_atipico, row.rf19_pct_procesos_sin_proveedor) == (
        0.25,
        None,
    )
    assert (row.rf19_score, row.rf19_no_evaluable, row.rf06_hhi) == (
        approx(1 / 3),
        True,
        None,
    )


def test_rolling_supplier_shares_use_calendar_month_window(built):
    shares = built.read(metrics.SUPPLIER_SHARES).filter(f"nit_entidad = '{CAPTURED}'")
    assert_rows(
        shares.select("mes", "n_contratos_entidad_12m", "rf05_share", "rf05_flag"),
        [
            (date(2023, 8, 1), 1, 1.0, None),
            (date(2024, 1, 1), 2, 100 / 400, False),
            (date(2024, 6, 1), 4, 600 / 1300, True),
            (date(2025, 1, 1), 3, 501 / 901, True),
        ],
    )


def test_non_evaluable_buyer_is_not_ranked(built):
    tables = built.read(metrics.BUYER_YEARS), built.read(metrics.SUPPLIER_SHARES)
    ranking = collect_by_key(
        composite.risk_ranking(composite.risk_scores(*tables)), "nit_entidad", "anio"
    )
    assert ranking[MAIN, 2024][2:] == (5, 4, True, 0.8, 1)
    assert ranking[OPAQUE, 2024][4:] == (False, None, None)


def test_build_records_thresholds_and_row_counts(built):
    record = built.read(metrics.BUILD_RECORD).first()
    assert record.built_at is not None
    assert (record.umbrales, record.n_contratos, record.n_procesos) == (
        LOW_THRESHOLDS.text,
        25,
        7,
    )


def test_benchmarks_report_metrics_not_built(store):
    assert verify.report_metrics_benchmarks(store).isEmpty()
    assert store.read_report("metrics_anchors")["status"] == "metrics not built"


def test_calibration_derives_cutoffs_from_distributions(built):
    contracts = built.read(transform.CONTRACTS)
    tenders = built.read(transform.TENDERS)
    indicators = buyer_year_indicators(
        contracts, tenders, built.read(transform.BUYERS_TABLE)
    )
    min_samples = calibration.Floors(group=2, tenders=1, contracts=1)
    calibrated = calibration.calibrate(
        built, indicators, contracts, tenders, min_samples
    )
    assert calibrated.cutoffs["rf01_share_outlier"] == {
        "Territorial": approx(2 / 3 + 0.9 / 3)
    }
    assert json.loads(calibrated.text)["rf07_ventana"] == {
        f"{TENDER}|2024": {"p05": approx(16), "p95": approx(277)}
    }
    assert "rf08_preelectoral_p90" not in calibrated.cutoffs
    assert calibration.NORMATIVE.items() <= calibrated.numbers.items()
    assert calibrated.numbers["rf01_min_procesos"] == min_samples.tenders
    assert calibrated.numbers["rf05_min_contratos_12m"] == min_samples.contracts
    assert_rows(built.read(calibration.CUTOFFS), calibrated.rows())


def test_thresholds_round_trip_through_rows_json_and_spark(spark):
    rows = [(name, "", 0.1 + 0.2) for name in REQUIRED_THRESHOLDS]
    rows += [
        ("rf11_pct_prorroga_p90", "", 1e-300),
        ("rf07_ventana.p05", 'a."b"|2024', -1 / 3),
    ]
    thresholds = Thresholds.from_rows(rows)
    versions = create_local_dataframe(
        spark, [(1, thresholds.text)], "version_id BIGINT, contenido STRING"
    )
    assert sorted(thresholds.rows()) == sorted(rows)
    assert sorted(row[1:4] for row in threshold_rows(versions).collect()) == sorted(
        rows
    )


@pytest.mark.parametrize(
    "text", ["{", "[]", "{}", LOW_THRESHOLDS.text.replace("0.25", '"0.25"')]
)
def test_invalid_thresholds_are_rejected(spark, text):
    with pytest.raises(ValueError):
        Thresholds.parse(text)
    versions = create_local_dataframe(
        spark, [(7, text)], "version_id BIGINT, contenido STRING"
    )
    with pytest.raises(Exception, match="thresholds version 7"):
        threshold_rows(versions).collect()
