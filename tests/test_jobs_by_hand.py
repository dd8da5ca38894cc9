"""End-to-end job tests on small synthetic boundary cases with hand-computed expected results."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows
from tests.rows import (
    CITIZEN_ID,
    DIRECT,
    LOW_THRESHOLDS,
    TENDER,
    contract,
    make_tender,
    write_snapshot,
)
from veedor.core import queries as core
from veedor.flags import queries as flags
from veedor.functions.procurement import SMALL_PURCHASE
from veedor.metrics import queries as metrics
from veedor.network import queries as network
from veedor.plans import queries as plans
from veedor.quality import queries as quality
from veedor.territory import queries as territory

BUYER, FIRM = "800197268", "900373913"
MARKET = {"codigo_de_categoria_principal": "roads", "departamento": "Boyacá"}
SMALL_PURCHASE_FIELDS = {"modalidad_de_contratacion": SMALL_PURCHASE}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a factory that writes raw tables and returns a function to run jobs on them."""

    def make_job_runner(**tables):
        snapshot_dir = write_snapshot(tmp_path_factory.mktemp("tables"), **tables)
        return lambda job, **parameters: job(spark, snapshot_dir, **parameters)

    return make_job_runner


def signed(contract_id, amount, signing_date="2024-05-06", supplier=FIRM, **fields):
    terms = {
        "valor_del_contrato": amount,
        "fecha_de_firma": signing_date,
        "documento_proveedor": supplier,
    }
    return contract(contract_id, **terms, **fields)


def make_legacy_contract(uid, signing_date="2024-05-03", **fields):
    defaults = {
        "estado_del_proceso": "Celebrado",
        "nit_de_la_entidad": BUYER,
        "tipo_identifi_del_contratista": "Nit de Persona Jurídica",
        "identificacion_del_contratista": FIRM,
        "cuantia_contrato": 100,
    }
    return {
        "uid": uid,
        "fecha_de_firma_del_contrato": signing_date,
        **defaults,
        **fields,
    }


def bids(**bidders_by_tender):
    return [
        {"id_procedimiento": tender_id, "codigo_proveedor": supplier_code}
        for tender_id, bidders in bidders_by_tender.items()
        for supplier_code in bidders
    ]


def make_consortium_member(group_code, member_code, share_percent=None):
    member_fields = {
        "codigo_participante": member_code,
        "nit_participante": member_code,
    }
    return {"codigo_grupo": group_code, "participacion": share_percent, **member_fields}


def test_award_contract_gap_of_exactly_ten_percent_is_not_flagged(run):
    notice_fields = {"urlproceso": "CO1.NTC.1"}
    expected_flags = {
        "90": False,
        "110": False,
        "89.99": True,
        "110.01": True,
        "0": None,
    }
    run_job = run(
        contratos=[
            *(signed(amount, amount, **notice_fields) for amount in expected_flags),
            signed("unlinked", 1),
        ],
        procesos=[
            make_tender(
                1,
                valor_total_adjudicacion=100,
                fecha_adjudicacion="2024-5-1",
                **notice_fields,
            )
        ],
    )
    result_df = run_job(flags.award_contract_gap).select(
        "id_contrato", "gap_dias", "rf12_flag"
    )
    assert_rows(
        result_df, [(amount, 5, flag) for amount, flag in expected_flags.items()]
    )


def test_company_counts_as_new_through_day_364(run):
    baseline_rows = [
        signed(n, 10, supplier="5", tipodocproveedor=CITIZEN_ID, **MARKET)
        for n in range(40)
    ]
    signing_dates = ("2023-12-31", "2024-01-01")
    registration_fields = {"clase_identificacion": "NIT", "nit": FIRM}
    run_job = run(
        contratos=[
            *baseline_rows,
            *(signed(day, 500, day, **MARKET) for day in signing_dates),
        ],
        legado=[make_legacy_contract("debut", "2023-01-01")],
        matriculas=[
            {"fecha_matricula": day, **registration_fields}
            for day in ("20230101", "00000000")
        ],
    )
    ages_df = run_job(flags.young_company_wins).select(
        "edad_dias", "p90_mercado", "rf13_flag"
    )
    assert_rows(ages_df, [(364, 10.0, True), (365, 10.0, False)])
    assert_rows(run_job(flags.newcomer_wins), [(FIRM, date(2023, 1, 1), 1, 500, 364)])


def test_publication_of_friday_contract_is_late_from_thursday(run):
    publication_dates = (
        "2024-05-08",
        "2024-05-09",
        "2024-05-01",
        "2030-01-01",
        "2099-01-01",
    )
    rows = [make_legacy_contract(day, fecha_de_cargue=day) for day in publication_dates]
    run_job = run(
        legado=[
            *rows,
            rows[0],
            make_legacy_contract("open", estado_del_proceso="Convocado"),
        ]
    )
    assert_rows(run_job(flags.late_publication), [(BUYER, 4, 2, 0.5, 5.5)])
    valid_dates = [(date.fromisoformat(day),) for day in publication_dates[:4]]
    assert_rows(
        run_job(core.legacy_contracts).select("fecha_de_cargue"),
        [*valid_dates, (None,)],
    )


def test_value_additions_are_graded_on_exact_amounts(run):
    grades = {
        "20": "ninguno",
        "45": "suave",
        "50": "fuerte",
        "50.01": "irregular",
        None: None,
    }
    run_job = run(
        legado=[
            make_legacy_contract(amount or "-", valor_total_de_adiciones=amount)
            for amount in grades
        ]
    )
    result_df = run_job(flags.value_additions).select("nivel", "pct_entidad")
    assert_rows(result_df, [(grade, 165.01 / 400) for grade in grades.values()])


def test_time_additions_are_flagged_only_if_large_and_above_p90(run):
    term = {
        "fecha_ini_ejec_contrato": "2024-01-01",
        "fecha_fin_ejec_contrato": "2024-04-10",
    }
    additions = [("Obra", 0, 0), ("Obra", 1, 21), ("Aseo", 0, 0), ("Aseo", 1, 20)]
    columns = (
        "tipo_de_contrato",
        "tiempo_adiciones_en_meses",
        "tiempo_adiciones_en_dias",
    )
    run_job = run(
        legado=[
            make_legacy_contract(1, **dict(zip(columns, row)), **term)
            for row in additions
        ]
    )
    assert_rows(
        run_job(flags.time_additions).select("prorroga_dias", "p90_tipo", "rf11_flag"),
        [(0, 0.459, False), (51, 0.459, True), (0, 0.45, False), (50, 0.45, False)],
    )


def test_ceiling_bands_include_only_their_upper_bound(run):
    amounts = ("80", "80.01", "90", "90.01", "100", "100.01", "110", "110.01", "95")
    rows = [signed(amount, amount, **SMALL_PURCHASE_FIELDS) for amount in amounts] + [
        signed("tendered", 95)
    ]
    assert_rows(
        run(contratos=rows)(flags.ceiling_bunching, ceiling=100),
        [(BUYER, 2, 3, 2, 1.5)],
    )


def test_split_purchase_across_year_boundary_uses_per_year_ceiling(run):
    tenders = [
        make_tender(n, precio_base=10 * n, **SMALL_PURCHASE_FIELDS)
        for n in range(1, 11)
    ]
    amounts_by_date = {
        "2023-12-30": 150,
        "2024-01-02": 20,
        "2024-01-03": 30,
        "2024-01-04": 40,
    }
    amounts_by_date |= {"2024-01-05": 150, "2024-06-01": 95}
    direct_fields = {"modalidad_de_contratacion": DIRECT}
    rows = [
        signed(day, amount, day, **direct_fields)
        for day, amount in amounts_by_date.items()
    ]
    assert_rows(
        run(contratos=rows, procesos=tenders)(
            flags.own_ceiling_screen, usual_ceiling=1000
        ),
        [
            (BUYER, 2023, 1000, False, 0, None, 0, 0, 150),
            (BUYER, 2024, 100, True, 1, None, 2, 1, 90),
        ],
    )


def test_min_contracts_and_min_peers_are_configurable(run):
    same_family_rows = [
        signed(
            code,
            60,
            supplier=code,
            codigo_de_categoria_principal=f"V1.4412{code}",
            **SMALL_PURCHASE_FIELDS,
        )
        for code in ("1500", "1600")
    ]
    tenders = [
        make_tender(day, fecha_de_recepcion_de=f"2024-03-{day}") for day in (2, 12, 22)
    ]
    tenders.append(make_tender(None, fecha_de_recepcion_de="2024-03-12"))
    run_job = run(contratos=same_family_rows, procesos=tenders)
    assert_rows(run_job(flags.split_purchases_by_family, ceiling=100), [])
    splits_df = run_job(flags.split_purchases_by_family, ceiling=100, min_contracts=2)
    assert_rows(splits_df.select("familia", "valor"), [("4412", 120)])
    periods_df = run_job(flags.short_bidding_periods, min_peers=4).select(
        "dias", "p05_dias", "plazo_corto"
    )
    assert_rows(periods_df, [(days, 2.5, days == 1) for days in (1, 11, 11, 21)])


def test_direct_award_justifications_report_buyer_and_national_shares(run):
    awards = [
        (BUYER, "Urgencia", 300),
        (BUYER, "No Definido", 100),
        ("1", "Urgencia", 600),
    ]
    direct_fields = {"modalidad_de_contratacion": DIRECT}
    rows = [
        signed(
            amount,
            amount,
            nit_entidad=buyer,
            justificacion_modalidad_de=justification,
            **direct_fields,
        )
        for buyer, justification, amount in awards
    ]
    result_df = run(contratos=[*rows, signed("tendered", 5000)])(
        flags.direct_award_grounds
    )
    assert_rows(
        result_df.select("causal", "share", "share_nacional"),
        [("Urgencia", 0.75, 0.9), (None, 0.25, 0.1), ("Urgencia", 1.0, 0.9)],
    )


def test_low_competition_and_market_concentration(run):
    market_fields = {
        "codigo_principal_de_categoria": "roads",
        "departamento_entidad": "Boyacá",
    }
    tenders = [
        *(make_tender(n, n, **market_fields) for n in (0, 1, 2, 3, 9)),
        make_tender("no market", 1),
    ]
    equal_share_rows = [signed(n, 10, supplier=1 + n % 4, **MARKET) for n in range(12)]
    run_job = run(
        procesos=tenders, contratos=[*equal_share_rows, signed("free", 0, **MARKET)]
    )
    competition_df = run_job(flags.low_competition).drop(
        "categoria", "departamento", "id_del_proceso"
    )
    assert_rows(
        competition_df, [(n, 5, 2.0, 1.0, n == 0, True) for n in (0, 1, 2, 3, 9)]
    )
    concentration_df = run_job(flags.market_concentration)
    assert_rows(
        concentration_df, [("roads", "Boyacá", 12, 4, 120, 0.25, "NIT:1", False)]
    )


def test_consortium_beneficiary_and_three_year_rolling_concentration(run):
    rows = [
        signed("old", 300, "2021-12-31", "3"),
        signed("just out of twelve months", 200, "2023-05-31", "2"),
        signed("alone", 100, supplier="1"),
        signed("together", 100, supplier="9", codigo_proveedor="g"),
    ]
    run_job = run(
        contratos=rows,
        grupos=[
            make_consortium_member("g", "1", 60),
            make_consortium_member("g", "2", 40),
        ],
    )
    shares_df = (
        run_job(flags.beneficiary_shares)
        .filter("mes = '2024-05-01'")
        .drop("nit_entidad", "mes")
    )
    assert_rows(shares_df, [("1", 160.0, 0.8, 2, None), ("2", 40.0, 0.2, 2, None)])
    concentration_df = run_job(flags.beneficiary_concentration).filter("anio = 2024")
    assert_rows(concentration_df, [(BUYER, 2024, 0.68, 2, 0.5)])
    assert_rows(
        run_job(flags.rolling_concentration).drop("nit_entidad"),
        [(2021, 300, 1, 1.0), (2023, 500, 2, 0.52), (2024, 400, 3, 0.375)],
    )


def test_named_bidders_are_reconciled_with_declared_counts(run):
    run_job = run(
        procesos=[make_tender(tender_id, 1) for tender_id in "pqrstuv"],
        proponentes=bids(p="aa", q="a", r="b", s="c", t="ab", unknown="a"),
        proveedores=[{"codigo": "a", "nit": f"{FIRM}-4"}],
        grupos=[make_consortium_member("c", "1")],
    )
    sole_bidders_df = run_job(flags.sole_bidders).drop("nit_entidad")
    assert_rows(
        sole_bidders_df,
        [("a", 2, 7, 2 / 7, 1), ("b", 1, 7, 1 / 7, 2), ("c", 1, 7, 1 / 7, 2)],
    )
    assert_rows(run_job(quality.bidder_count_agreement), [(TENDER, 7, 5, 4, 1, None)])
    assert_rows(
        run_job(core.bidders).filter("id_procedimiento IN ('s', 'unknown')"),
        [
            ("s", "c", None, None, True, True),
            ("unknown", "a", FIRM, "registro", False, False),
        ],
    )
    coverage = {
        row.enlace: row[1:3] for row in run_job(quality.link_coverage).collect()
    }
    assert (coverage["proponente_proceso"], coverage["proponente_registro"]) == (
        (6, 5),
        (3, 1),
    )
    assert coverage["contrato_proceso"] == (0, 0)


def test_detects_shared_contacts_and_cobidding(run):
    suppliers = [
        {"codigo": "a", "telefono": "(1) 23", "correo": "no tiene"},
        {"codigo": "b", "telefono": "123", "correo": " X@Example.org"},
        {"codigo": "c", "telefono": "000", "correo": "x@example.org"},
        {"codigo": "d", "telefono": "000", "correo": "no tiene"},
    ]
    tenders = [make_tender("p", codigoproveedor="c")]
    run_job = run(
        proveedores=suppliers,
        proponentes=bids(p="ac", q="abd", r="ad"),
        procesos=tenders,
    )
    assert_rows(
        run_job(network.shared_contacts),
        [
            ("telefono", "123", 2, ["a", "b"]),
            ("correo", "x@example.org", 2, ["b", "c"]),
        ],
    )
    expected_cobids = [("p", "a", 2, 2, True, True), ("q", "a", 2, 3, False, False)]
    assert_rows(run_job(network.cluster_cobidding), expected_cobids)


def test_group_contract_rate_reports_most_frequent_consortium_member(run):
    rows = [
        contract(n, codigo_proveedor=code, es_grupo="Si")
        for n, code in enumerate("ggh")
    ]
    members = [
        make_consortium_member("g", "1"),
        make_consortium_member("g", "2"),
        make_consortium_member("h", "2"),
    ]
    run_job = run(
        contratos=[*rows, contract("alone"), contract(9, nit_entidad="1")],
        grupos=members,
    )
    expected = [(BUYER, 4, 3, 0.75, 2, "2", 2), ("1", 1, 0, 0.0, 0, None, 0)]
    assert_rows(run_job(network.group_contract_rate), expected)


def test_raising_threshold_clears_flag(run):
    versions = [LOW_THRESHOLDS.text, LOW_THRESHOLDS.text.replace("0.6", "0.75")]
    run_job = run(
        thresholds=versions, procesos=[make_tender(n, 1 + n // 3) for n in range(4)]
    )
    assert_rows(
        run_job(metrics.threshold_version_impact),
        [(BUYER, 2024, "rf01_flag", True, False)],
    )


def test_contracts_are_deduplicated_across_platforms(run):
    shared_fields = {
        "nit_de_la_entidad": BUYER,
        "documento_proveedor": FIRM,
        "fecha_de_firma_del_contrato": "2024-05-06",
        "valor_contrato": 100,
    }
    run_job = run(
        contratos=[contract("II")],
        legado=[
            make_legacy_contract(1, numero_de_constancia="I"),
            make_legacy_contract(2),
            make_legacy_contract(3, nit_de_la_entidad="1"),
        ],
        integrado=[
            {"origen": platform, "numero_del_contrato": platform, **shared_fields}
            for platform in ("I", "II")
        ],
    )
    columns = (
        "nit_entidad",
        "orden",
        "n_contratos",
        "n_legado",
        "rf06_n_contratistas",
        "rf02_flag",
    )
    assert_rows(
        run_job(plans.both_platform_metrics).select(*columns),
        [(BUYER, "Territorial", 2, 1, 1, False), ("1", None, 1, 1, 1, None)],
    )


def test_profiles_count_each_data_quality_issue(run):
    nul_chars = "\0" * 4
    rows = [contract("twice"), contract("twice")]
    rows += [contract("differs", sector=nul_chars), contract("differs", rama=nul_chars)]
    rows += [signed(None, "0", "2024", "No Definido", nit_entidad="800.197.268-4")]
    rows += [signed(None, "-1e13", None, " 0", nit_entidad=None)]
    publication_dates = {
        "b": "2099-01-01",
        "d": "2024-01-01",
        "c": "2024-01-01",
        "a": None,
    }
    tenders = [
        make_tender(n, socrata_id=n, fecha_de_publicacion_del=day)
        for n, day in publication_dates.items()
    ]
    run_job = run(contratos=rows, procesos=tenders)
    duplicates_df = run_job(quality.duplicate_keys).drop("tabla")
    assert_rows(duplicates_df, [("twice", 2, 1, True), ("differs", 2, 2, False)])
    single_failure_checks = (
        "nit_over_9_digits nit_non_numeric doc_placeholder firma_unparseable valor_zero"
    )
    assert_rows(
        run_job(quality.quality_report).filter("n > 0"),
        [
            (name, 1, 6, 16.67)
            for name in (*single_failure_checks.split(), "valor_negative")
        ]
        + [("doc_non_numeric", 2, 6, 33.33)],
    )
    completeness_df = run_job(quality.column_completeness).filter(
        "columna = 'documento_proveedor'"
    )
    assert_rows(completeness_df.drop("tabla", "columna"), [(6, 6, 1, 2)])
    year_counts = {2024: 4, None: 2}
    length_counts = {9: 4, 10: 1, None: 1}
    assert_rows(
        run_job(quality.contract_histograms).drop("perfil"),
        [*year_counts.items(), *length_counts.items()],
    )
    sample_df = run_job(quality.tender_sample, size=2).select("socrata_id", "posicion")
    assert_rows(sample_df, [("b", 1), ("c", 2)])


def test_territory_spending_with_and_without_amount_cap(run):
    pilot_fields = {"departamento": "Boyacá"}
    amount_cap = Decimal("5e11")
    rows = [
        signed(
            1, 100, "2022-01-01", "1", modalidad_de_contratacion=DIRECT, **pilot_fields
        ),
        signed(2, 300, supplier="No Definido", **pilot_fields),
        signed(3, amount_cap, supplier="2", **pilot_fields),
        signed("too early", 7, "2021-12-31", **pilot_fields),
    ]
    run_job = run(contratos=rows)
    assert_rows(
        run_job(territory.department_comparison),
        [("Boyacá", 3, 400, 0.25, 1, 0, 0, 0, None)],
    )
    modality_mix_df = run_job(territory.modality_mix).drop("departamento")
    assert_rows(modality_mix_df, [(DIRECT, 1, 100), (TENDER, 2, amount_cap + 300)])
    top_suppliers_df = run_job(territory.top_suppliers).select(
        "variante", "puesto", "documento_proveedor"
    )
    assert_rows(
        top_suppliers_df,
        [("sin_tope", 1, "2"), ("sin_tope", 2, "1"), ("con_tope", 1, "1")],
    )
    assert_rows(
        run_job(territory.direct_heavy_buyers), [("Boyacá", None, 2, 400, 1, 100, 0.25)]
    )


def test_territory_single_bid_rates(run):
    buyer_fields = {
        "departamento_entidad": "Boyacá",
        "ciudad_entidad": "Tunja",
        "entidad": "Alcaldía",
    }
    rows = [
        make_tender(n, 1 + n // 60, valor_total_adjudicacion=5e8 + n, **buyer_fields)
        for n in range(80)
    ]
    rows += [make_tender(n, 2, departamento_entidad="Meta") for n in range(20)]
    rows += [
        make_tender(
            "earlier",
            1,
            departamento_entidad="Meta",
            fecha_de_publicacion_del="2023-1-1",
        )
    ]
    run_job = run(
        procesos=[
            *rows,
            make_tender("not exactly awarded", 1, adjudicado="SI", **buyer_fields),
        ]
    )
    assert_rows(
        run_job(territory.single_bid_by_municipality), [("Tunja", 80, 60, 0.75, True)]
    )
    by_buyer_df = run_job(territory.single_bid_by_buyer)
    assert_rows(by_buyer_df, [("Boyacá", "Alcaldía", 80, 60, 0.75, 40_000_003_160)])
    assert_rows(
        run_job(territory.single_bid_by_modality).drop("modalidad"),
        [("nacional", 101, 61, 61 / 101), ("Boyacá", 80, 60, 0.75)],
    )
    assert_rows(
        run_job(territory.single_bid_trend),
        [
            ("Boyacá", 2024, 80, 0.75, 0.6, None, 79, 59 / 79),
            ("Meta", 2024, 20, 0.0, 0.6, 1.0, 0, None),
            ("Meta", 2023, 1, 1.0, 1.0, None, 0, None),
        ],
    )


def test_results_are_independent_of_row_order_and_file_layout(
    spark, tiny_data_dir, tmp_path
):
    for name in ("raw_contratos", "raw_procesos", "umbrales"):
        table = pq.read_table(Path(tiny_data_dir, f"{name}.parquet"))
        shuffled_indices = random.Random(9).sample(range(len(table)), len(table))
        (table_dir := tmp_path / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(shuffled_indices[part::3]), table_dir / f"{part}.parquet"
            )
    for job in (core.suppliers, metrics.buyer_year_metrics):
        assert_rows(job(spark, str(tmp_path)), job(spark, tiny_data_dir).collect())
