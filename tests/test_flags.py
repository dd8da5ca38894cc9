"""Boundary-value tests for the additional red flags."""

import random
from datetime import date
from decimal import Decimal

from tests.comparison import assert_rows
from tests.rows import CITIZEN_ID, contract, raw_table, make_tender
from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.purchase_plans import get_latest_plan_lines
from veedor.core.tenders import TENDER_CLEANING
from veedor.flags import awards, ceilings, planning, relaunches, sanctions
from veedor.functions.procurement import SMALL_PURCHASE
from veedor.network.collusion import WIN_COLUMNS, winner_rotation
from veedor.sources import datasets
from veedor.sources.literals import create_local_dataframe


def _make_contracts_df(spark, rows, *columns):
    return CONTRACT_CLEANING.typed(raw_table(spark, datasets.CONTRACTS, rows), *columns)


def _make_tenders_df(spark, rows, *columns):
    return TENDER_CLEANING.typed(raw_table(spark, datasets.TENDERS, rows), *columns)


def test_budget_bands_use_exact_amounts(spark):
    bands = {"97" + "9" * 17: "normal", "98e17": "pegado", "1e19": "pegado", "0": None}
    bands["1" + "0" * 19 + ".01"] = "superior"
    rows = [
        make_tender(x, precio_base="1e19", valor_total_adjudicacion=x) for x in bands
    ]
    result = awards.compare_awards_to_budget(
        _make_tenders_df(spark, rows, "adjudicado", *awards.BUDGET_COLUMNS)
    )
    assert_rows(result.select("id_del_proceso", "banda"), bands.items())


def test_split_purchases_use_ninety_day_lookback_window(spark):
    signing_dates = [
        ("a", "2024-01-01"),
        ("a", "2024-01-01"),
        ("b", "2024-01-01"),
        ("c", "2024-03-31"),
    ]
    signing_dates += [("d", "2024-04-01")]
    rows = [
        contract(contract_id, fecha_de_firma=day) for contract_id, day in signing_dates
    ]
    rows.append(
        contract("large", fecha_de_firma="2024-04-01", valor_del_contrato="100.01")
    )
    result = ceilings.find_split_purchases(
        _make_contracts_df(spark, rows, *ceilings.SPLIT_INPUTS), ceiling=100
    )
    periods = result.drop("nit_entidad", "contratista_key")
    assert_rows(periods, [(date(2024, 3, 31), 3, 300, date(2024, 1, 1))])


def test_outlier_does_not_increase_inferred_ceiling(spark):
    ceiling = 45 * ceilings.MINIMUM_WAGES[2024]
    amounts = [ceiling * n // 20 for n in range(1, 20)] + [ceiling * 30]
    rows = [
        contract(x, valor_del_contrato=x, modalidad_de_contratacion=SMALL_PURCHASE)
        for x in amounts
    ]
    common_columns = ("nit_entidad", "modalidad_de_contratacion")
    tenders = [make_tender(n, precio_base=ceiling * n) for n in range(2, 7)]
    inferred = ceilings.infer_ceilings(
        _make_contracts_df(
            spark, rows, *common_columns, "fecha_de_firma", "valor_del_contrato"
        ),
        _make_tenders_df(
            spark, tenders, *common_columns, "fecha_de_publicacion", "precio_base"
        ),
    )
    assert_rows(
        inferred, [("800197268", 2024, 20, 5, amounts[-2], 1, 45, ceiling, True)]
    )


def test_plan_lines_match_contract_amounts_within_factor_of_two(spark):
    rng = random.Random(6)
    planned_amounts = [64, 1023, 1024, *(rng.randint(9000, 40_000) for _ in range(30))]
    amounts = [31, 32, 128, 129, 511, 512, 2048, 2049, *range(3000, 90_000, 700)]
    plan = {"nit_entidad": "800197268", "annio": 2024, "version_del_paa": 1}
    lines = [
        {**plan, "id_linea": x, "valor_total_esperado": x, "categorias_unspsc": "w; x"}
        for x in planned_amounts
    ]
    lines.append(
        {**lines[0], "valor_total_esperado": 200, "procesos_relacionados": "CO1.NTC.1"}
    )
    rows = [
        contract(x, valor_del_contrato=x, codigo_de_categoria_principal="x")
        for x in amounts
    ]
    rows.append(contract("announced", urlproceso="CO1.NTC.1"))
    spend = planning.compute_unplanned_spend(
        _make_contracts_df(spark, rows, *planning.INPUTS),
        get_latest_plan_lines(raw_table(spark, datasets.PURCHASE_PLANS, lines)),
    )
    unplanned = sum(
        x for x in amounts if not any(x / 2 <= p <= 2 * x for p in planned_amounts)
    )
    totals = spend.select("valor_contratado", "valor_sin_plan")
    assert_rows(totals, [(sum(amounts) + 100, unplanned)])


def test_sanction_period_excludes_start_date_and_includes_end_date(spark):
    person = {"numero_identificacion": " 123 ", "fecha_efectos_juridicos": "31/01/2024"}
    sanction_rows = [
        {**person, "numero_siri": "case", "duracion_mes": 1, "duracion_dias": 1},
        {**person, "numero_siri": "case"},
        {
            **person,
            "numero_siri": "endless",
            "numero_identificacion": "9",
            "duracion_anos": "2e9",
        },
        {**person, "numero_siri": "undated", "fecha_efectos_juridicos": "2024-01-31"},
    ]
    parsed = sanctions.parse_sanctions(
        raw_table(spark, datasets.SANCTIONS, sanction_rows)
    )
    citizen = {"tipodocproveedor": CITIZEN_ID, "documento_proveedor": "1.23"}
    signing_dates = ("2024-01-31", "2024-03-01", "2024-03-02")
    rows = [contract(day, fecha_de_firma=day, **citizen) for day in signing_dates]
    rows.append(
        contract("firm", documento_proveedor="123", n_mero_de_documento_supervisor="9")
    )
    result = sanctions.find_sanctioned_parties(
        raw_table(spark, datasets.CONTRACTS, rows), parsed
    )
    assert_rows(
        result.drop("fecha_de_firma", "documento"),
        [
            ("2024-03-01", "contratista", 1, date(2024, 3, 1), True),
            ("2024-03-02", "contratista", 1, date(2024, 3, 1), False),
            ("firm", "supervisor", 1, date.max, True),
        ],
    )
    assert_rows(
        sanctions.find_invalid_sanctions(parsed).select("numero_siri"), [("undated",)]
    )


def test_bans_expire_with_their_bulletin_but_fines_do_not(spark):
    id_schema = "tipo_documento STRING, documento STRING"
    fine = ("NIT", "900.373.913-4", "2020-01-01", "5")
    fines = create_local_dataframe(
        spark, [fine, fine], f"{id_schema}, fecha STRING, valor STRING"
    )
    bulletins = create_local_dataframe(
        spark, [(None, "7", "2023-09-30")], f"{id_schema}, fecha_corte STRING"
    )
    signing_dates = ("2023-09-30", "2023-12-31", "2024-01-01")
    rows = [
        contract(day, fecha_de_firma=day, documento_proveedor="7")
        for day in signing_dates
    ]
    columns = ("id_contrato", "nit_entidad", "fecha_de_firma", "documento_contratista")
    contracts = _make_contracts_df(spark, [*rows, contract("fined")], *columns)
    result = sanctions.find_fined_or_banned_suppliers(contracts, fines, bulletins)
    assert_rows(
        result.select("id_contrato", "n_multas", "valor_multas", "inhabilitado"),
        [("2023-12-31", 0, None, True), ("fined", 1, Decimal(5), False)],
    )


def test_relaunch_chain_ends_on_award_or_long_gap(spark):
    def make_attempt(tender_id, day, failed, title="Vía rural"):
        outcome = {"adjudicado": "No", "estado_resumen": "Desierto"} if failed else {}
        return make_tender(
            tender_id,
            1,
            fecha_de_publicacion_del=day,
            nombre_del_procedimiento=title,
            **outcome,
        )

    rows = [
        make_attempt("long ago", "2022-01-01", True),
        make_attempt("first", "2024-01-01", True),
        make_attempt("second", "2024-01-11", True, "VIA RURAL."),
        make_attempt("other purchase", "2024-01-20", False, "Escuela"),
        make_attempt("awarded", "2024-02-01", False),
        make_attempt("next need", "2024-03-01", False),
        make_attempt("untitled", "2024-01-01", True, "No Definido"),
        make_attempt("untitled too", "2024-01-02", False, None),
    ]
    chains = relaunches.find_relaunch_chains(
        _make_tenders_df(spark, rows, *relaunches.INPUTS)
    )
    assert_rows(
        chains.select(
            "id_del_proceso", "cadena", "intento", "dias_desde_anterior", "single_bid"
        ),
        [
            ("first", "first", 1, None, None),
            ("second", "first", 2, 10, None),
            ("awarded", "first", 3, 21, True),
        ],
    )


def test_winner_rotation_counts_changes_within_and_across_days(spark):
    wins = [(1, "a"), (1, "b"), (1, "a"), (2, "outsider"), (3, "a"), (4, "b"), (4, "b")]
    rows = [
        contract(contract_id, fecha_de_firma=f"2024-01-0{day}", codigo_proveedor=code)
        for contract_id, (day, code) in enumerate(wins)
    ]
    clusters = create_local_dataframe(
        spark,
        [("a", "a", 2), ("b", "a", 2), ("outsider", "outsider", 1)],
        "codigo STRING, cluster_id STRING, n_proveedores BIGINT",
    )
    contracts = _make_contracts_df(
        spark, rows * 2, "modalidad_de_contratacion", *WIN_COLUMNS
    )
    assert_rows(
        winner_rotation(contracts, clusters), [("800197268", "a", 6, 2, 3, 0.6)]
    )
