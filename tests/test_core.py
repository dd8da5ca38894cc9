"""Tests for the core (cleaned) layer, using handwritten rows."""

from datetime import date

import pytest

from tests.comparison import assert_rows
from tests.rows import contract, collect_by_key, raw_table, make_tender
from veedor.core import legacy, participants
from veedor.core.purchase_plans import get_latest_plan_lines
from veedor.plans import transform
from veedor.sources import datasets, files
from veedor.sources.store import Store


def _make_named_contract(
    contract_id, supplier_id, supplier_name, signing_date="2024-05-06"
):
    fields = {"documento_proveedor": supplier_id, "proveedor_adjudicado": supplier_name}
    return contract(
        contract_id, fecha_de_firma=signing_date, nombre_entidad=" Villa Sur", **fields
    )


@pytest.fixture(scope="module")
def core(spark, tmp_path_factory):
    contracts = [
        _make_named_contract("copied", "11", "Roble SAS"),
        _make_named_contract("copied", "11", "Roble SAS"),
        _make_named_contract("usual", "11", "Roble SAS", "2023-01-01"),
        _make_named_contract("variant", "1.1", "Roble S.A.S.", "2025-01-01"),
        _make_named_contract("undated", "22", "A", None),
        _make_named_contract("older", "22", "B", "2020-01-01"),
        _make_named_contract("newer", "22", "C", "2021-01-01"),
        contract(
            "giant",
            nit_entidad="8001972684",
            documento_proveedor=0,
            valor_del_contrato=2e15,
        ),
        contract("edited", nit_entidad=None, valor_del_contrato=5e11),
        contract("edited", nit_entidad=None, valor_del_contrato=5e11, saldo_cdp=""),
    ]
    tenders = [
        make_tender("copied", entidad="VILLA SUR", urlproceso="x?n=CO1.NTC.5&y"),
        make_tender("copied", entidad="VILLA SUR", urlproceso="x?n=CO1.NTC.5&y"),
        make_tender(
            "draft",
            "No Definido",
            nit_entidad="7",
            nit_del_proveedor_adjudicado=" pendiente",
        ),
    ]
    store = Store(spark, tmp_path_factory.mktemp("core"))
    transform.build_core(
        store,
        raw_table(spark, datasets.CONTRACTS, contracts),
        raw_table(spark, datasets.TENDERS, tenders),
    )
    assert spark.table("contratos_unicos").count() == 9
    return store


def test_deduplicates_only_rows_equal_in_all_published_columns(core):
    counts = dict(
        core.read(transform.CONTRACTS).groupBy("id_contrato").count().collect()
    )
    assert (counts["copied"], counts["edited"]) == (1, 2)


def test_anomalous_contracts_are_flagged_not_dropped(core):
    rows = collect_by_key(core.read(transform.CONTRACTS).distinct(), "id_contrato")
    outlier = rows["giant"]
    assert (outlier.nit_entidad, outlier.nombre_entidad_canonico) == (
        "800197268",
        "Villa Sur",
    )
    assert (outlier.valor_del_contrato, outlier.valor_atipico) == (2 * 10**15, True)
    assert (outlier.contratista_resuelto, outlier.contratista_key) == (False, None)
    assert (rows["edited"].valor_atipico, rows["edited"].nombre_entidad_canonico) == (
        False,
        None,
    )
    assert rows["variant"].nombre_contratista_canonico == "Roble SAS"


def test_draft_tenders_are_retained_with_nulls(core):
    tenders = core.read(transform.TENDERS).select(
        "notice_uid", "proveedores_unicos_con", "documento_proveedor_adjudicado"
    )
    assert_rows(tenders, [("CO1.NTC.5", 3, "900373913"), (None, None, "pendiente")])


def test_canonical_name_is_chosen_by_frequency_then_recency(core):
    assert_rows(
        core.read(transform.SUPPLIERS_TABLE).select(
            "documento", "nombre_canonico", "nombres_vistos"
        ),
        [
            ("11", "Roble SAS", ["Roble SAS", "Roble S.A.S."]),
            ("22", "C", ["A", "B", "C"]),
            ("900373913", None, None),
        ],
    )


def test_buyer_master_combines_contracts_and_tenders(core):
    buyers = collect_by_key(core.read(transform.BUYERS_TABLE), "nit_entidad")
    assert buyers["800197268"].nombres_vistos == ["Villa Sur", "VILLA SUR"]
    assert {nit: row[-5:] for nit, row in buyers.items()} == {
        "800197268": (7, 1, 600, date(2020, 1, 1), date(2025, 1, 1)),
        "7": (0, 1, None, None, None),
    }


def test_store_contains_only_core_tables_view_and_lineage(spark, core):
    names = [
        path.rpartition("/")[2] for path in files.glob_paths(spark, core.path("*/*"))
    ]
    tables = ["contratistas", "contratos", "entidades", "procesos"]
    assert names == sorted([*tables, "contratos_unicos", "lineage.json"])


def test_cross_platform_duplicate_maps_to_lowest_existing_contract_id(spark):
    def make_bridge_row(origin, contract_id, buyer="800197268", amount="100"):
        return {
            "origen": origin,
            "numero_del_contrato": contract_id,
            "nit_de_la_entidad": buyer,
            "documento_proveedor": "5",
            "fecha_de_firma_del_contrato": "2020-01-01",
            "valor_contrato": amount,
        }

    bridge_rows = [
        *(
            make_bridge_row("II", key, "800.197.268-4", "1e2")
            for key in ("absent", "c", "b", "b")
        ),
        make_bridge_row("I", "twin"),
        make_bridge_row("I", "twin"),
        make_bridge_row("I", "unpriced", amount="0"),
        make_bridge_row("II", "c", amount="0"),
    ]
    matches = legacy.find_cross_platform_duplicates(
        raw_table(spark, datasets.BRIDGE, bridge_rows),
        raw_table(spark, datasets.CONTRACTS, map(contract, "bbc")),
    )
    assert_rows(matches, [("twin", "b")])


def test_member_weights_are_equal_unless_all_percentages_are_valid(spark):
    rows = [
        ("ok", "a", "10"),
        ("ok", "a", "66"),
        ("ok", "b", "33"),
        ("negative", "a", "110"),
        ("negative", "b", "-10"),
        ("hollow", None, None),
    ]
    columns = ("codigo_grupo", "codigo_participante", "participacion")
    raw_df = raw_table(
        spark, datasets.CONSORTIA, (dict(zip(columns, row)) for row in rows)
    )
    members = participants.compute_member_weights(raw_df)
    assert_rows(
        members.select("codigo_grupo", "codigo_participante", "peso"),
        [
            ("ok", "a", 2 / 3),
            ("ok", "b", 1 / 3),
            ("negative", "a", 0.5),
            ("negative", "b", 0.5),
        ],
    )
    assert_rows(
        participants.find_invalid_consortia(raw_df, members),
        [("negative", "participacion_inservible"), ("hollow", "sin_miembros")],
    )


def test_plan_versions_are_compared_numerically(spark):
    lines = [("dropped", "9"), ("kept", "10"), ("kept", "10.0"), ("unversioned", "x")]
    raw_df = raw_table(
        spark,
        datasets.PURCHASE_PLANS,
        (
            {"id_linea": n, "version_del_paa": v, "nit_entidad": 1, "annio": 2024}
            for n, v in lines
        ),
    )
    assert_rows(
        get_latest_plan_lines(raw_df).select("id_linea", "version"), [("kept", 10)]
    )
