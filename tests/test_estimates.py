"""Check the error bounds of sketches and fuzzy name matching against brute-force results."""

import math
import re
import unicodedata
from collections import defaultdict

from pytest import approx

from tests.comparison import assert_rows, run_sql
from tests.rows import collect_by_key
from veedor.core.names import link_orders
from veedor.core.queries import supplier_suggestions
from veedor.flags.queries import estimated_market_quantiles, estimated_supplier_counts
from veedor.functions.published import PLACEHOLDERS
from veedor.operators.similarity import similar_texts
from veedor.plain_sql import build_statement
from veedor.sources.literals import create_local_dataframe


def _query_reference_sql(columns, name, data_dir, clauses=""):
    return run_sql(
        f"SELECT {columns} FROM ({build_statement(name)}) rows {clauses}", data_dir
    )[1]


def _trigrams(name):
    normalized = re.sub(
        "[^A-Z0-9]", "", unicodedata.normalize("NFD", name or "").upper()
    )
    return {normalized[start : start + 3] for start in range(len(normalized) - 2)}


def _jaccard(left, right):
    return len(left & right) / len(left | right) if left and right else 0.0


def test_supplier_counts_are_within_five_percent(spark, data_dir):
    exact = _query_reference_sql(
        """['departamento_anio', 'departamento', 'anio', 'total'][1 + grouping(departamento, anio)],
        departamento, anio, count(*), count(DISTINCT contratista_key)""",
        "supplier_identities",
        data_dir,
        """JOIN (
            SELECT *, year(try_cast(fecha_de_firma AS DATE)) AS anio FROM raw_contratos
        ) raw ON raw.documento_proveedor = rows.documento_proveedor
            AND raw.tipodocproveedor IS NOT DISTINCT FROM rows.tipodocproveedor
        WHERE contratista_resuelto GROUP BY CUBE (departamento, anio)""",
    )
    estimates = collect_by_key(
        estimated_supplier_counts(spark, data_dir), "nivel", "departamento", "anio"
    )
    assert estimates.keys() == {row[:3] for row in exact}
    for row in exact:
        assert estimates[row[:3]][3:] == (row[3], approx(row[4], rel=0.05, abs=2))


def test_market_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    amounts_by_market = defaultdict(list)
    columns = "codigo_de_categoria_principal, departamento, sano::DOUBLE"
    for *market, amount in _query_reference_sql(
        columns, "contract_rows", data_dir, "WHERE sano > 0 ORDER BY 3"
    ):
        if all(
            part is not None and part.strip(" ") not in PLACEHOLDERS for part in market
        ):
            amounts_by_market[tuple(market)].append(amount)
    estimates = collect_by_key(
        estimated_market_quantiles(spark, data_dir), "categoria", "departamento"
    )
    assert estimates.keys() == amounts_by_market.keys()
    for market, amounts in amounts_by_market.items():
        n, *quantiles = estimates[market][2:]
        assert n == len(amounts)
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = math.floor((fraction - 0.01) * n)
            high = math.ceil((fraction + 0.01) * n + 1)
            assert amounts[max(low, 1) - 1] <= estimate <= amounts[min(high, n) - 1]


def test_supplier_suggestions_have_full_precision_and_high_recall(spark, data_dir):
    unresolved = _query_reference_sql(
        "DISTINCT nombre_contratista",
        "contract_rows",
        data_dir,
        "WHERE NOT contratista_resuelto",
    )
    registry = run_sql("SELECT codigo, nombre FROM raw_proveedores", data_dir)[1]
    registry_grams = [(code, _trigrams(name)) for code, name in registry]
    expected = {}
    for (name,) in unresolved:
        query_grams = _trigrams(name)
        scores = sorted(
            (_jaccard(query_grams, grams), code) for code, grams in registry_grams
        )
        expected |= {(name, code): score for score, code in scores if score >= 0.8}
    actual = {
        row[:2]: row.similitud
        for row in supplier_suggestions(spark, data_dir).collect()
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected) > 0
    assert all(pair in actual for pair, score in expected.items() if score == 1)


def test_similarity_of_short_repetitive_and_long_texts(spark):
    long_text = "".join(map(str, range(2000)))
    left = create_local_dataframe(
        spark, zip(["AB", "ABABAB", "ABCDEF", long_text, None]), "text STRING"
    )
    right = create_local_dataframe(
        spark, zip(["AB", "BABA", "BABA", "ABCDEFG", long_text + "X"]), "text STRING"
    )
    assert_rows(
        similar_texts(left, right, 0.8),
        [
            ("ABABAB", "BABA", 1.0),
            ("ABCDEF", "ABCDEFG", 0.8),
            (
                long_text,
                long_text + "X",
                _jaccard(_trigrams(long_text), _trigrams(long_text + "X")),
            ),
        ],
    )


def test_links_orders_by_name_and_leaves_ambiguous_names_unmatched(spark):
    contracts = create_local_dataframe(
        spark,
        [
            *[("Alcaldía Sur", "1", "Ana Paz", "7")] * 4,
            ("ALCALDIA SUR.", "2", "ANA PAZ", "8"),
        ]
        + [("No Definido", "3", "Ana  Paz", "8")],
        "nombre_entidad STRING, nit_entidad STRING,"
        " nombre_contratista STRING, documento_contratista STRING",
    )
    tenders = create_local_dataframe(
        spark, [("Hospital", "4")], "entidad STRING, nit_entidad STRING"
    )
    names = [("alcaldia sur", "ana paz"), ("HOSPITAL", "Nadie"), ("No Definido", None)]
    orders = create_local_dataframe(spark, names, "entidad STRING, proveedor STRING")
    assert_rows(
        link_orders(orders, contracts, tenders).drop("entidad", "proveedor"),
        [("1", 0.8, None, 4 / 6), ("4", 1.0, None, None), (None, None, None, None)],
    )
