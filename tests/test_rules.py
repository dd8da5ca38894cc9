"""Tests for the row-level rules, using synthetic edge-case strings.

The golden cases for check digits are the tax IDs of real organisations.
"""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from veedor.functions import identity, procurement, published
from veedor.functions.catalog import RULES, register_rules
from veedor.functions.expressions import literal, rounded_ratio
from veedor.sources.literals import create_local_dataframe

MAY_6 = date(2024, 5, 6)

CASES = {
    published.cleaned: {
        " Tunja ": "Tunja",
        "\tTunja": "\tTunja",
        "NO DEFINIDO": "NO DEFINIDO",
        "00": "00",
        **dict.fromkeys(["", "  ", " 0", "No Definido ", "No Aplica", None]),
    },
    published.as_boolean: {
        " sI ": True,
        "NO": False,
        **dict.fromkeys(["Sí", "si\n", "sino", "true", "", None]),
    },
    published.as_date: {
        **dict.fromkeys(
            ["2024-05-06T00:00:00.000", " 2024-5-6 ", "2024/05/06", "2024-05-06 23:59"],
            MAY_6,
        ),
        "2024-05-06T23:59:59.999Z": MAY_6,
        "2024-02-29": date(2024, 2, 29),
        "0205-01-01": date(205, 1, 1),
        **dict.fromkeys(
            ["2024", "2024-05", "2023-02-29", "2024-13-01", "06/05/2024", None]
        ),
        **dict.fromkeys(
            ["2024-05/06", "2024-05-06T", "2024-05-06 junk", "2024-05-06 25:99"]
        ),
        **dict.fromkeys(["0000-01-01", "2024-05-06\n", "20240-05-06", "٢٠٢٤-05-06"]),
    },
    published.as_day_first_date: {
        " 06/05/2024": MAY_6,
        **dict.fromkeys(["6/5/2024", "30/02/2024", "2024-05-06", "", None]),
    },
    published.as_compact_date: {
        "20240506": MAY_6,
        **dict.fromkeys([" 20240506", "00000000", "99999999", "20240230", None]),
    },
    published.as_amount: {
        " 7300000 ": Decimal("7300000"),
        "2.5E7": Decimal("25000000"),
        "+.005": Decimal("0.01"),
        "-1.005": Decimal("-1.01"),
        "5.": Decimal("5"),
        **dict.fromkeys(
            ["1e-400", "1e-10000", "-9.5E-9999999999", "0e50", ".0e99999"], Decimal(0)
        ),
        **dict.fromkeys(["e5", ".e5", "1e10000", "0e"]),
        "9" * 22: Decimal("9" * 22),
        **dict.fromkeys(
            ["9" * 23, "1e400", "1.500.000", "$ 5", "1_000", "NaN", "5d", "", None]
        ),
    },
    published.as_integer: {
        "30.0": 30,
        "2.5": 3,
        "-2.5": -3,
        "2.4999": 2,
        "1e3": 1000,
        "0e50": 0,
        "2147483647.4": 2147483647,
        **dict.fromkeys(["2147483647.5", "1e10", "No Definido", None]),
    },
    published.notice_uid: {
        "x?a=CO1.NTC.&b=CO1.NTC.123&c=CO1.NTC.456": "CO1.NTC.123",
        **dict.fromkeys(["x/Login", "CO1xNTCx1", None]),
    },
    published.list_items: {" a ;No Definido;; b c;": ["a", "b c"], None: []},
    identity.digits: {"800.197.268-4": "8001972684", "٣ none": "", None: None},
    identity.significant_digits: {" 01.2 ": "012", "0000": None, "no tiene": None},
    identity.check_digit: {
        "800197268": 4,
        "890903938": 8,
        "900373913": 4,
        "000000004": 1,
    },
    identity.canonical_nit: {
        **dict.fromkeys(["800197268", "8001972684", "800.197.268-4"], "800197268"),
        "8001972685": "8001972685",
        "80019726844": "80019726844",
        "00": "00",
        **dict.fromkeys(["0", "", "No Definido", None]),
    },
    identity.canonical_document: {
        ("Nit de Persona Jurídica", "9003739134"): "900373913",
        ("Cédula de Ciudadanía", "8001972684"): "8001972684",
        ("Cédula de Ciudadanía", "1.234.567"): "1234567",
        ("Cédula de Ciudadanía", "No Definido"): None,
        ("Cédula de Extranjería", " AB-12X "): "AB-12X",
        ("No Definido", "0"): None,
        ("NIT", "en trámite"): None,
        (None, "-.-"): "-.-",
        (None, None): None,
    },
    identity.supplier_key: {
        (" NIT ", "900.373.913-4"): "NIT:900373913",
        ("No Definido", "77"): "SIN_TIPO:77",
        ("NIT", "No Aplica"): None,
    },
    identity.folded_name: {
        "Peña & Cía. S.A.S 2": "PENACIASAS2",
        "Peña": "PENA",
        "—": "",
    },
}


def _evaluate(spark, cases, build_expr):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = ["a", "b"][: len(inputs[0])]
    df = create_local_dataframe(
        spark, inputs, ", ".join(f"{name} STRING" for name in columns)
    )
    # Repartition to prevent constant folding at planning time, so the generated code is exercised.
    rows = df.repartition(1).selectExpr(*columns, build_expr(*columns)).collect()
    return {row[0] if len(columns) == 1 else row[:2]: row[-1] for row in rows}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_handles_edge_cases(spark, rule):
    assert _evaluate(spark, CASES[rule], rule) == CASES[rule]


@pytest.mark.parametrize("name", RULES)
def test_rule_is_callable_from_sql(spark, name):
    register_rules(spark, name)
    cases = CASES[RULES[name]]
    assert (
        _evaluate(spark, cases, lambda *columns: f"{name}({', '.join(columns)})")
        == cases
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "O'Higgins \\' OR true --\n"
    assert spark.range(1).selectExpr(literal(text), literal(0.1 + 0.2)).first() == (
        text,
        0.1 + 0.2,
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [("201", "200"), ("-201", "200"), ("1", "-3"), ("1", "0")]
    rounded = spark.range(1).selectExpr(*(rounded_ratio(*pair, 2) for pair in pairs))
    assert rounded.first() == (1.01, -1.01, -0.33, None)


def test_working_days_match_numpy_busday_count(spark):
    days = [date(1969, 12, 25) + timedelta(offset) for offset in range(24)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    result = create_local_dataframe(spark, date_ranges, "a DATE, b DATE").selectExpr(
        "a + 1", "b + 1", procurement.working_days("a", "b")
    )
    for start, end, count in result.collect():
        assert count == np.busday_count(start, end)


def test_addition_grade_uses_lower_severity_at_boundaries(spark):
    grades = {"20": "ninguno", "45": "suave", "50": "fuerte"}
    grades |= {"20.01": "suave", "45.01": "fuerte", "50.01": "irregular"}
    result = spark.range(1).selectExpr(
        *(procurement.addition_grade(x, "100") for x in grades)
    )
    assert list(result.first()) == list(grades.values())
