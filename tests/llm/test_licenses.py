"""Tests for license notices and expressions. The notices are test data and grant no license."""

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import documents
from veedor.llm.license_expressions import LicenseTerms, evaluate, parse
from veedor.llm.licenses import TAG, scan_licenses


@pytest.mark.parametrize(
    ("text", "terms", "families"),
    [
        ("mit or gpl-2.0 and sspl-1.0", LicenseTerms.PERMISSIVE, "gpl mit sspl"),
        ("(mit or gpl-2.0) and sspl-1.0", LicenseTerms.RESTRICTED, "gpl mit sspl"),
        (
            "mit and gpl-2.0+ with classpath-exception-2.0",
            LicenseTerms.WEAK_COPYLEFT,
            "gpl mit",
        ),
        ("gpl-3.0-only with odd-exception", LicenseTerms.COPYLEFT, "gpl"),
        ("cc-by-nc-sa-4.0 */ or mit", LicenseTerms.RESTRICTED, "cc-by-nc"),
        ("licenseref-own\nor mit", LicenseTerms.UNKNOWN, "unknown"),
        ("(" * 5000 + "cc0-1.0" + ")" * 5000, LicenseTerms.PUBLIC_DOMAIN, "cc0"),
    ],
    ids=range(7),
)
def test_expression_evaluates_to_terms_and_families(text, terms, families):
    assert evaluate(parse(text).postfix) == (terms, set(families.split()))


@pytest.mark.parametrize(
    "text", ["", "mit or", "(mit", "and mit", "()", "(mit or isc) with x"]
)
def test_rejects_malformed_expression(text):
    with pytest.raises(ValueError):
        evaluate(parse(text).postfix)


def test_base_phrases_match_whole_words_across_separators(spark):
    cases = {
        None: (0, 0, None, None, ""),
        "": (0, 0, None, None, ""),
        "CC-BY": (2, 1, 0, 0, "cc-by"),
        "cc by cc_by, ALL\n\nrights... reserved": (7, 3, 0, 4, "cc-by,reserved"),
        "acc by cc bye écc by cc\xa0by": (7, 0, None, None, ""),
        "é 世 Lesser General Public License": (6, 1, 3, 3, "gpl"),
        "x " * 500_000 + "cc by": (500_002, 1, 500_000, 500_000, "cc-by"),
    }
    rows = [*enumerate(cases), (None, "CC-BY"), (None, "CC-BY")]
    findings_df = scan_licenses(documents(spark, rows))
    assert_rows(
        findings_df.select(*findings_df.columns[:6]),
        [(n, *cases[text]) for n, text in rows],
    )


def test_tags_and_notices_determine_license_terms(spark):
    cases = {
        "plain prose": ("", 0.0, None, None),
        "All rights reserved.": ("reserved", 0.5, "reserved", False),
        "All rights reserved. MIT License.": ("mit,reserved", 0.75, "permissive", True),
        "Under CC BY-NC 4.0": ("cc-by,cc-by-nc", 0.5, "restricted", False),
        "the Lesser General Public License": ("gpl,lgpl", 0.5, "weak_copyleft", False),
        f"é /* {TAG}: CC-BY-NC-4.0 OR MIT */": (
            "cc-by,cc-by-nc,mit",
            1.0,
            "permissive",
            True,
        ),
        f"{TAG}: MIT\n{TAG}: (AGPL-3.0)": ("agpl,mit", 1.0, "copyleft", False),
        f"{TAG}: (MIT OR": ("malformed-tag", 0.5, "unknown", False),
    }
    findings_df = scan_licenses(documents(spark, enumerate(cases)))
    expected = [(doc_id, *finding) for doc_id, finding in enumerate(cases.values())]
    assert_rows(
        findings_df.select("doc_id", "labels", "score", "terms", "allowed"), expected
    )


def test_empty_input_returns_no_findings(spark):
    assert_rows(scan_licenses(documents(spark, [])), [])
