"""Test the jobs on full tables against reference SQL and ground-truth labels."""

import pytest

from tests.comparison import assert_rows, run_sql
from veedor.llm import queries
from veedor.plain_sql import build_statement

JOBS_WITH_REFERENCE_SQL = {
    "url_rule_matches": queries.url_verdicts,
    "add_one_scores": queries.language_model_scores,
    "license_phrase_places": queries.license_findings,
    "text_measures": queries.quality_verdicts,
}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_exact_columns_match_reference_sql(spark, data_dir, name):
    columns, expected = run_sql(build_statement(name), data_dir)
    result_df = JOBS_WITH_REFERENCE_SQL[name](spark, data_dir)
    assert result_df.columns[: len(columns)] == columns
    assert_rows(result_df.select(*columns), expected)


def test_quality_verdicts_agree_with_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labeled_df = verdicts_df.join(labels_df, "doc_id").selectExpr(
        "quality", "INT(kept) AS kept"
    )
    pass_rates = dict(labeled_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.95
    assert pass_rates[0] < 0.5
