"""Test the fitted weights against a reference solver, and the risk model on held-out years."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from tests.comparison import assert_rows
from tests.rows import LOW_THRESHOLDS, collect_by_key, raw_table, make_tender
from veedor.core.tenders import TENDER_CLEANING
from veedor.learning import queries, single_bid_model, weights
from veedor.sources.datasets import TENDERS


def _make_risk_features(spark, rows):
    tenders_df = TENDER_CLEANING.typed(raw_table(spark, TENDERS, rows), *weights.INPUTS)
    return weights.build_risk_features(tenders_df, LOW_THRESHOLDS)


def test_weights_match_logistic_regression_on_all_rows(spark, data_dir, store):
    fitted_by_variable = collect_by_key(
        queries.flag_weights(spark, data_dir, store.root), "variable"
    )
    risk_index_df = store.read("models/indice_procesos")
    training_df = risk_index_df.selectExpr(
        "*", "double(rf01_single_bid) AS label"
    ).dropna(subset="label")
    assembler = VectorAssembler(
        inputCols=list(weights.RISK_FEATURES), outputCol="features"
    )
    estimator = LogisticRegression(
        regParam=2 * weights.L2_PENALTY, standardization=False, tol=1e-9
    )
    model = estimator.fit(assembler.transform(training_df))

    odds_ratios = [
        fitted_by_variable[name].odds_ratio
        for name in (*weights.RISK_FEATURES, "intercepto")
    ]
    assert odds_ratios == approx(
        np.exp([*model.coefficients, model.intercept]), rel=1e-3
    )
    assert fitted_by_variable["intercepto"].n_activos == training_df.count()
    feature_weights = [
        fitted_by_variable[feature].peso for feature in weights.RISK_FEATURES
    ]
    for *feature_values, risk_index in (
        risk_index_df.select(*weights.RISK_FEATURES, "indice").distinct().collect()
    ):
        assert risk_index == approx(np.average(feature_values, weights=feature_weights))


def test_risk_features_at_boundary_values(spark):
    rows = [
        make_tender(
            "a",
            precio_base=0,
            fecha_de_recepcion_de="2024-3-5",
            fecha_adjudicacion="2024-3-6",
        ),
        make_tender(
            "b",
            precio_base=9,
            fecha_de_recepcion_de="2024-3-6",
            fecha_adjudicacion="2025-1-1",
        ),
        make_tender("c", modalidad_de_contratacion="Mínima cuantía"),
    ]
    assert_rows(
        _make_risk_features(spark, rows).drop("rf01_single_bid"),
        [("a", 1, 0, 1, 0, 1), ("b", 0, 1, 0, 0, 0), ("c", 0, 0, 0, 1, 1)],
    )


def test_constant_or_risk_reducing_features_get_zero_weight(spark):
    rows = [
        make_tender(1, 1, precio_base=5),
        make_tender(2, precio_base=5),
        make_tender(3),
        make_tender(4),
    ]
    for training_rows in rows, []:
        assert set(
            weights.fit_risk_model(
                _make_risk_features(spark, training_rows)
            ).weights.values()
        ) == {0.0}


def test_saved_model_meets_minimum_auc_on_held_out_tenders(spark, data_dir, store):
    predictions = collect_by_key(
        queries.single_bid_risk(spark, data_dir, store.root), "id_del_proceso"
    )
    positive_scores, negative_scores = (
        np.array(
            [
                row.probabilidad
                for row in predictions.values()
                if row.single_bid == label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    report = store.read_report("single_bid_risk")
    assert len(predictions) >= 300 and auc >= 0.65
    assert all(0 <= row.probabilidad <= 1 for row in predictions.values())
    assert report["area_under_roc"] == approx(auc)
    assert PipelineModel.load(report["model"]).stages


def test_features_have_no_target_leakage(spark):
    outcome_fields = {"valor_total_adjudicacion": 5, "fecha_adjudicacion": "2024-04-01"}
    raw_df = raw_table(
        spark, TENDERS, [make_tender(1, 1, **outcome_fields), make_tender(1, 9)]
    )
    examples_df = single_bid_model.build_examples(
        TENDER_CLEANING.typed(raw_df, *single_bid_model.INPUTS)
    )
    first_row, second_row = examples_df.drop("single_bid").collect()
    assert first_row == second_row


@pytest.mark.parametrize(("bids", "chance"), [(1, 1.0), (4, 0.0)])
def test_model_trained_on_single_class_predicts_that_class(spark, bids, chance):
    raw_df = raw_table(
        spark, TENDERS, [make_tender(1, bids), make_tender(2, bids, nit_entidad="7")]
    )
    examples_df = single_bid_model.build_examples(
        TENDER_CLEANING.typed(raw_df, *single_bid_model.INPUTS)
    )
    predictions_df = single_bid_model.score(
        single_bid_model.train(examples_df), examples_df
    )
    assert_rows(predictions_df.select("probabilidad"), [(chance,)] * 2)


def test_probability_defaults_to_half_without_training_data(spark, tiny_data_dir):
    predictions_df = queries.single_bid_risk(spark, tiny_data_dir, scored_from=date.min)
    assert_rows(predictions_df.select("probabilidad").distinct(), [(0.5,)])
