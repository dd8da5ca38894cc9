"""Learn risk index weights from how strongly each risk feature predicts a single bid.

Five binary features give at most 32 combinations. Spark counts tenders and single bids for each in
one pass; these counts are sufficient statistics for the logistic regression at any input size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from veedor.functions.expressions import literal, named_columns, ratio
from veedor.functions.procurement import SMALL_PURCHASE
from veedor.metrics import tender_flags
from veedor.metrics.thresholds import Thresholds
from veedor.sources.literals import create_local_dataframe

# Cleaned tender columns required by the risk features.
INPUTS = (*tender_flags.INPUTS, "fecha_de_recepcion_de_respuestas", "precio_base")

RISK_FEATURES = {
    "decision_corta": "rf07_ventana = 'corta'",
    "decision_larga": "rf07_ventana = 'larga'",
    "plazo_corto": "datediff(fecha_de_recepcion_de_respuestas, fecha_de_publicacion) < 5",
    "minima_cuantia": f"modalidad_de_contratacion = {literal(SMALL_PURCHASE)}",
    "sin_precio_base": "coalesce(precio_base, 0) = 0",
}

# L2 regularization strength relative to the mean log loss; the intercept is not penalized.
L2_PENALTY = 0.0005
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression, with total and per-feature training row counts."""

    intercept: float
    coefficients: dict[str, float]
    n_rows: int
    n_active: dict[str, int]

    @property
    def weights(self) -> dict[str, float]:
        """Each feature's coefficient divided by the largest; 0 for non-positive coefficients."""
        max_coefficient = max(self.coefficients.values())
        return {
            feature: coefficient / max_coefficient if coefficient > 0 else 0.0
            for feature, coefficient in self.coefficients.items()
        }

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                feature,
                self.n_active[feature],
                np.exp(coefficient),
                self.weights[feature],
            )
            for feature, coefficient in self.coefficients.items()
        ]
        rows.append(("intercepto", self.n_rows, np.exp(self.intercept), None))
        schema = "variable STRING, n_activos BIGINT, odds_ratio DOUBLE, peso DOUBLE"
        return create_local_dataframe(spark, rows, schema)


def build_risk_features(tenders: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build the label and binary (0/1) risk features for each tender row."""
    feature_exprs = {
        feature: f"IF({condition}, 1, 0)"
        for feature, condition in RISK_FEATURES.items()
    }
    flagged = tender_flags.with_tender_flags(tenders, thresholds)
    return flagged.select(
        "id_del_proceso", "rf01_single_bid", *named_columns(**feature_exprs)
    )


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit grouped outcomes with Newton's method; the first column of ``design`` is the intercept."""
    ridge = 2 * L2_PENALTY * trials.sum() * np.diag(np.arange(design.shape[1]) > 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (trials * probability - successes) + ridge @ coefficients
        hessian = design.T * (trials * probability * (1 - probability)) @ design + ridge
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients.round(12)


def fit_risk_model(features: DataFrame) -> RiskModel:
    """Regress the single-bid label on the risk features, skipping rows with a null label."""
    grouped_counts = (
        features.filter("rf01_single_bid IS NOT NULL")
        .groupBy(*RISK_FEATURES)
        .agg(*named_columns(trials="count(*)", hits="count_if(rf01_single_bid)"))
        .take(2 ** len(RISK_FEATURES))
    )
    counts = np.array(grouped_counts, dtype=float).reshape(-1, len(RISK_FEATURES) + 2)
    feature_matrix = counts[:, :-2]
    trials = counts[:, -2]
    successes = counts[:, -1]
    design = np.insert(feature_matrix, 0, 1, axis=1)
    intercept, *coefficients = _fit_ridge_logistic(design, trials, successes).tolist()
    return RiskModel(
        intercept,
        dict(zip(RISK_FEATURES, coefficients, strict=True)),
        int(trials.sum()),
        dict(zip(RISK_FEATURES, map(int, trials @ feature_matrix), strict=True)),
    )


def with_risk_index(features: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``indice``: the weighted sum of a tender's features divided by the total weight."""
    weighted_sum = " + ".join(
        f"{literal(weight)} * {feature}" for feature, weight in model.weights.items()
    )
    return features.select(
        "*",
        *named_columns(
            indice=ratio(weighted_sum, literal(sum(model.weights.values())))
        ),
    )
