"""Predict the probability that a tender receives a single bid, using features known at publication."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio
from veedor.metrics.tender_flags import IS_CONTESTED, SINGLE_BID, SINGLE_BID_INPUTS
from veedor.operators.ordering import cumulative_counts

_CATEGORICAL_COLUMNS = (
    "nit_entidad",
    "departamento_entidad",
    "ordenentidad",
    "modalidad_de_contratacion",
    "tipo_de_contrato",
    "codigo_principal_de_categoria",
)

# Cleaned tender columns required for the features and the label.
INPUTS = (
    "id_del_proceso",
    "fecha_de_publicacion",
    "fecha_de_recepcion_de_respuestas",
    "precio_base",
    *_CATEGORICAL_COLUMNS,
    *SINGLE_BID_INPUTS,
)

# Bucket numeric features on a log scale to limit the effect of mistyped amounts and outlier dates.
_BIDDING_DAYS = "datediff(fecha_de_recepcion_de_respuestas, fecha_de_publicacion)"
_FEATURES = {
    **{name: name for name in _CATEGORICAL_COLUMNS},
    "budget_class": "floor(2 * log10(precio_base))",
    "bidding_time_class": f"floor(2 * log2({_BIDDING_DAYS} + 1))",
}

# Feature hashing keeps the model size fixed regardless of the number of buyers.
NUM_HASH_FEATURES = 2**16

# Precision of the prior on each coefficient; shrinks buyers with few tenders toward their peers.
PRIOR_PRECISION = 5.0
MAX_ITERATIONS = 20


def build_examples(tenders: DataFrame) -> DataFrame:
    """Build the label and features for competitive, awarded tenders with a publication date."""
    features = {
        name: f"coalesce(string({expr}), '')" for name, expr in _FEATURES.items()
    }
    return tenders.filter(
        f"{IS_CONTESTED} AND fecha_de_publicacion IS NOT NULL"
    ).select(
        "id_del_proceso",
        "fecha_de_publicacion",
        *named_columns(single_bid=SINGLE_BID, **features),
    )


def train(
    examples: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> PipelineModel | None:
    """Fit a logistic regression to the examples, or return None if there are none."""
    n_examples = examples.count()
    if not n_examples:
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=num_features
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / n_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    labelled = examples.selectExpr("*", "double(single_bid) AS label")
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each example's label and predicted probability, defaulting to 0.5 without a model."""
    if model is None:
        return examples.selectExpr(
            "id_del_proceso", "single_bid", "0.5D AS probabilidad"
        )
    predictions = model.transform(examples).withColumn(
        "chances", vector_to_array("probability")
    )
    return predictions.selectExpr(
        "id_del_proceso", "single_bid", "chances[1] AS probabilidad"
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the exact area under the ROC curve, or return None if either class is missing."""
    ranked = cumulative_counts(
        predictions,
        [],
        "probabilidad",
        single="count_if(single_bid)",
        other="count_if(NOT single_bid)",
    )
    u_statistic = "sum(single * (other_through - other / 2))"
    return ranked.selectExpr(
        ratio(u_statistic, "double(sum(single)) * sum(other)")
    ).first()[0]
