"""Fit models on a snapshot directory and save them under ``root``, or to a new store if omitted."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from veedor.functions.expressions import literal
from veedor.learning import single_bid_model, weights
from veedor.operators.staging import staging
from veedor.snapshot import Snapshot
from veedor.sources.store import Store

SCORING_START_DATE = date(2025, 1, 1)


def flag_weights(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit the risk model, then write the feature weights and each tender's risk index."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, root)
    with staging() as stage:
        features = stage(
            weights.build_risk_features(
                snapshot.tenders(*weights.INPUTS), snapshot.thresholds()
            )
        )
        model = weights.fit_risk_model(features)
        store.write("models/indice_procesos", weights.with_risk_index(features, model))
    return store.write("models/pesos", model.table(spark))


def single_bid_risk(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    scored_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Train on tenders before ``scored_from``, score the rest with the saved model and report AUC."""
    tenders = Snapshot(spark, data_dir).latest_tenders(*single_bid_model.INPUTS)
    tenders = tenders.dropna(subset="id_del_proceso")
    store = Store(spark, root)
    is_holdout = f"fecha_de_publicacion >= {literal(scored_from)}"
    with staging() as stage:
        examples = stage(single_bid_model.build_examples(tenders))
        model, model_path = (
            single_bid_model.train(examples.filter(f"NOT {is_holdout}")),
            None,
        )
        if model is not None:
            model_path = store.next_folder("models/oferta_unica")
            model.save(model_path)
            model = PipelineModel.load(model_path)
        predictions = store.write(
            "models/riesgo_oferta_unica",
            single_bid_model.score(model, examples.filter(is_holdout)),
        )
    auc = single_bid_model.area_under_roc(predictions)
    store.write_report(
        "single_bid_risk",
        {"model": model_path, "scored_from": scored_from, "area_under_roc": auc},
    )
    return predictions
