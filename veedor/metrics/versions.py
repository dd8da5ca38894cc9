"""Threshold version history for a store. Versions are immutable and appended atomically."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.metrics.calibration import FLOAT_TOLERANCE
from veedor.metrics.thresholds import (
    THRESHOLDS_FILE,
    Thresholds,
    latest_versions,
    threshold_rows,
)
from veedor.operators.joins import full_outer_join_all
from veedor.sources import files
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store

VERSIONS = "umbrales"

_SCHEMA = "version_id BIGINT, guardado_en TIMESTAMP, contenido STRING"


def load_versions(store: Store) -> DataFrame:
    """Load the versions table, falling back to any thresholds file in the store as version 0."""
    if store.exists(VERSIONS):
        return store.read(VERSIONS)
    paths = files.glob_paths(store.spark, store.path(THRESHOLDS_FILE))
    rows = [(0, None, files.read_text(store.spark, path)) for path in paths]
    return create_local_dataframe(store.spark, rows, _SCHEMA)


def initialize_versions(store: Store, versions: DataFrame) -> None:
    """Create the versions table from ``versions`` if it does not exist."""
    if not store.exists(VERSIONS):
        saved_at = named_columns(guardado_en="timestamp(guardado_en)")
        store.write(VERSIONS, versions.select("version_id", *saved_at, "contenido"))


def save_version(store: Store, thresholds: Thresholds) -> int:
    """Append the thresholds as the next version and return its ID."""
    initialize_versions(store, load_versions(store))
    version_id = (
        store.read(VERSIONS).selectExpr("coalesce(max(version_id), 0) + 1").first()[0]
    )
    row = (version_id, datetime.now(UTC), thresholds.text)
    store.append(
        VERSIONS, create_local_dataframe(store.spark, [row], _SCHEMA), version_id
    )
    return version_id


def get_version(versions: DataFrame, version_id: int | None = None) -> Thresholds:
    """Return the version with the given ID, defaulting to the latest."""
    candidates = (
        versions
        if version_id is None
        else versions.filter(f"version_id = {int(version_id)}")
    )
    matches = latest_versions(candidates, 1)
    if not matches:
        error_detail = (
            "no version" if version_id is None else f"no version {version_id}"
        )
        raise FileNotFoundError(
            f"there is {error_detail} of {THRESHOLDS_FILE}; calibrate or adopt one"
        )
    return matches[0]


def cutoff_changes(versions: DataFrame) -> DataFrame:
    """Compare each threshold with its value in the previous version and classify the change."""
    keys = ["version_id", "umbral", "grupo"]
    version_order = versions.selectExpr(
        "version_id", "lead(version_id) OVER (ORDER BY version_id) AS next"
    )
    values = threshold_rows(versions).drop("vigente")
    previous_values = values.join(version_order.dropna(), "version_id").selectExpr(
        "next AS version_id", "umbral", "grupo", "valor AS valor_anterior"
    )
    change_type = f"""CASE
        WHEN valor_anterior IS NULL THEN 'nuevo'
        WHEN valor IS NULL THEN 'retirado'
        WHEN abs(valor - valor_anterior) <= {literal(FLOAT_TOLERANCE)} THEN 'igual'
        ELSE 'cambiado'
    END"""
    compared = full_outer_join_all([values, previous_values], keys).join(
        version_order, "version_id"
    )
    return compared.select(
        "*", *named_columns(cambio=change_type, vigente="next IS NULL")
    ).drop("next")
