"""Read and apply the thresholds file, a versioned input that the metrics build never recomputes."""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from veedor.functions.expressions import literal, named_columns
from veedor.sources import files
from veedor.sources.literals import create_local_dataframe

# Top-level numeric fields required in every thresholds file.
REQUIRED_THRESHOLDS = (
    "rf01_min_procesos",
    "rf05_min_contratos_12m",
    "rf05_share_outlier",
    "rf06_hhi_alto",
    "rf06_min_contratos",
    "rf06_min_contratistas",
    "rf11_min_pct",
    "rf19_no_evaluable",
)
THRESHOLDS_FILE = "umbrales.json"
ROW_SCHEMA = "umbral STRING, grupo STRING, valor DOUBLE"


def _is_number(value: object) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


@dataclass(frozen=True)
class Thresholds:
    """A parsed thresholds file.

    ``numbers`` holds the top-level thresholds and ``cutoffs`` the maps from peer group to cutoff.
    Nested objects are flattened into one map per field, such as ``rf07_ventana.p05``. A value
    within ``tolerance`` of a cutoff is treated as equal to it and does not raise the flag.
    """

    text: str
    numbers: Mapping[str, float]
    cutoffs: Mapping[str, Mapping[str, float]]
    tolerance: float = 0.0

    @classmethod
    def parse(cls, text: str, tolerance: float = 0.0) -> "Thresholds":
        """Parse JSON text; raise ``ValueError`` if it is invalid or lacks a required threshold."""
        document = json.loads(text)
        if not isinstance(document, dict):
            raise ValueError("thresholds must be a JSON object")
        numbers = {
            name: float(value) for name, value in document.items() if _is_number(value)
        }
        missing = [name for name in REQUIRED_THRESHOLDS if name not in numbers]
        if missing:
            raise ValueError(f"thresholds lack the numbers {', '.join(missing)}")
        cutoffs: dict[str, dict[str, float]] = {}
        cutoff_maps = {
            name: groups
            for name, groups in document.items()
            if isinstance(groups, dict)
        }
        for name, groups in cutoff_maps.items():
            for group, entry in groups.items():
                fields = entry if isinstance(entry, dict) else {"": entry}
                for field, value in fields.items():
                    if _is_number(value):
                        full_name = f"{name}.{field}" if field else name
                        cutoffs.setdefault(full_name, {})[group] = float(value)
        return cls(text, numbers, cutoffs, tolerance)

    @classmethod
    def from_rows(cls, rows: Iterable[tuple[str, str, float]]) -> "Thresholds":
        """Build thresholds from (name, group, value) tuples; the inverse of ``rows``."""
        document: dict = {}
        for full_name, group, value in sorted(map(tuple, rows)):
            name, _, field = full_name.partition(".")
            if name in REQUIRED_THRESHOLDS:
                document[name] = value
            elif field:
                document.setdefault(name, {}).setdefault(group, {})[field] = value
            else:
                document.setdefault(name, {})[group] = value
        return cls.parse(json.dumps(document, ensure_ascii=False, indent=2))

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, tolerance: float = 0.0
    ) -> "Thresholds":
        return cls.parse(files.read_text(spark, path), tolerance)

    def write(self, spark: SparkSession, path: str) -> str:
        files.write_text(spark, path, self.text)
        return path

    def rows(self) -> list[tuple[str, str, float]]:
        """Return all thresholds as (name, group, value) tuples; top-level ones have group ''."""
        return [(name, "", value) for name, value in self.numbers.items()] + [
            (name, group, value)
            for name, groups in self.cutoffs.items()
            for group, value in groups.items()
        ]

    def number(self, name: str) -> str:
        """Return a top-level threshold as a SQL literal."""
        return literal(self.numbers[name])

    def exceeds(self, value: str, cutoff: str) -> str:
        """Build a SQL predicate for ``value > cutoff + tolerance``; null if either is null."""
        return f"({value} > {cutoff} + {literal(float(self.tolerance))})"

    def attach(self, rows: DataFrame, group: str, **cutoff_names: str) -> DataFrame:
        """Add one column per keyword with the named cutoff for the row's peer group, or null."""
        cutoff_maps = [self.cutoffs.get(name, {}) for name in cutoff_names.values()]
        peer_groups = sorted(set().union(*cutoff_maps))
        lookup = create_local_dataframe(
            rows.sparkSession,
            [
                (key, *(cutoff_map.get(key) for cutoff_map in cutoff_maps))
                for key in peer_groups
            ],
            ", ".join(
                ["peer_group STRING", *(f"{column} DOUBLE" for column in cutoff_names)]
            ),
        )
        return rows.join(lookup, expr(f"{group} = peer_group"), "left").drop(
            "peer_group"
        )


def latest_versions(versions: DataFrame, count: int) -> list[Thresholds]:
    """Return up to ``count`` of the latest threshold versions, newest first."""
    latest_rows = versions.orderBy(desc("version_id")).select("contenido").take(count)
    return [Thresholds.parse(row.contenido) for row in latest_rows]


def _variant_to_double(variant: str) -> str:
    return f"try_cast(to_json({variant}) AS DOUBLE)"


def _explode_variant(variant: str) -> str:
    return f"explode_outer(try_cast({variant} AS MAP<STRING, VARIANT>))"


def threshold_rows(versions: DataFrame) -> DataFrame:
    """Flatten each version into one lookup row per threshold value; fail on an invalid version."""
    current = versions.agg(
        *named_columns(version_id="max(version_id)", is_current="true")
    )
    has_required_thresholds = " AND ".join(
        _variant_to_double(f"try_variant_get(document, '$.{name}')") + " IS NOT NULL"
        for name in REQUIRED_THRESHOLDS
    )
    error_message = "concat('thresholds version ', version_id, ' is not JSON or lacks a required number')"
    version_columns = ("version_id", "is_current")
    validated_document = (
        f"IF({has_required_thresholds}, document, raise_error({error_message}))"
    )
    return (
        versions.join(current, "version_id", "left")
        .selectExpr(*version_columns, "try_parse_json(contenido) AS document")
        .selectExpr(
            *version_columns, f"{_explode_variant(validated_document)} AS (name, top)"
        )
        .selectExpr("*", f"{_explode_variant('top')} AS (peer_group, entry)")
        .selectExpr("*", f"{_explode_variant('entry')} AS (field, leaf)")
        .select(
            "version_id",
            *named_columns(
                umbral="concat_ws('.', name, field)",
                grupo="coalesce(peer_group, '')",
                valor=_variant_to_double("coalesce(leaf, entry, top)"),
                vigente="is_current IS NOT NULL",
            ),
        )
        .filter("valor IS NOT NULL")
    )
