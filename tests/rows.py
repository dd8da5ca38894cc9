"""Builders for small test inputs, and the thresholds used by the golden tests.

The nine-digit tax IDs belong to real organisations, because their check digits are known.
All other test data about them is synthetic.
"""

import csv
import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from veedor.metrics.thresholds import Thresholds
from veedor.sources.datasets import DATASETS, Dataset
from veedor.sources.literals import create_local_dataframe

TENDER = "Licitación pública"
DIRECT = "Contratación directa"
CITIZEN_ID = "Cédula de Ciudadanía"

_row_ids = itertools.count()


def _with_portal_fields(fields: dict) -> dict:
    defaults = {
        "socrata_id": f"row-{next(_row_ids):06d}",
        "socrata_updated_at": "2026-07-01T00:00:00.000Z",
    }
    return defaults | fields


def contract(number: object, **fields: object) -> dict:
    """Build a raw contract row with default values, overridden by `fields`."""
    defaults = {
        "id_contrato": number,
        "nit_entidad": "800197268",
        "orden": "Territorial",
        "tipodocproveedor": "NIT",
        "documento_proveedor": "900373913",
        "modalidad_de_contratacion": TENDER,
        "tipo_de_contrato": "Obra",
        "fecha_de_firma": "2024-05-06T00:00:00.000",
        "valor_del_contrato": 100,
    }
    return _with_portal_fields(defaults | fields)


def make_tender(number: object, bid_count: object = 3, **fields: object) -> dict:
    """Build a raw tender row, competitive and awarded unless overridden by `fields`."""
    defaults = {
        "id_del_proceso": number,
        "nit_entidad": "800197268",
        "ordenentidad": "Territorial",
        "modalidad_de_contratacion": TENDER,
        "fecha_de_publicacion_del": "2024-03-01T00:00:00.000",
        "adjudicado": "Si",
        "proveedores_unicos_con": bid_count,
        "respuestas_al_procedimiento": bid_count,
        "nit_del_proveedor_adjudicado": "900373913",
    }
    return _with_portal_fields(defaults | fields)


def _to_string_values(dataset: Dataset, row: dict) -> list[str | None]:
    assert set(row) <= set(dataset.columns), set(row) - set(dataset.columns)
    return [
        None if value is None else str(value) for value in map(row.get, dataset.columns)
    ]


def raw_table(spark: SparkSession, dataset: Dataset, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the dataset's full all-string schema; missing fields are null."""
    return create_local_dataframe(
        spark, [_to_string_values(dataset, row) for row in rows], dataset.schema
    )


def write_snapshot(
    output_dir: Path, thresholds: Sequence[str] = (), **tables: Iterable[dict]
) -> str:
    """Write the raw tables and threshold versions as plain Parquet; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, dataset in DATASETS.items():
        rows = [
            dict(zip(dataset.columns, _to_string_values(dataset, row)))
            for row in tables.pop(name, ())
        ]
        schema = pa.schema(dict.fromkeys(dataset.columns, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"raw_{name}.parquet"
        )
    assert not tables
    versions = [
        {
            "version_id": number,
            "guardado_en": datetime(2026, 1, number),
            "contenido": text,
        }
        for number, text in enumerate(thresholds or [LOW_THRESHOLDS.text], 1)
    ]
    pq.write_table(pa.Table.from_pylist(versions), output_dir / "umbrales.parquet")
    return str(output_dir)


def write_page(path: Path, columns: Sequence[str], rows: Iterable[dict]) -> None:
    """Write the rows as a CSV page in the portal's export format."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as csv_file:
        writer = csv.DictWriter(
            csv_file,
            columns,
            extrasaction="ignore",
            quoting=csv.QUOTE_ALL,
            lineterminator="\n",
        )
        writer.writeheader()
        writer.writerows(rows)


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect the rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


LOW_THRESHOLDS = Thresholds.parse(
    json.dumps(
        {
            "rf01_min_procesos": 2,
            "rf05_min_contratos_12m": 2,
            "rf05_share_outlier": 0.4,
            "rf06_hhi_alto": 0.25,
            "rf06_min_contratos": 2,
            "rf06_min_contratistas": 2,
            "rf11_min_pct": 0.5,
            "rf19_no_evaluable": 0.2,
            "rf01_share_outlier": {"Territorial": 0.6},
            "rf02_pct_directa_valor_outlier": {"Territorial": 0.7},
            "rf07_ventana": {f"{TENDER}|2024": {"p05": 15, "p95": 200}},
            "rf08_pct_diciembre_p90": {"Territorial": 0.5},
            "rf08_preelectoral_p90": {"Territorial": 3},
            "rf11_pct_prorroga_p90": {"Obra": 0.3},
        }
    )
)
