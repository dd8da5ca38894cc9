"""Track the inputs each store layer was built from, so that jobs can detect stale layers."""

import json
from collections.abc import Iterable, Mapping

from veedor.sources import files
from veedor.sources.store import Store


def _path(store: Store, layer: str) -> str:
    return store.path(f"{layer}/lineage.json")


def record_build_lineage(
    store: Store, layer: str, inputs: Mapping[str, str], tables: Iterable[str]
) -> None:
    """Record a layer's input and output fingerprints. Call after all its tables are written."""
    lineage = {
        "inputs": dict(inputs),
        "tables": {table: store.state(table) for table in tables},
    }
    files.write_text(store.spark, _path(store, layer), json.dumps(lineage, indent=2))


def is_current(store: Store, layer: str, inputs: Mapping[str, str]) -> bool:
    """Return whether the layer was fully built from these inputs and has not changed since."""
    try:
        lineage = json.loads(files.read_text(store.spark, _path(store, layer)))
    except (FileNotFoundError, json.JSONDecodeError):
        return False
    tables_unchanged = (
        store.state(table) == fingerprint
        for table, fingerprint in lineage["tables"].items()
    )
    return lineage["inputs"] == dict(inputs) and all(tables_unchanged)
