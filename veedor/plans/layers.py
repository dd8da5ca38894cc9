"""Materialized layers for jobs to read, each built only if it is missing or stale."""

from veedor.plans import metrics, transform
from veedor.snapshot import Snapshot
from veedor.sources import lineage
from veedor.sources.datasets import CONTRACTS, TENDERS
from veedor.sources.store import Store
from veedor.streaming.load_log import require_complete_loads


def target_store(snapshot: Snapshot, root: str | None = None) -> Store:
    """Return a job's output store: at ``root`` if given, else its input store, else a new one."""
    return (
        snapshot.store
        if snapshot.is_store and not root
        else Store(snapshot.spark, root)
    )


def ensure_clean_layer(snapshot: Snapshot, target: Store) -> Store:
    """Return the snapshot's store if its clean layer is current, else ``target``, built if needed."""
    input_states = snapshot.raw_states(CONTRACTS.name, TENDERS.name)
    for store in (snapshot.store, target):
        if lineage.is_current(store, transform.LAYER, input_states):
            return store
    if snapshot.is_store:
        require_complete_loads(snapshot.store, CONTRACTS, TENDERS)
    transform.build_core(
        target, snapshot.raw(CONTRACTS.name), snapshot.raw(TENDERS.name), input_states
    )
    return target


def ensure_metrics_layer(
    snapshot: Snapshot, clean_store: Store, target: Store
) -> Store:
    """Return a store with metrics current for ``clean_store`` and the thresholds, built if needed."""
    thresholds = snapshot.thresholds()
    for store in (snapshot.store, target):
        if lineage.is_current(
            store, metrics.LAYER, metrics.input_states(clean_store, thresholds)
        ):
            return store
    metrics.build_metrics(target, thresholds, core=clean_store)
    return target
