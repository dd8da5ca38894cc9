"""Run all four pipeline stages in sequence."""

from pyspark.sql import DataFrame

from veedor.metrics.thresholds import Thresholds
from veedor.plans import metrics
from veedor.plans.ingest import MAIN_DATASETS, load_datasets
from veedor.plans.transform import transform
from veedor.plans.verify import SourceReader, verify
from veedor.sources.csv import read_pages
from veedor.sources.datasets import DATASETS
from veedor.sources.store import Store
from veedor.streaming.load import PAGE_SIZE


def landing_source(store: Store, landing_dir: str) -> SourceReader:
    """Return a reader for the CSV pages under ``landing_dir``, used to reconcile row counts."""
    return lambda name: read_pages(store.spark, DATASETS[name], f"{landing_dir}/{name}")


def build_all(
    store: Store, landing_dir: str, thresholds: Thresholds, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Load, transform, build the metrics and verify; return the stored buyer-year table."""
    load_datasets(store, landing_dir, page_size=page_size)
    transform(store)
    metrics.build_metrics(store, thresholds)
    verify(store, landing_source(store, landing_dir), MAIN_DATASETS)
    return store.read(metrics.BUYER_YEARS)
