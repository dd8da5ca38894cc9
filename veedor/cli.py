"""Command-line interface for running each pipeline stage against a store."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import Any

from veedor.functions.catalog import register_rules
from veedor.metrics.calibration import Floors
from veedor.metrics.thresholds import Thresholds
from veedor.metrics.versions import get_version, save_version, load_versions
from veedor.plans import build, ingest, metrics, sync, transform, verify
from veedor.session import build_session
from veedor.sources.datasets import DATASETS
from veedor.sources.reports import collect_records
from veedor.sources.store import Store
from veedor.streaming.load import PAGE_SIZE, FilterConflict
from veedor.streaming.load_log import UnfinishedLoad

JOB_PACKAGES = "core flags learning metrics network plans quality review streaming territory".split()


def _discover_jobs() -> dict[str, Callable]:
    """Return the public functions of every ``queries`` module, keyed by ``package.function``."""
    jobs = {}
    for package in JOB_PACKAGES:
        module = import_module(f"veedor.{package}.queries")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not name.startswith("_"):
                jobs[f"{package}.{name}"] = job
    return jobs


def _load_thresholds(store: Store, options: argparse.Namespace) -> Thresholds:
    if options.thresholds:
        return Thresholds.read(store.spark, options.thresholds)
    return get_version(load_versions(store), options.version)


def _load(store: Store, options: argparse.Namespace) -> Any:
    """Load CSV pages into the raw tables, resuming any incomplete load."""
    register_rules(store.spark)
    dataset_names = options.dataset or ingest.MAIN_DATASETS
    settings = (
        options.where,
        options.page_size,
        options.restart,
        options.pages_per_commit,
    )
    load_state = ingest.load_datasets(store, options.landing, dataset_names, *settings)
    return collect_records(load_state)


def _transform(store: Store, options: argparse.Namespace) -> Any:
    """Rebuild the clean layer from the raw tables."""
    return collect_records(transform.transform(store))


def _metrics(store: Store, options: argparse.Namespace) -> Any:
    """Rebuild the red-flag tables from the clean layer."""
    if options.calibrate:
        return collect_records(metrics.recalibrate(store, Floors(*options.floors)))
    return collect_records(
        metrics.build_metrics(store, _load_thresholds(store, options))
    )


def _adopt(store: Store, options: argparse.Namespace) -> Any:
    """Save a thresholds file as a new version, which becomes the default for later builds."""
    return {
        "version_id": save_version(store, Thresholds.read(store.spark, options.file))
    }


def _sync(store: Store, options: argparse.Namespace) -> Any:
    """Merge daily extracts, update the clean and metrics layers and count new and cleared flags."""
    register_rules(store.spark)
    flag_changes = sync.sync(
        store, sync.read_landed_extracts(store, options.landing), options.name
    )
    agg_exprs = (
        f"sum(size(banderas_{kind})) AS banderas_{kind}"
        for kind in ("nuevas", "retiradas")
    )
    return collect_records(flag_changes.selectExpr(*agg_exprs))[0]


def _verify(store: Store, options: argparse.Namespace) -> Any:
    """Reconcile row counts with the source CSV pages and recompute the benchmark figures."""
    register_rules(store.spark)
    return verify.verify(
        store, build.landing_source(store, options.landing), list(DATASETS)
    )


def _build(store: Store, options: argparse.Namespace) -> Any:
    """Run load, transform, metrics and verify in sequence."""
    build.build_all(
        store, options.landing, _load_thresholds(store, options), options.page_size
    )
    return store.read_report(verify.REPORT_NAME)


def _run(store: Store, options: argparse.Namespace) -> Any:
    """Run one job on the raw tables and store its result along with any side outputs."""
    job = _discover_jobs()[options.job]
    job_store = Store(store.spark, store.path(f"jobs/{options.job}"))
    job_kwargs = (
        {"root": job_store.root} if "root" in inspect.signature(job).parameters else {}
    )
    result = job_store.write(
        "result", job(store.spark, options.data or store.root, **job_kwargs)
    )
    return {"rows": result.count(), "folders": job_store.current_folders("result")}


_OPTIONS = {
    "job": {
        "choices": list(_discover_jobs()),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "help": "folder of raw Parquet tables to read instead of the store's own"
    },
    "--landing": {
        "required": True,
        "help": "folder with one subfolder of CSV pages per dataset",
    },
    "--dataset": {
        "action": "append",
        "choices": list(DATASETS),
        "help": "may be repeated; by default contracts and tenders",
    },
    "--where": {
        "default": "",
        "help": "SQL condition on the raw columns, such as as_date(...)",
    },
    "--page-size": {"type": int, "default": PAGE_SIZE, "help": "rows in one page"},
    "--pages-per-commit": {
        "type": int,
        "help": "what a stop can lose; by default one per core",
    },
    "--name": {
        "required": True,
        "help": "the run's name, such as its day; reuse it after a stop",
    },
    "--restart": {"action": "store_true", "help": "abandon an unfinished load"},
    "file": {"help": "JSON file of thresholds"},
    "--thresholds": {"help": "JSON file to use instead of a saved version"},
    "--version": {
        "type": int,
        "help": "saved version of the thresholds; by default the newest",
    },
    "--calibrate": {
        "action": "store_true",
        "help": "first derive and save the next version",
    },
    "--floors": {
        "type": int,
        "nargs": 3,
        "default": (),
        "metavar": ("GROUP", "TENDERS", "CONTRACTS"),
        "help": "least evidence for a calibrated cutoff",
    },
}
_PAGINATION_OPTIONS = ("--page-size", "--pages-per-commit")
_COMMANDS = {
    "load": (
        _load,
        "--landing",
        "--dataset",
        "--where",
        "--restart",
        *_PAGINATION_OPTIONS,
    ),
    "transform": (_transform,),
    "adopt": (_adopt, "file"),
    "metrics": (_metrics, "--thresholds", "--version", "--calibrate", "--floors"),
    "verify": (_verify, "--landing"),
    "build": (_build, "--landing", "--thresholds", "--version", "--page-size"),
    "sync": (_sync, "--landing", "--name"),
    "run": (_run, "job", "--data"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="veedor", description=__doc__)
    parser.add_argument(
        "--store", required=True, help="root folder of the tables and reports"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, *option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option_name in option_names:
            subparser.add_argument(option_name, **_OPTIONS[option_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result as JSON. Progress is logged to stderr."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("veedor").setLevel(logging.INFO)
    try:
        result = options.run(Store(build_session(), options.store), options)
    except (FilterConflict, UnfinishedLoad, FileNotFoundError) as error:
        parser.exit(1, f"veedor: {error}\n")
    print(json.dumps(result, ensure_ascii=False, indent=2, default=str))
