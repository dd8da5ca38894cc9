"""Test paginated loads: completion, resumption, full refresh and filter conflict detection."""

import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.comparison import assert_rows
from tests.rows import contract, write_page
from veedor.plans.ingest import load_datasets, load_exports
from veedor.plans.transform import transform
from veedor.plans.verify import reconcile_row_counts
from veedor.sources.csv import read_pages
from veedor.sources.datasets import CONTRACTS
from veedor.streaming.load import FilterConflict, load_dataset
from veedor.streaming.load_log import LOAD_LOG_TABLE, UnfinishedLoad, load_state

# Row IDs in the portal's order, which is not lexicographic.
PAGES = ["zb", "ya", "c"]
ALL_IDS = "".join(PAGES)
SINGLE_PAGE_COMMIT_OPTIONS = {"page_size": 2, "pages_per_commit": 1}


@pytest.fixture
def pages(tmp_path):
    for page_number, ids in enumerate(PAGES):
        path = tmp_path / "pages" / f"{page_number}.csv"
        write_page(
            path, CONTRACTS.columns[::-1], [contract(1, socrata_id=id_) for id_ in ids]
        )
        os.utime(path, (0, 10**6 * (page_number + 1)))
    return str(tmp_path / "pages")


def _assert_loaded(store, expected_ids, **expected_state):
    loaded_df = store.read(CONTRACTS.table)
    assert tuple(loaded_df.columns) == CONTRACTS.columns
    assert_rows(loaded_df.select("socrata_id"), zip(expected_ids))
    assert_rows(
        load_state(store).select("rows_loaded", *expected_state),
        [(len(expected_ids), *expected_state.values())],
    )


def _stop_after_one_page(store, pages_dir):
    def raise_connection_error(progress):
        raise ConnectionError

    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        load_dataset(
            store,
            CONTRACTS,
            pages_dir,
            on_progress=raise_connection_error,
            **SINGLE_PAGE_COMMIT_OPTIONS,
        )


def _run_reconciliation(store, pages_dir):
    sources = {"contratos": read_pages(store.spark, CONTRACTS, pages_dir)}
    return reconcile_row_counts(store, sources.get, ["contratos"])


def test_interrupted_load_resumes_from_last_commit(store, pages):
    _stop_after_one_page(store, pages)
    _assert_loaded(store, PAGES[0], last_id="b", complete=False)
    assert_rows(
        _run_reconciliation(store, pages),
        [("contratos", "not loaded", None, None, None)],
    )
    with pytest.raises(UnfinishedLoad, match="contratos"):
        transform(store)

    progress_reports = []
    load_dataset(
        store,
        CONTRACTS,
        pages,
        on_progress=progress_reports.append,
        **SINGLE_PAGE_COMMIT_OPTIONS,
    )
    _assert_loaded(store, ALL_IDS, last_id="c", complete=True)
    assert progress_reports[-1].rows_loaded == len(ALL_IDS)
    assert progress_reports[-1].rows_per_second > 0


def test_failure_between_data_and_log_writes_does_not_lose_or_duplicate_rows(
    store, pages, monkeypatch
):
    original_append = store.append

    def fail_to_log_first_batch(table, df, batch):
        if table == LOAD_LOG_TABLE and batch.endswith("-0"):
            raise ConnectionError
        return original_append(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "append", fail_to_log_first_batch)
        load_dataset(store, CONTRACTS, pages)
    load_dataset(store, CONTRACTS, pages)
    _assert_loaded(store, ALL_IDS, last_id="c", complete=True)


def test_changing_filter_requires_restart(store, pages):
    predicate = "socrata_id > 'c'"
    _stop_after_one_page(store, pages)
    with pytest.raises(FilterConflict, match="restart"):
        load_dataset(store, CONTRACTS, pages, predicate)
    _assert_loaded(store, PAGES[0], where_sql="", complete=False)

    load_dataset(store, CONTRACTS, pages, predicate, restart=True)
    _assert_loaded(store, "zy", where_sql=predicate, last_id="y", complete=True)
    assert_rows(_run_reconciliation(store, pages), [("contratos", "loaded", 2, 2, 0)])


def test_reload_overwrites_completed_load_unless_filter_is_invalid(store, pages):
    load_dataset(store, CONTRACTS, pages)
    with pytest.raises(AnalysisException):
        load_dataset(store, CONTRACTS, pages, "no_such_column = 1")
    _assert_loaded(store, ALL_IDS, complete=True)

    load_dataset(store, CONTRACTS, pages, "socrata_id = 'absent'")
    _assert_loaded(store, "", last_id=None, complete=True)


def test_truncated_page_fails_load(store, pages):
    last_page = os.path.join(pages, "2.csv")
    os.truncate(last_page, os.path.getsize(last_page) - 40)
    with pytest.raises(StreamingQueryException):
        load_dataset(store, CONTRACTS, pages, pages_per_commit=len(PAGES))
    _assert_loaded(store, "", complete=False)


def test_mismatched_header_fails_page_load_but_loads_as_export(store, pages):
    write_page(Path(pages, "3.csv"), CONTRACTS.columns, [contract(1, socrata_id="d")])
    with pytest.raises(StreamingQueryException):
        load_dataset(store, CONTRACTS, pages)
    load_exports(store, "contratos", pages)
    _assert_loaded(store, ALL_IDS + "d", complete=True)


def test_default_load_reports_progress_and_skips_committed_pages_on_resume(
    spark, store, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    paths = [
        tmp_path / "landing" / "contratos" / f"{n}.csv" for n in range(2 * cores + 1)
    ]
    for page_number, path in enumerate(paths):
        write_page(path, CONTRACTS.columns, [contract(1, socrata_id=page_number)])
        os.utime(path, (0, 10**6 + page_number))
    reported_counts = []

    def fail_on_second_report(progress):
        reported_counts.append(progress.rows_loaded)
        if len(reported_counts) == 2:
            raise ConnectionError

    load_args = (store, str(tmp_path / "landing"), ["contratos"])
    with pytest.raises(StreamingQueryException):
        load_datasets(*load_args, on_progress=fail_on_second_report)
    for path in paths[:cores]:
        path.write_text("spoilt on purpose: reading this page again would fail")
    load_datasets(*load_args, on_progress=fail_on_second_report)
    assert reported_counts == [cores, 2 * cores, 2 * cores, len(paths)]
    _assert_loaded(store, [path.stem for path in paths], complete=True)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('id_contrato,valor_del_contrato,rama\n"a","123', "MALFORMED"),
        ("x,y\n1,2\n", "none of"),
    ],
    ids=["cut off", "foreign header"],
)
def test_malformed_export_fails_and_preserves_existing_table(
    store, pages, content, complaint
):
    load_exports(store, "contratos", pages)
    Path(pages, "damaged.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        load_exports(store, "contratos", pages)
    _assert_loaded(store, ALL_IDS, complete=True)
