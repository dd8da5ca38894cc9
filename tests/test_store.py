"""Tests for table storage, schema enforcement and CSV I/O."""

from pathlib import Path

import pytest

from tests.comparison import assert_rows
from tests.rows import contract, raw_table, write_page
from veedor.sources import files
from veedor.sources.csv import read_exports, read_pages, write_csv
from veedor.sources.datasets import COLUMN_ALIASES, CONTRACTS
from veedor.sources.reports import publish_table

# Synthetic strings that break naive CSV handling.
EDGE_CASE_STRINGS = [
    'a "quoted", b',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines\r\nthree\rfour\n",
    "  padded\t",
    "#hash",
    "null",
    "ñandú 🙂",
    "x" * 30_000,
]


def test_write_can_overwrite_its_source_table(spark, store):
    store.write("t", spark.range(3))
    store.append("t", spark.range(3, 4), batch=0)
    store.write("t", store.read("t").filter("id > 1"))
    assert_rows(store.read("t"), [(2,), (3,)])
    assert len(store.superseded("t")) == 2


def test_failed_write_preserves_previous_version(spark, store):
    store.write("t", spark.range(1))
    with pytest.raises(Exception, match="broken"):
        store.write(
            "t",
            spark.range(9).selectExpr("IF(id = 8, raise_error('broken'), id) AS id"),
        )
    assert_rows(store.read("t"), [(0,)])
    assert_rows(store.write("t", spark.range(1, 2)), [(1,)])


def test_append_matches_columns_by_name_and_overwrites_replayed_batch(spark, store):
    store.write("t", spark.sql("SELECT 'a' AS x, 'b' AS y"))
    store.append("t", spark.sql("SELECT 'lost' AS y, 'lost' AS x"), batch=1)
    store.append("t", spark.sql("SELECT 'd' AS y, 'c' AS x"), batch=1)
    store.append("t", spark.sql("SELECT 'e' AS x, 'f' AS y"), batch=10)
    assert_rows(store.read("t"), [("a", "b"), ("c", "d"), ("e", "f")])


def test_missing_table_error_includes_table_name(store):
    assert not store.exists("core/contratos")
    with pytest.raises(FileNotFoundError, match="core/contratos"):
        store.read("core/contratos")


@pytest.mark.parametrize("n_rows", [1, 10_005])
def test_table_report_layout_is_independent_of_row_count(spark, store, n_rows):
    assert publish_table(store, "large", spark.range(n_rows), cap=7).count() == n_rows
    report = store.read_report("large")
    assert (report["cap"], spark.read.json(report["rows_folder"]).count()) == (
        7,
        n_rows,
    )


def test_written_file_is_readable_after_external_edit(spark, tmp_path):
    path = str(tmp_path / "new" / "file.json")
    files.write_text(spark, path, "Boyacá")
    Path(path).write_text("Nariño", encoding="utf-8")
    assert files.read_text(spark, path) == "Nariño"


def test_pinned_schema_accepts_aliases_and_rejects_missing_columns(spark):
    raw = raw_table(spark, CONTRACTS, [contract(1)])
    aliased = raw.withColumnsRenamed(
        {name: alias for alias, name in COLUMN_ALIASES.items()}
    )
    assert (
        CONTRACTS.pinned(aliased.selectExpr("1 AS extra", "*")).columns == raw.columns
    )
    with pytest.raises(ValueError, match="saldo_cdp"):
        CONTRACTS.pinned(raw.drop("saldo_cdp"))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rows = [
        contract(n, objeto_del_contrato=text)
        for n, text in enumerate([*EDGE_CASE_STRINGS, ""])
    ]
    pages_dir = str(tmp_path / "pages")
    write_csv(raw_table(spark, CONTRACTS, rows).coalesce(1), pages_dir, page_size=4)
    assert len(files.glob_paths(spark, f"{pages_dir}/*.csv")) == 3
    pages_df = read_pages(spark, CONTRACTS, pages_dir)
    for df in pages_df, read_exports(spark, pages_dir, CONTRACTS.columns):
        assert_rows(df.select("objeto_del_contrato"), zip([*EDGE_CASE_STRINGS, None]))


def test_read_exports_resolves_columns_from_each_file_header(spark, tmp_path):
    rows = [{"a": str(n), "b": "a"} for n in range(12_000)]
    write_page(tmp_path / "2019.csv", ["a", "b"], rows)
    write_page(
        tmp_path / "old" / "2020.csv", ["c", "unknown", "a"], [{"a": "1", "c": "2"}]
    )
    write_page(tmp_path / "2021.csv", ["b", "a", "c"], [])
    write_page(tmp_path / "notes.txt", ["a"], [{"a": "ignored"}])
    expected = [(row["a"], "a", None) for row in rows] + [("1", None, "2")]
    assert_rows(read_exports(spark, str(tmp_path), ["a", "b", "c"]), expected)


def test_read_exports_handles_special_filenames_and_extra_columns(
    spark, tmp_path, capsys
):
    header = ["a", *(f"extra {n}" if n % 50 else "" for n in range(200)), "b"]
    write_page(tmp_path / "año [2019] 100%.csv", header, [{"a": "1", "b": "2"}])
    (tmp_path / "marked.csv").write_text("\ufeffb,a\n4,3\n", encoding="utf-8")
    df = read_exports(spark, str(tmp_path), ["a", "b"])
    assert_rows(df, [("1", "2"), ("3", "4")])
    df.explain()
    assert "MapInArrow" not in capsys.readouterr().out
