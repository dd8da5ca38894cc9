"""Check physical plans for unnecessary scans, parsing and shuffles."""

import re

import pytest

from tests.rows import LOW_THRESHOLDS
from veedor.flags.queries import award_near_budget
from veedor.metrics import supplier_share
from veedor.snapshot import Snapshot
from veedor.territory.queries import single_bid_by_municipality


@pytest.fixture
def plan_of(spark, tiny_data_dir, capsys):
    """Provide a function that runs a job and returns the lines of its untruncated final plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def run_and_explain(job):
        df = job(session, tiny_data_dir)
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()

    return run_and_explain


def _find_file_scans(plan):
    return [line for line in plan if "FileScan" in line]


def test_raw_aggregation_prunes_columns_and_pushes_down_filters(plan_of):
    (scan,) = _find_file_scans(plan_of(single_bid_by_municipality))
    assert "EqualTo(departamento_entidad,Boyacá)" in scan
    assert scan.partition("ReadSchema")[2].count(":string") == 7


def test_long_text_columns_are_hashed_but_not_shuffled(plan_of):
    plan = plan_of(award_near_budget)
    (scan,) = _find_file_scans(plan)
    (shuffle,) = (line for line in plan if re.search(r"- Exchange", line))
    assert "In(modalidad_de_contratacion" in scan
    assert "descripci_n_del_procedimiento" in scan
    assert "descripci_n_del_procedimiento" not in shuffle


def test_reused_clean_contracts_are_scanned_once(plan_of):
    def compute_supplier_shares(session, data_dir):
        contracts = Snapshot(session, data_dir).contracts(*supplier_share.INPUTS)
        return supplier_share.supplier_share_metrics(contracts, LOW_THRESHOLDS)

    assert len(_find_file_scans(plan_of(compute_supplier_shares))) == 1
