"""Alerts for contracts whose tender received a single bid, regardless of arrival order.

The stream only deduplicates. Each micro-batch is then joined with the stored references to its
notices in a batch join, because Spark can split skewed partitions in a batch join but not in a
stream-stream join. Skew occurs when one notice, such as a framework agreement, has many contracts.
"""

from pyspark.sql import DataFrame

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.core.tenders import TENDER_CLEANING
from veedor.metrics.tender_flags import SINGLE_BID, SINGLE_BID_INPUTS
from veedor.operators.rows import union_all
from veedor.sources.datasets import build_string_schema
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store
from veedor.streaming.keyed import KeyedLog
from veedor.streaming.runner import BATCH_ID_COLUMN, run_available_now

ALERTS_TABLE = "live/alertas_oferta_unica"
NOTICE_REFERENCES_TABLE = "live/menciones_de_avisos"

_ALERT_COLUMNS = ("id_contrato", "id_del_proceso", "notice_uid")


def _extract_notice_references(
    raw_contracts: DataFrame, raw_tenders: DataFrame
) -> DataFrame:
    """Return the distinct notice references from contracts and single-bid tenders."""
    contracts = CONTRACT_CLEANING.typed(raw_contracts, "id_contrato", "notice_uid")
    tenders = (
        TENDER_CLEANING.typed(
            raw_tenders, "id_del_proceso", "notice_uid", *SINGLE_BID_INPUTS
        )
        .filter(SINGLE_BID)
        .drop(*SINGLE_BID_INPUTS)
    )
    return union_all([contracts.dropna(), tenders.dropna()]).dropDuplicates()


def _join_notice_references(
    contract_refs: DataFrame, tender_refs: DataFrame
) -> DataFrame:
    contracts = contract_refs.select("id_contrato", "notice_uid").dropna()
    tenders = tender_refs.select("id_del_proceso", "notice_uid").dropna()
    return contracts.join(tenders, "notice_uid").select(*_ALERT_COLUMNS)


def update_alerts(
    store: Store, raw_contracts: DataFrame, raw_tenders: DataFrame
) -> DataFrame:
    """Process new rows from both streams, append each new alert once, and return all alerts.

    There is no watermark, because either side may arrive months after the other.
    """
    references_log, alerts_log = (
        KeyedLog(store, table, "notice_uid")
        for table in (NOTICE_REFERENCES_TABLE, ALERTS_TABLE)
    )

    def process_batch(references: DataFrame, batch_id: int) -> None:
        new_refs = references_log.append(references, batch_id)
        prior_refs = references_log.rows_of(new_refs, f"{BATCH_ID_COLUMN} < {batch_id}")
        alerts_log.append(
            _join_notice_references(new_refs, prior_refs.union(new_refs)).union(
                _join_notice_references(prior_refs, new_refs)
            ),
            batch_id,
        )

    if not alerts_log.exists():
        alerts_log.start(
            create_local_dataframe(store.spark, [], build_string_schema(_ALERT_COLUMNS))
        )
    writer = _extract_notice_references(
        raw_contracts, raw_tenders
    ).writeStream.foreachBatch(process_batch)
    run_available_now(writer, alerts_log.checkpoint)
    return alerts_log.read()
