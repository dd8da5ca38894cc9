"""Point-in-time (as-of) lookups by key and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import over
from veedor.operators.rows import union_all


def with_prior_event_aggregates(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_column: str,
    **aggregates: str,
) -> DataFrame:
    """Add aggregates over events with the same key dated strictly before each row's ``date_column``.

    ``events`` must have one row per key and ``event_day``. The distinct dates in ``rows`` are
    unioned with the events, which avoids a range join and limits each window to two entries per
    calendar day. ``rows`` is read twice.
    """
    join_keys = [*keys, date_column]
    lookup_dates = (
        rows.select(*join_keys).distinct().selectExpr("*", "false AS is_event")
    )
    tagged_events = events.withColumnRenamed("event_day", date_column).selectExpr(
        "*", "true AS is_event"
    )
    window = over(keys, f"{date_column}, is_event", "ROWS UNBOUNDED PRECEDING")
    running_aggregates = {
        name: f"{aggregate} {window}" for name, aggregate in aggregates.items()
    }
    timeline = union_all([lookup_dates, tagged_events]).select(
        *join_keys, "is_event", *named_columns(**running_aggregates)
    )
    return lookup_join(
        rows, timeline.filter("NOT is_event").drop("is_event"), join_keys
    )
