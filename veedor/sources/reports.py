"""JSON reports. Each report has the same structure regardless of data volume."""

from typing import Any

from pyspark.sql import DataFrame

from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a fixed-size summary, such as one row per check, as a list of dictionaries."""
    return [row.asDict() for row in summary_df.collect()]


def publish_summary(
    store: Store, name: str, summary_df: DataFrame, **parameters: Any
) -> DataFrame:
    """Write a fixed-size summary and its parameters to a single file, and return its rows."""
    records = collect_records(summary_df)
    store.write_report(name, {**parameters, "rows": records})
    return create_local_dataframe(
        store.spark, (record.values() for record in records), summary_df.schema
    )


def publish_table(
    store: Store, name: str, df: DataFrame, **parameters: Any
) -> DataFrame:
    """Publish a report whose size grows with the data, and return the stored table.

    Spark writes the rows as JSON Lines. The report file holds their path and the parameters.
    """
    stored_df = store.write(f"reports/{name}", df)
    output_dir = store.next_folder(f"reports/{name}_json")
    stored_df.write.json(output_dir, ignoreNullFields=False)
    store.write_report(name, {**parameters, "rows_folder": output_dir})
    return stored_df
