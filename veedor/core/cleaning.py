"""Declarative cleaning rules for a raw dataset, applied only to the columns a job requests."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.operators.positions import has_positions, deduplicate_by_key
from veedor.operators.rows import derive, distinct_by_content, fingerprint
from veedor.sources.datasets import Dataset


@dataclass(frozen=True)
class CleaningSpec:
    """A dataset's clean ``columns`` and their ``rules``. Columns without a rule pass through."""

    dataset: Dataset
    columns: tuple[str, ...]
    rules: Mapping[str, str]

    def typed(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Return the requested clean columns (all by default) without deduplicating.

        Only the required source columns are read, so this is the cheaper option for jobs that
        are unaffected by duplicate rows.
        """
        expressions = self._expressions(columns)
        if not columns:
            # Full rows are written directly to a table, so there is no filter pushdown to block.
            return raw_df.select(*named_columns(**expressions))
        return derive(raw_df, **expressions)

    def clean(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate on all published columns, then apply ``typed``.

        Deduplication runs before cleaning, so the output may still contain duplicates. For
        streaming input, Spark keeps previously seen rows in state.
        """
        expressions = self._expressions(columns)
        source_columns = self.dataset.published
        tokens = {
            self.dataset.natural_key,
            *re.findall(r"\w+", " ".join(expressions.values())),
        }
        required_columns = [name for name in source_columns if name in tokens]
        deduplicated = distinct_by_content(
            self.dataset.pinned(raw_df), source_columns, required_columns
        )
        return self.typed(deduplicated, *columns)

    def without_repeats(
        self,
        raw_df: DataFrame,
        stage: Callable[[DataFrame], DataFrame],
        merged: bool = False,
    ) -> DataFrame:
        """Deduplicate raw rows as ``clean`` does, for jobs that need full rows or reuse them.

        For Parquet tables, only fingerprints are shuffled and only duplicate positions are staged.
        A ``merged`` table has unique natural keys, so only rows with a null key are compared.
        """
        df = self.dataset.pinned(raw_df)
        source_columns = self.dataset.published
        if merged:
            key_is_null = f"{self.dataset.natural_key} IS NULL"
            deduplicated = stage(
                distinct_by_content(
                    df.filter(key_is_null), source_columns, source_columns
                )
            )
            return (
                df.filter(f"NOT {key_is_null}")
                .select(*source_columns)
                .union(deduplicated)
            )
        if not has_positions(df):
            return stage(distinct_by_content(df, source_columns, source_columns))
        fingerprint_exprs = list(fingerprint(source_columns).values())
        return deduplicate_by_key([df], fingerprint_exprs, stage).select(
            *source_columns
        )

    def _expressions(self, columns: tuple[str, ...]) -> dict[str, str]:
        return {name: self.rules.get(name, name) for name in columns or self.columns}
