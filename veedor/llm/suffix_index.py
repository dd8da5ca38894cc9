"""An incremental suffix index for finding repeated substrings in each new batch of documents.

The index uses the logarithmic method (Bentley and Saxe 1980). Each batch gets a suffix array, which
is merge-scanned against the existing levels and then becomes a level itself. Levels with equal
batch counts are merged, so ``n`` batches occupy about log2(n) levels, and each suffix is rewritten
about log2(n) times. See ``suffix_sampling`` for how suffixes are sampled and compared.

All levels are Parquet tables with identical bucketing, sorted by suffix. A scan or merge therefore
reads one bucket of each level per task, and only the new batch is ever shuffled.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from veedor.functions.expressions import literal, named_columns
from veedor.llm.frames import ROW_KEY, TEXT_BYTES, shuffle_partitions, workspace
from veedor.llm.suffix_sampling import (
    POSITION_KEY,
    SUFFIX_SCHEMA,
    TEXT_KEY,
    find_bucket_repeats,
    compare_windows,
    cut_contexts,
    sorted_runs,
)
from veedor.operators.ordering import over
from veedor.operators.rows import union_all
from veedor.operators.staging import materialize
from veedor.sources import files

# SQL expressions that map a document row to the index's input columns.
TEXT_COLUMNS = {
    "doc_id": ROW_KEY["doc_id"],
    "checksum": "hash(text)",
    "content": TEXT_BYTES,
}

# A shorter head (suffix prefix) would sample fewer suffixes but cause more accidental matches.
_HEAD_BYTES = 32

# These settings let one task read the same bucket from every level in a union.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.unionOutputPartitioning": "true",
}

_SPAN_COLUMNS = (*POSITION_KEY, "length")
_SPANS_SCHEMA = "doc_id long, checksum int, start long, length long"
_MATCHES_SCHEMA = f"kind string, head_hash long, {_SPANS_SCHEMA}"
_CONTEXTS_SCHEMA = (
    "head_hash long, doc_id long, checksum int, start long, content binary"
)


@dataclass(frozen=True)
class _Manifest:
    """Index metadata. ``levels`` maps each level directory to its batch count, and ``matches`` maps
    each batch's matches directory to the maximum id up to that batch. Both are oldest first.
    """

    min_length: int
    buckets: int
    levels: dict[str, int] = field(default_factory=dict)
    matches: dict[str, int | None] = field(default_factory=dict)

    def last_id_before(self, batch_number: int) -> int | None:
        return [None, *self.matches.values()][batch_number]


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*named_columns(**TEXT_COLUMNS)).filter("doc_id IS NOT NULL")


class SuffixIndex:
    """A suffix index stored in a directory shared by all executors. Supports one writer at a time.

    A batch is committed when its manifest is written, so a failed batch can safely be retried.
    Nothing is overwritten or deleted; directories not in the latest manifest can be cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_length: int = 100,
        buckets: int | None = None,
    ):
        """Open or create the index. ``buckets`` is fixed at creation; size it for all batches."""
        if min_length < 1:
            raise ValueError("a repeat has at least one byte")
        self._spark = spark
        self._folder = files.qualify_path(spark, str(index_dir))
        empty_manifest = _Manifest(min_length, buckets or shuffle_partitions(spark))
        self._state = self._last_manifest() or empty_manifest
        if self._state.min_length != min_length:
            raise ValueError(
                f"this index finds repeats of {self._state.min_length} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return list(self._state.levels.values())

    def add(self, docs: DataFrame) -> int:
        """Index a batch and return its zero-based number. Its ids must exceed all earlier ids.

        Levels are compacted before the scan rather than after, which avoids an unused merge after
        the last batch. Rows with a null id cannot be ordered and are skipped.
        """
        state, texts = self._state, _select_texts(docs)
        batch_number = len(state.matches)
        max_indexed_id = state.last_id_before(batch_number)
        min_id, max_id = texts.selectExpr("min(doc_id)", "max(doc_id)").first()
        if None not in (min_id, max_indexed_id) and min_id <= max_indexed_id:
            raise ValueError(
                f"the ids of a new batch must be greater than {max_indexed_id}"
            )
        sample_suffixes = partial(
            sorted_runs,
            window=state.min_length,
            head=min(_HEAD_BYTES, (state.min_length + 1) // 2),
        )
        scan_dir = self._new_name("scan")
        matches_dir = self._new_name("matches")
        with workspace(self._spark, _BUCKETED_SCAN_CONF) as stage:
            levels = self._merged(state.levels)
            runs = stage(
                texts.mapInArrow(sample_suffixes, f"{SUFFIX_SCHEMA}, kind string")
            )
            entries = runs.filter("kind = 'entry'").drop("kind")
            self._write(
                self.merge_scan(entries, levels, max_indexed_id), scan_dir, "kind"
            )
            scanned_df = self._spark.read.schema(runs.schema).parquet(
                self._path(scan_dir)
            )
            matches = runs.unionByName(scanned_df).filter("kind <> 'entry'")
            head_hash = "IF(kind = 'partial', xxhash64(head), NULL) AS head_hash"
            matches.selectExpr("kind", head_hash, *_SPAN_COLUMNS).write.parquet(
                self._path(matches_dir)
            )
        state = replace(
            state,
            levels={**levels, f"{scan_dir}/kind=entry": 1},
            matches={
                **state.matches,
                matches_dir: max_indexed_id if max_id is None else max_id,
            },
        )
        manifest_path = self._path(f"manifest-{batch_number:06d}.json")
        files.write_text(self._spark, manifest_path, json.dumps(asdict(state)))
        self._state = state
        return batch_number

    def repeated_spans(self, corpus: DataFrame, first_batch: int = 0) -> DataFrame:
        """Return the repeated spans in batches from ``first_batch`` onwards.

        Spans have ``doc_id``, ``checksum``, ``start`` and ``length``. They may overlap, and cover
        exactly the windows that also occur earlier. Like any suffix array, the index does not store
        the texts, so ``corpus`` must contain the documents from all batches.
        """
        match_dirs = list(self._state.matches)
        max_processed_id = self._state.last_id_before(first_batch)
        old_matches = self._matches(match_dirs[:first_batch])
        new_matches = self._matches(match_dirs[first_batch:])
        partial_matches = new_matches.filter("kind = 'partial'")
        context_spans = partial_matches
        if first_batch:
            context_spans = context_spans.unionByName(
                old_matches.join(partial_matches, "head_hash", "left_semi")
            )
        spans_by_text = context_spans.groupBy(*TEXT_KEY).agg(
            *named_columns(wanted="collect_set(struct(head_hash, start, length))")
        )
        window = self._state.min_length
        buckets = shuffle_partitions(self._spark)
        compare = partial(compare_windows, window=window, buckets=buckets)
        with workspace(self._spark) as stage:
            source_texts = (
                _select_texts(corpus)
                .dropDuplicates(list(TEXT_KEY))
                .join(spans_by_text, list(TEXT_KEY))
            )
            contexts = stage(source_texts.mapInArrow(cut_contexts, _CONTEXTS_SCHEMA))
            # Unlike hash partitioning, range partitioning spreads a skewed head across many tasks.
            partitioned_df = contexts.repartitionByRange("head_hash", *POSITION_KEY)
            sorted_df = partitioned_df.sortWithinPartitions("head_hash", *POSITION_KEY)
            compared_df = stage(
                sorted_df.mapInArrow(
                    compare, f"{_SPANS_SCHEMA}, bucket long, windows binary"
                )
            )
            bucket_repeats = (
                compared_df.filter("bucket IS NOT NULL")
                .groupBy("bucket")
                .applyInArrow(
                    lambda rows: find_bucket_repeats(rows, window), _SPANS_SCHEMA
                )
            )
            verified_spans = union_all(
                [compared_df.filter("bucket IS NULL"), bucket_repeats]
            )
            if max_processed_id is not None:
                verified_spans = verified_spans.filter(f"doc_id > {max_processed_id}")
            return materialize(
                union_all(
                    [new_matches.filter("kind = 'whole'"), verified_spans]
                ).select(*_SPAN_COLUMNS)
            )

    def merge_scan(
        self, entries: DataFrame, levels: Iterable[str], after: int | None
    ) -> DataFrame:
        """Merge a batch's sorted runs with the levels, comparing each new suffix to its predecessor.

        New suffixes are identified by an id greater than ``after``. A marker column, like any
        projection below the union, would make Spark lose the bucketing and shuffle the levels.
        """
        batch_df = entries.repartition(self._state.buckets, "head")
        fields = ["fingerprint", *_SPAN_COLUMNS]
        window_spec = over(["head"], ", ".join(POSITION_KEY))
        lagged_df = union_all([*map(self._read, levels), batch_df]).select(
            "*",
            *named_columns(
                **{f"{name}_before": f"lag({name}) {window_spec}" for name in fields}
            ),
        )
        is_same_position = " AND ".join(
            f"{name}_before = {name}" for name in POSITION_KEY
        )
        kind_expr = (
            f"CASE WHEN start_before IS NULL THEN 'entry' WHEN {is_same_position} THEN NULL"
            " WHEN fingerprint_before = fingerprint THEN 'whole' ELSE 'partial' END"
        )
        new_suffixes = (
            lagged_df if after is None else lagged_df.filter(f"doc_id > {after}")
        )
        classified_df = new_suffixes.select("*", *named_columns(kind=kind_expr)).filter(
            "kind IS NOT NULL"
        )
        previous_fields = ", ".join(f"{name}_before AS {name}" for name in fields)
        current_struct = f"struct({', '.join(fields)})"
        previous_struct = f"struct({previous_fields})"
        output_expr = f"inline(IF(kind = 'partial', array({current_struct}, {previous_struct}), array({current_struct})))"
        return classified_df.selectExpr("head", output_expr, "kind")

    def _merged(self, levels: dict[str, int]) -> dict[str, int]:
        """Compact levels, newest first, while the next one's batch count equals the merged total."""
        older_levels = dict(levels)
        levels_to_merge = dict([older_levels.popitem()]) if older_levels else {}
        while older_levels and next(reversed(older_levels.values())) == sum(
            levels_to_merge.values()
        ):
            levels_to_merge.update([older_levels.popitem()])
        if len(levels_to_merge) < 2:
            return levels
        level_dir = self._new_name("level")
        # The filter is always true, but without it Spark would concatenate the scans instead of
        # merging them bucket by bucket.
        self._write(
            union_all(map(self._read, levels_to_merge)).filter("length > 0"), level_dir
        )
        return {**older_levels, level_dir: sum(levels_to_merge.values())}

    def _last_manifest(self) -> _Manifest | None:
        """Return the latest fully written manifest, if any."""
        for path in reversed(
            files.glob_paths(self._spark, self._path("manifest-*.json"))
        ):
            with suppress(json.JSONDecodeError):
                return _Manifest(**json.loads(files.read_text(self._spark, path)))
        return None

    def _matches(self, match_dirs: list[str]) -> DataFrame:
        return self._spark.read.schema(_MATCHES_SCHEMA).parquet(
            *map(self._path, match_dirs)
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def _new_name(self, prefix: str) -> str:
        return f"{prefix}-{len(self._state.matches):06d}-{uuid.uuid4().hex[:8]}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table, and drop the table on exit.

        The table is needed because Spark stores bucketing metadata only in its catalog.
        """
        name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, suffixes: DataFrame, name: str, *partition_by: str) -> None:
        writer = suffixes.write.bucketBy(self._state.buckets, "head").sortBy("head")
        with self._table_name() as table:
            writer.saveAsTable(
                table,
                "parquet",
                partitionBy=list(partition_by) or None,
                path=self._path(name),
            )

    def _read(self, level: str) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({SUFFIX_SCHEMA}) USING parquet CLUSTERED BY (head)"
                f" INTO {self._state.buckets} BUCKETS LOCATION {literal(self._path(level))}"
            )
            return self._spark.table(table)
