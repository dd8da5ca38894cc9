"""Exact substring deduplication: remove long repeated passages, keeping the first occurrence."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from veedor.functions.expressions import named_columns
from veedor.llm.frames import unpack_row
from veedor.llm.suffix_index import TEXT_COLUMNS, SuffixIndex
from veedor.llm.suffix_sampling import TEXT_KEY
from veedor.operators.joins import lookup_join
from veedor.operators.rows import derive
from veedor.sources.files import ScratchFolder

_SPANS_TYPE = "array<struct<start: long, length: long>>"
_CUT_RESULT_SCHEMA = f"removed {_SPANS_TYPE}, remainder binary, text string"


def _split_by_id_range(docs: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split documents into at most ``num_ranges`` id ranges with roughly equal row counts."""
    fractions = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    doc_id = TEXT_COLUMNS["doc_id"]
    percentiles = docs.selectExpr(
        f"percentile_approx({doc_id}, array({fractions}))"
    ).first()[0]
    boundaries = sorted(set(percentiles or []))[1:]
    lower_filters = ["true", *(f"{doc_id} >= {boundary}" for boundary in boundaries)]
    upper_filters = [*(f"{doc_id} < {boundary}" for boundary in boundaries), "true"]
    return [
        docs.where(lower).where(upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def find_repeats(docs: DataFrame, min_length: int = 100, batches: int = 4) -> DataFrame:
    """Return the spans of all ``min_length``-byte substrings that occur earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings never cross documents. The corpus is added to a temporary ``SuffixIndex`` in
    ``batches`` parts; the batch count controls shuffle size but does not affect the result.

    Rows with the same id and text count as one document. Different texts with the same id are
    ordered by checksum. Rows with a null id are ignored.
    """
    with ScratchFolder(docs.sparkSession) as index_dir:
        index = SuffixIndex(docs.sparkSession, index_dir, min_length)
        for batch in _split_by_id_range(docs, batches):
            index.add(batch)
        return index.repeated_spans(docs)


def _remove_byte_spans(content: bytes, starts: list[int], lengths: list[int]) -> dict:
    removed_spans, retained_parts, cursor = [], [], 0
    for start, length in zip(starts, lengths):
        if start > cursor or not removed_spans:
            retained_parts.append(content[cursor:start])
            removed_spans.append({"start": start})
        cursor = max(cursor, start + length)
        removed_spans[-1]["length"] = cursor - removed_spans[-1]["start"]
    retained_parts.append(content[cursor:])
    text = "".join(part.decode(errors="ignore") for part in retained_parts)
    return {
        "removed": removed_spans,
        "remainder": b"".join(retained_parts),
        "text": text,
    }


def _apply_span_removal(
    df: DataFrame, spans: DataFrame, content_expr: str
) -> DataFrame:
    """Add a ``cut`` column, null for texts without spans; those texts are not sent to Python."""
    result_schema = StructType.fromDDL(_CUT_RESULT_SCHEMA)

    @arrow_udf(result_schema)
    def remove_spans(
        contents: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        rows = zip(contents.to_pylist(), starts.to_pylist(), lengths.to_pylist())
        return pa.array(
            [_remove_byte_spans(*row) if row[1] else None for row in rows],
            to_arrow_type(result_schema),
        )

    sorted_spans = "sort_array(collect_list(struct(start, length)))"
    joined_df = lookup_join(
        df, spans.groupBy(*TEXT_KEY).agg(*named_columns(spans=sorted_spans)), TEXT_KEY
    )
    affected_content = expr(f"IF(spans IS NULL, NULL, {content_expr})")
    return joined_df.withColumn(
        "cut", remove_spans(affected_content, "spans.start", "spans.length")
    )


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``remainder`` bytes per row.

    Removed spans have a ``start`` and ``length`` in UTF-8 bytes. They are sorted, with overlapping
    and adjacent spans merged. A null text has no bytes and no spans.
    """
    return _apply_span_removal(
        docs.select(*named_columns(**TEXT_COLUMNS)), spans, "content"
    ).select(
        "doc_id",
        *named_columns(
            n_bytes="CAST(length(content) AS BIGINT)",
            removed=f"coalesce(cut.removed, CAST(array() AS {_SPANS_TYPE}))",
            remainder="coalesce(cut.remainder, content)",
        ),
    )


def drop_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given spans from each document's ``text``.

    A multi-byte character split by a span boundary is removed entirely. Documents that become
    empty are dropped, while texts that were already null or empty are left unchanged.
    """
    key_exprs = {name: TEXT_COLUMNS[name] for name in TEXT_KEY}
    keyed_df = docs.select(*named_columns(**key_exprs, row="struct(*)"))
    trimmed_df = _apply_span_removal(keyed_df, spans, "CAST(row.text AS BINARY)")
    updated_df = derive(
        trimmed_df, "row", text="coalesce(cut.text, row.text)", gone="cut.text <=> ''"
    )
    return unpack_row(updated_df.where("NOT gone"), "text")
