"""Fuzzy matching of short texts by Jaccard similarity of their character trigram sets."""

import math

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns

# All hashes in an LSH band must match for two texts to become a candidate pair. Eight filters out
# the many names that share only a common word.
_HASHES_PER_BAND = 8


def _trigrams(text_col: str) -> str:
    return f"array_distinct(regexp_extract_all({text_col}, '(?s)(?=(...))', 1))"


def _numbered(texts: DataFrame) -> DataFrame:
    # Set the partition count explicitly; Spark would choose it by input size, not compute cost.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_id = (
        texts.toDF("text")
        .filter("length(text) >= 3")
        .selectExpr("xxhash64(text) id", "text")
    )
    return with_id.repartition(num_partitions, "id").distinct()


def _lsh_buckets(texts: DataFrame, num_bands: int) -> DataFrame:
    seeds = range(_HASHES_PER_BAND)
    minhashes = {f"min_{seed}": f"min(xxhash64(gram, band, {seed}))" for seed in seeds}
    return (
        texts.selectExpr("id", f"explode({_trigrams('text')}) AS trigram")
        .selectExpr("id", "xxhash64(trigram) AS gram")
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .groupBy("id", "band")
        .agg(*named_columns(**minhashes))
        .selectExpr("id", f"xxhash64({', '.join(minhashes)}) AS bucket")
    )


def similar_texts(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Return distinct ``left_text``, ``right_text`` pairs with exact ``similarity`` >= threshold.

    Each input has one text column. MinHash LSH generates candidate pairs, so cost scales with the
    number of similar texts, not the Cartesian product. A pair at the threshold is missed with
    probability ``false_negative_rate``, closer pairs far less often, and equal trigram sets never.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    band_miss_prob = 1 - threshold**_HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(false_negative_rate, band_miss_prob))
        if band_miss_prob
        else 1
    )
    left, right = _numbered(left), _numbered(right)
    candidates = (
        _lsh_buckets(left, num_bands)
        .toDF("left_id", "bucket")
        .join(
            _lsh_buckets(right, num_bands).toDF("right_id", "bucket").hint("merge"),
            "bucket",
        )
        .drop("bucket")
        .distinct()
    )
    trigram_sets = f"{_trigrams('left_text')}, {_trigrams('right_text')}"
    return (
        candidates.join(left.toDF("left_id", "left_text"), "left_id")
        .join(right.toDF("right_id", "right_text"), "right_id")
        .select(
            "left_text",
            "right_text",
            *named_columns(
                similarity=f"size(array_intersect({trigram_sets})) / size(array_union({trigram_sets}))"
            ),
        )
        .filter(f"similarity >= {literal(float(threshold))}")
    )
