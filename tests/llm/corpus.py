"""Helpers for building small test corpora. All text is generated from random letters."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veedor.sources.literals import create_local_dataframe

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row content size words kept start score text_hash checksum spans node draw a.b".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    letters = "aabcdeeefghiilmnoopqrstuvé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def with_conflicting_columns(
    df: DataFrame, column_names: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in column_names))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a partitioned documents DataFrame from (ID, text) rows, adding conflicting columns."""
    doc_rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(
        create_local_dataframe(spark, doc_rows, schema).coalesce(partitions)
    )
