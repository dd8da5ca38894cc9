"""Jobs that run the operators with production parameters on the tables in a data directory.

The directory holds ``documents``, ``benchmark``, ``pages`` and ``conversations`` as Parquet. When
an operator's output is large, the job returns sizes and digests for auditing instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from veedor.functions.expressions import named_columns
from veedor.llm import chat, packing, quality, repeats, sharding, url_filter
from veedor.llm.decontamination import flag_contaminated
from veedor.llm.frames import TEXT_BYTES
from veedor.llm.language_model import BloomLanguageModel
from veedor.llm.licenses import scan_licenses
from veedor.llm.near_duplicates import group_near_duplicates
from veedor.session import apply_job_settings
from veedor.sources.literals import create_local_dataframe

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 7 <=> 2"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_job_settings(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings; return per-document counts and a remainder digest."""
    docs = read_table(spark, data_dir, "documents")
    return repeats.cut_spans(docs, repeats.find_repeats(docs)).select(
        "doc_id",
        "n_bytes",
        *named_columns(
            n_removed="n_bytes - length(remainder)",
            n_spans="CAST(size(removed) AS BIGINT)",
            kept_sha256="sha2(remainder, 256)",
        ),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and page-declared aliases.

    ``redirects`` adds aliases from the ``source`` and ``target`` URLs of crawled redirects.
    """
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_dataframe(spark, URL_RULES, url_filter.RULE_SCHEMA)
    aliases = url_filter.extract_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("source", "target"))
    return url_filter.classify_urls(
        pages.select("page_id", "url"), rules, aliases
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained with a 1/7 holdout."""
    docs = read_table(spark, data_dir, "documents")
    model = BloomLanguageModel.fit(docs.filter(f"NOT ({HELD_OUT})"))
    return model.score(docs).select(
        "doc_id",
        *named_columns(held_out=HELD_OUT),
        "n_tokens",
        "n_known",
        *named_columns(train_tokens=f"{model.train_tokens}L"),
        "base_score",
        "score",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and whether they are permissive."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing 2 word substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and return its sizes and digests."""
    parsed_df = chat.format_chats(turns).select(
        "*",
        *named_columns(
            turns=chat.parse_turns("text"), learned=chat.extract_loss_text("segments")
        ),
    )
    serialized_turns = r"concat_ws('', transform(turns, said -> said.role || '\n' || said.text || '\n'))"
    return parsed_df.select(
        "conv_id",
        *named_columns(
            n_turns="CAST(size(turns) AS BIGINT)",
            turns_sha256=f"sha2({serialized_turns}, 256)",
            loss_chars="CAST(length(learned) AS BIGINT)",
            loss_sha256="sha2(learned, 256)",
            formatted_chars="CAST(length(text) AS BIGINT)",
        ),
        "valid",
        "bad_turn",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's power-of-two pieces with sequence ids and token id checksums."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.decompose(docs, tokenizer_path(tokenizer_dir), END_OF_DOCUMENT)
    return packing.assign_length_buckets(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on 5-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality result relative to its language and source."""
    evaluated_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *quality.BASE_MEASURES, "base_failed", "kept", "outliers"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 8 equal-weight shards, and its shard with 9."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *named_columns(
            size=f"length({TEXT_BYTES}) + 1L",
            text_crc32=f"crc32({TEXT_BYTES})",
            law="'key'",
        ),
    )
    reshard_columns = named_columns(
        grown_shard=sharding.rendezvous_shard("doc_id", SHARDS + 1)
    )
    return sharding.assign_shards(doc_stats, SHARDS).select("*", *reshard_columns)
