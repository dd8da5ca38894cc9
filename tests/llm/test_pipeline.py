"""End-to-end tests for the corpus pipeline."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, words
from veedor.llm.queries import tokenizer_path
from veedor.sources.literals import create_local_dataframe


def run_pipeline_and_decode(spark, data_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    tokens_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(data_dir)).orderBy("start").collect():
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    decode = Tokenizer.from_file(tokenizer_path()).decode
    return {doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = generate_text(60, "passage")
    leaked_text = generate_text(20, "leak")
    clean_texts = {n: generate_text(100, n) for n in (None, *range(10, 40))}
    clean_texts[3] = f"{generate_text(50, 'a')} ({passage})"
    dirty_rows = [
        (0, None),
        # The quality filter drops this row, so document 3 has the passage's first occurrence.
        (1, f"{passage} {'### '.join(words(200, 'junk'))}"),
        (50, f"{generate_text(50, 'b')} [{passage}]"),
        (51, f"{clean_texts[10]} with a postscript"),
        (11, clean_texts[11]),
        (52, f"{generate_text(80, 'c')} {leaked_text}"),
    ]
    actual = run_pipeline_and_decode(
        spark, tmp_path, [*clean_texts.items(), *dirty_rows], [(1, leaked_text)]
    )
    assert actual == clean_texts | {50: f"{generate_text(50, 'b')} []"}


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        run_pipeline_and_decode(spark, tmp_path, [], [(1, generate_text(20, "leak"))])
        == {}
    )
