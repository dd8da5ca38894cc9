"""Test the Bloom filter language model against an in-memory model with exact n-gram counts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.comparison import assert_rows, assert_same_rows
from tests.llm.corpus import documents, words
from veedor.llm.bloom import build_filter, read_levels
from veedor.llm.language_model import BloomLanguageModel
from veedor.sources.literals import create_local_dataframe

END = b" end"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


def generate_markov_text(length, seed):
    """Generate text in which each word has only three possible successors."""
    vocabulary, rng, state = words(300, "vocabulary"), random.Random(seed), 0
    return " ".join(
        vocabulary[state := (7 * state + rng.randrange(3)) % 300] for _ in range(length)
    )


def quantise_count(count):
    return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count > 0 else 0


class ExactModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            padded = (END, *tokenize(text))
            for end in range(2, len(padded) + 1):
                self.counts.update(
                    padded[start:end] for start in range(max(end - order, 0), end)
                )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        self.continued = {
            ngram[:-1] for ngram, count in self.counts.items() if count > 1
        }
        self.outcomes = (
            sum(n + 1 for ngram, n in self.counts.items() if len(ngram) == 1) + 1
        )

    def base(self, text):
        token_counts = [self.counts[token,] for token in tokenize(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(log10((n + 1) / self.outcomes) for n in token_counts),
        )

    def believed(self, ngram):
        if len(ngram) == 1:
            return quantise_count(self.counts[ngram])
        upper_bound = min(self.believed(ngram[1:]), self.believed(ngram[:-1]))
        return (
            min(quantise_count(self.counts[ngram] - 1) + 1, upper_bound)
            if self.counts[ngram] > 1
            else 0
        )

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.believed(ngram) + 1) / self.outcomes
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.continued:
            return backoff_prob
        discounted_count = max(self.believed(ngram) - 1, 0)
        num_successors = min(
            quantise_count(self.successors[context]), self.believed(context)
        )
        return (discounted_count + num_successors * backoff_prob) / max(
            self.believed(context), discounted_count + num_successors
        )

    def score(self, text):
        padded = (END, *tokenize(text))
        ngrams = (
            padded[max(end - self.order, 0) : end] for end in range(2, len(padded) + 1)
        )
        return sum(log10(self.probability(ngram)) for ngram in ngrams)


@pytest.mark.parametrize(
    ("order", "limits"),
    [(2, {}), (3, {"broadcast_bytes": 600_000, "broadcast_tokens": 100})],
    ids=["all broadcast", "mostly in tables"],
)
def test_scores_match_exact_model(spark, order, limits):
    train_rows = [
        (n, f"{generate_markov_text(150, n)} Rare{n % 70}") for n in range(100)
    ]
    train_rows += [
        (None, None),
        (100, ""),
        train_rows[0],
        (101, generate_markov_text(20_000, "long")),
    ]
    fluent_text = generate_markov_text(400, "held out")
    shuffled_text = " ".join(random.Random(0).sample(fluent_text.split(), 400))
    eval_rows = [
        *train_rows,
        (200, fluent_text),
        (201, shuffled_text),
        (202, "RARE1 never seen"),
    ]
    # The filter is large enough to have no false positives, so the scores must match.
    model = BloomLanguageModel.fit(
        documents(spark, train_rows), order, bytes_per_event=200, **limits
    )
    assert (model.infrequent is not None) == bool(limits)

    rows = model.score(documents(spark, eval_rows)).collect()
    exact_model = ExactModel([text for _, text in train_rows], order)
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, *exact_model.base(text)) for n, text in eval_rows],
    )
    scores = {row.doc_id: row.score for row in rows}
    for doc_id, text in eval_rows:
        assert scores[doc_id] == pytest.approx(exact_model.score(text))
    assert scores[201] < exact_model.base(fluent_text)[2] < 3 * scores[200]


def test_handles_empty_training_and_scoring_input(spark):
    model = BloomLanguageModel.fit(documents(spark, []))
    assert_rows(model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])
    assert_rows(model.score(documents(spark, [])), [])


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 120_000)
    levels = rng.integers(0, 5, 120_000)
    entries_df = create_local_dataframe(
        spark, zip(keys.tolist(), levels.tolist()), "key long, level int"
    )
    bloom_filter = build_filter(
        entries_df, range(1, 9), 2 * int(levels.sum()), lambda df: df
    )
    assert bloom_filter.shape[0] > 1
    with bloom_filter.broadcast(1 << 20) as broadcast_filter:
        estimated_levels = read_levels(
            broadcast_filter.value, keys, bloom_filter.levels
        )
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.006
    with pytest.raises(ValueError, match="larger than"), bloom_filter.broadcast(1000):
        pass
