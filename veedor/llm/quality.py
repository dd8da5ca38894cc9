"""Document quality filters with thresholds derived per language and source.

Typical symbol ratios and word lengths differ between German news and English forums. Each signal
therefore gets a quantile sketch per language and source, and a document is rejected if it lies far
outside its peer group's quartiles. Unlike a percentile cutoff, this rejects nothing in a clean
source. Duplicates and near-duplicates count as one observation, so they cannot skew the baseline.
Only Spark's built-in functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns, ratio
from veedor.llm import quantile_sketch
from veedor.llm.frames import ROW_KEY, select_with_row_key, without
from veedor.operators.joins import lookup_join
from veedor.operators.rows import derive, unpivot_expr
from veedor.operators.staging import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
REPEAT_WINDOW = 8

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = (*BASE_MEASURES, "n_capitals", "dup_line_chars")
_PEER_COLUMNS = {"lang": "CAST(lang AS STRING)", "source": "CAST(source AS STRING)"}


@dataclass(frozen=True)
class Signal:
    """A ratio defined as a SQL expression over the columns of ``compute_measures``.

    ``least_spread`` is a lower bound on the interquartile range, for peer groups with little
    variance, such as when most values are 0 or most documents are duplicates.
    """

    expression: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal(ratio("word_chars", "n_words"), 0.5, two_sided=True),
    "symbols": Signal(ratio("n_symbols", "word_chars"), 0.01),
    "capitals": Signal(ratio("n_capitals", "word_chars"), 0.04),
    "duplicate_lines": Signal(ratio("dup_line_chars", "word_chars"), 0.08),
    "repeated_words": Signal(ratio("n_repeat_words", "n_words"), 0.08),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for evaluating document quality.

    A text with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    repeated, fails the base rules and is excluded from peer statistics. Other texts may lie up to
    ``reach`` interquartile ranges outside their peer group's quartiles. Below ``steady_words``
    words, that margin widens because ratios are noisier in short texts. A source with fewer than
    ``min_peers`` near-duplicate families in a language falls back to language-level statistics,
    and a language with too few falls back to corpus-level statistics.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    steady_words: int = 150
    min_peers: int = 50
    signals: Mapping[str, Signal] = field(default_factory=lambda: SIGNALS)

    @property
    def base_failed(self) -> str:
        is_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return f"(n_words < {self.min_words} OR {is_repetitive})"


def _window_hashes(words_col: str) -> str:
    """Build SQL that hashes each word window. Words are hashed once; each step doubles the width."""
    hashes = f"transform({words_col}, word -> xxhash64(word))"
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        shifted = f"slice(narrow, {step + 1}, size(narrow))"
        combined = f"transform({shifted}, (h, i) -> narrow[i] ^ shiftleft(h, {width}))"
        hashes = f"transform(array({hashes}), narrow -> {combined})[0]"
        width = width + step
    return hashes


def _repeated_starts(words_col: str, hashes_col: str) -> str:
    """Build SQL for the sorted start offsets of windows that occur more than once.

    Most texts have none, which is detected by checking that all hashes are distinct. Otherwise,
    the windows are sorted so that duplicates are adjacent.
    """
    window = f"array_join(slice({words_col}, i + 1, {REPEAT_WINDOW}), ' ')"
    window_struct = f"struct(h, {window} AS words, i AS start)"
    sorted_windows = f"sort_array(transform({hashes_col}, (h, i) -> {window_struct}))"
    neighbours = "get(sorted, i - 1).words, get(sorted, i + 1).words"
    duplicates = f"filter(sorted, (one, i) -> one.words IN ({neighbours}))"
    starts = f"transform(array({sorted_windows}), sorted -> sort_array({duplicates}.start))[0]"
    return f"IF(size(array_distinct({hashes_col})) = size({hashes_col}), array(), {starts})"


def compute_measures(docs: DataFrame) -> DataFrame:
    """Return the row key, ``lang``, ``source`` and counts over each full text (0 for null text).

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_capitals``; ``n_dup_lines`` and ``dup_line_chars``, for non-blank lines that duplicate an
    earlier line; and ``n_repeat_words``, the words in 8-word windows that occur more than once.

    ``family`` is the minimum hash over all windows, shared by duplicates and most near-duplicates.
    """
    passthrough_columns = [*ROW_KEY, *_PEER_COLUMNS]
    tokenized_df = derive(
        select_with_row_key(docs, **_PEER_COLUMNS, text="coalesce(text, '')"),
        *passthrough_columns,
        n_symbols=f"regexp_count(text, {literal(SYMBOL)})",
        n_capitals=f"regexp_count(text, {literal(CAPITAL)})",
        words=f"regexp_extract_all(text, {literal(WORD)}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD)})",
    )
    passthrough_columns += ["n_symbols", "n_capitals"]
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "dup_line_chars": (
            "length(concat_ws('', lines)) - length(concat_ws('', array_distinct(lines)))"
        ),
    }
    hashed_df = derive(
        tokenized_df,
        *passthrough_columns,
        "words",
        **count_exprs,
        hashes=_window_hashes("words"),
    )
    family = "coalesce(array_min(hashes), text_hash)"
    starts = _repeated_starts("words", "hashes")
    repeats_df = derive(
        hashed_df, *passthrough_columns, *count_exprs, family=family, starts=starts
    )
    new_word_counts = f"transform(starts, (start, i) -> least({REPEAT_WINDOW}, start - get(starts, i - 1)))"
    bigint_casts = {
        name: f"CAST({name} AS BIGINT)"
        for name in (*count_exprs, "n_symbols", "n_capitals")
    }
    repeated_word_count = (
        f"aggregate({new_word_counts}, 0L, (total, more) -> total + more)"
    )
    return repeats_df.select(
        *ROW_KEY,
        *_PEER_COLUMNS,
        "family",
        *named_columns(**bigint_casts, n_repeat_words=repeated_word_count),
    )


def signal_sketches(
    measures: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``.

    Each near-duplicate family is one observation, computed from the mean counts of its members.
    Sketches from multiple runs can be unioned.
    """
    signal_exprs = {name: signal.expression for name, signal in rules.signals.items()}
    means = named_columns(**{name: f"avg({name})" for name in _MEASURES})
    peers = (
        measures.filter(f"NOT {rules.base_failed}")
        .groupBy(*_PEER_COLUMNS, "family")
        .agg(*means)
    )
    observations = peers.selectExpr(
        *_PEER_COLUMNS, unpivot_expr(signal_exprs, "signal", "value")
    )
    return quantile_sketch.build_sketches(
        observations, [*_PEER_COLUMNS, "signal"], "value"
    )


def peer_quartiles(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``quartiles``, a map from signal to ``q1`` and ``q3``, per ``lang`` and ``source``.

    Sketches are also rolled up to language and corpus level. Each group uses the most specific of
    the three levels that has enough peers.
    """
    scopes_expr = (
        "inline(array(struct(0 AS breadth, lang AS scope_lang, source AS scope_source),"
        " struct(1 AS breadth, lang AS scope_lang, '' AS scope_source),"
        " struct(2 AS breadth, '' AS scope_lang, '' AS scope_source)))"
    )
    scope_keys = ["breadth", "scope_lang", "scope_source", "signal"]
    scoped_df = sketches.selectExpr("*", scopes_expr)
    quartiles = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(scoped_df, scope_keys), scope_keys, q1=0.25, q3=0.75
    )
    eligible_df = quartiles.filter(f"n >= {rules.min_peers} OR breadth = 2")
    groups = scoped_df.select(*_PEER_COLUMNS, *scope_keys).distinct()
    candidates = lookup_join(groups, eligible_df, scope_keys, "inner", null_safe=True)
    selected_df = candidates.groupBy(*_PEER_COLUMNS, "signal").agg(
        *named_columns(box="min_by(struct(q1, q3), breadth)")
    )
    return selected_df.groupBy(*_PEER_COLUMNS).agg(
        *named_columns(quartiles="map_from_entries(collect_list(struct(signal, box)))")
    )


def _outlier_condition(name: str, signal: Signal, rules: QualityRules) -> str:
    quartiles = f"try_element_at(quartiles, {literal(name)})"
    iqr = f"greatest({quartiles}.q3 - {quartiles}.q1, {literal(signal.least_spread)})"
    noise_factor = f"sqrt(greatest({ratio(str(rules.steady_words), 'n_words')}, 1))"
    margin = f"{literal(rules.reach)} * {iqr} * {noise_factor}"
    is_too_high = f"{signal.expression} > {quartiles}.q3 + {margin}"
    return (
        f"{is_too_high} OR {signal.expression} < {quartiles}.q1 - {margin}"
        if signal.two_sided
        else is_too_high
    )


def apply_rules(
    measures: DataFrame, quartiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``outliers`` (the signals that are out of bounds).

    A null language or source forms its own group. Bounds are inclusive, and documents in a group
    without quartiles are checked against the base rules only.
    """
    outlier_exprs = ", ".join(
        f"IF({_outlier_condition(name, signal, rules)}, {literal(name)}, NULL)"
        for name, signal in sorted(rules.signals.items())
    )
    evaluated_df = lookup_join(
        measures, quartiles, list(_PEER_COLUMNS), null_safe=True
    ).select(
        *measures.columns,
        *named_columns(
            base_failed=rules.base_failed, outliers=f"concat_ws(',', {outlier_exprs})"
        ),
    )
    return evaluated_df.select(
        "*", *named_columns(kept="NOT base_failed AND outliers = ''")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against its peer group; requires ``lang`` and ``source`` columns."""
    measures = materialize(compute_measures(docs))
    return apply_rules(
        measures, peer_quartiles(signal_sketches(measures, rules), rules), rules
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``; null and empty texts are dropped."""
    return without(
        docs, evaluate_quality(docs, rules).filter("NOT kept"), **_PEER_COLUMNS
    )
