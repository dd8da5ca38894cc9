"""Detect licence notices and SPDX tags in a single pass with an Aho-Corasick automaton.

Text is tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. A phrase matches wherever its words are consecutive, regardless of the separators.
"""

import math
import re
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veedor.functions.expressions import named_columns
from veedor.llm.arrays import PUNCTUATION_TO_SPACE, Batches, iter_chunks
from veedor.llm.frames import ROW_KEY, TEXT_BYTES
from veedor.llm.license_expressions import FAMILIES, LicenseTerms, evaluate, parse

# Phrases whose match counts and positions are reported, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard wording of other licence notices, mapped to the licence family.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache software license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "attribution noncommercial": "cc-by-nc",
    "cc by nc": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "cc by nd": "cc-by-nd",
    "attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gnu free documentation license": "gfdl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "permission is hereby granted, free of charge": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}

TAG = "SPDX-License-Identifier"
MALFORMED_TAG = "malformed-tag"

_TAG_COLON = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")

_FINDINGS_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
    " labels string, score double, terms string, allowed boolean"
)


class _PhraseMatch(NamedTuple):
    first: int
    last: int
    label: str | None
    is_base: bool


class _LicenseStatement(NamedTuple):
    terms: LicenseTerms
    families: set[str]
    doubt: float = 0.5


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words can match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    base: Mapping[str, str], notices: Mapping[str, str]
) -> ahocorasick.Automaton:
    """Build an automaton that yields ``(num_words, label, is_base)``. Tags have no label."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {TAG: None, **notices, **base}.items():
        words = phrase.encode().lower().translate(PUNCTUATION_TO_SPACE).split()
        automaton.add_word(
            _join_padded_words(words), (len(words), label, phrase in base)
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> list[_PhraseMatch]:
    """Return all matches sorted by start position, longest first on ties."""
    padded_text = _join_padded_words(words)
    matches = []
    last_word = -1
    offset = 0
    for end, (num_words, label, is_base) in automaton.iter(padded_text):
        last_word = last_word + padded_text.count(" ", offset, end)
        offset = end
        matches.append(
            _PhraseMatch(last_word - num_words + 1, last_word, label, is_base)
        )
    return sorted(matches, key=lambda match: (match.first, -match.last))


def _extract_statements(
    lowered: bytes, matches: list[_PhraseMatch]
) -> Iterator[_LicenseStatement]:
    """Yield a statement per match, skipping those inside a longer phrase or an SPDX expression."""
    is_word_byte = np.frombuffer(
        lowered.translate(PUNCTUATION_TO_SPACE) + b" ", np.uint8
    ) != ord(" ")
    word_ends = np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:]) + 1
    text, offset = lowered.decode("latin-1"), 0
    for match in matches:
        if word_ends[match.last] <= offset:
            continue
        offset = word_ends[match.last]
        if match.label:
            yield _LicenseStatement(
                FAMILIES.get(match.label, LicenseTerms.UNKNOWN), {match.label}
            )
        else:
            statement, offset = _parse_spdx_tag(text, offset)
            yield statement


def _parse_spdx_tag(text: str, tag_end: int) -> tuple[_LicenseStatement, int]:
    """Parse the expression after an SPDX tag and return its statement and end offset."""
    try:
        expression = parse(text, _TAG_COLON.match(text, tag_end).end())
        return (
            _LicenseStatement(*evaluate(expression.postfix), doubt=0.0),
            expression.end,
        )
    except ValueError:
        return _LicenseStatement(LicenseTerms.UNKNOWN, {MALFORMED_TAG}), tag_end


def _scan(
    content: bytes, automaton: ahocorasick.Automaton, strictest_allowed: LicenseTerms
) -> dict[str, Any]:
    lowered = content.lower()
    words = lowered.translate(PUNCTUATION_TO_SPACE).split()
    matches = _find_matches(words, automaton)
    base_matches = [match for match in matches if match.is_base]
    base_labels = {match.label for match in base_matches}
    statements = list(_extract_statements(lowered, matches)) if matches else []
    terms = {statement.terms for statement in statements}
    strictest = max(terms - {LicenseTerms.RESERVED} or terms, default=None)
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": base_matches[0].first if base_matches else None,
        "last_word": base_matches[-1].first if base_matches else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(
            sorted(base_labels.union(*(statement.families for statement in statements)))
        ),
        "score": 1.0 - math.prod(statement.doubt for statement in statements),
        "terms": None if strictest is None else strictest.name.lower(),
        "allowed": None if strictest is None else strictest <= strictest_allowed,
    }


def scan_licenses(
    docs: DataFrame,
    strictest_allowed: LicenseTerms = LicenseTerms.PERMISSIVE,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    notice_phrases: Mapping[str, str] = NOTICE_PHRASES,
) -> DataFrame:
    """Scan the full text of each document for licence statements, without a shuffle.

    ``n_base``, ``first_word``, ``last_word`` (zero-based) and ``base_labels`` describe the base
    phrase matches. ``labels`` adds the families from other notices and SPDX tags; both lists are
    deduplicated, sorted and comma-separated. ``score`` is the confidence that the text declares a
    licence: each notice halves the uncertainty, and a well-formed tag sets the score to 1.

    ``terms`` holds the strictest terms found, and ``allowed`` compares them with
    ``strictest_allowed``. "All rights reserved" counts only when nothing else is declared, since
    many free licences begin with it. A text with no statement, including a null or empty one, gets
    empty labels, a score of 0, and nulls for the positions, ``terms`` and ``allowed``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan(batches: Batches) -> Batches:
        automaton = _build_automaton(base_phrases, notice_phrases)
        for chunk in iter_chunks(batches):
            findings = [
                {
                    "doc_id": row["doc_id"],
                    **_scan(row["content"], automaton, strictest_allowed),
                }
                for row in chunk.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(findings, schema)

    texts = docs.select(*named_columns(doc_id=ROW_KEY["doc_id"], content=TEXT_BYTES))
    return texts.mapInArrow(scan, _FINDINGS_SCHEMA)
