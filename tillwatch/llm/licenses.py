"""Licence scanning: find notice phrases and SPDX tags in a single Aho-Corasick pass over each text's words."""

import re
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from tillwatch.llm.corpus import map_texts
from tillwatch.llm.license_expressions import (
    RESTRICTION_SCORES,
    UNKNOWN,
    MalformedExpression,
    evaluate,
)
from tillwatch.schema import DOUBLE, LONG, STRING, layout

# Licence notice phrases mapped to their licence families.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = BASE_PHRASES | {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "into the public domain": "public-domain",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

_SPDX_TAG = "spdx license identifier"
# Matches the colon and expression after a tag, up to the end of the line or comment.
_SPDX_VALUE_RE = re.compile(rb"[ \t]*:((?:(?!-->)[\w.+:() \t-])*)")
# Words are runs of digits, letters and non-ASCII bytes; all other bytes become spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SCAN_SCHEMA = layout(
    n_words=LONG,
    findings=ArrayType(
        layout(
            word=LONG, kind=STRING, text=STRING, labels=ArrayType(STRING), score=DOUBLE
        )
    ),
)


def _join_padded_words(words: list[bytes]) -> str:
    """Join the words with spaces, pad both ends, and decode as Latin-1 so each byte maps to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*phrases, _SPDX_TAG]:
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        if not words:
            raise ValueError(f"the phrase {phrase!r} has no words")
        automaton.add_word(_join_padded_words(words), (phrase, len(words)))
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[str, int, int]]:
    """Yield each matched phrase with the indices of its first and last word."""
    words_seen = offset = 0
    for end, (phrase, n_words) in automaton.iter(padded_text):
        words_seen += padded_text.count(" ", offset, end)
        offset = end
        yield phrase, words_seen - n_words, words_seen - 1


def _parse_spdx_tag(word_index: int, value: bytes) -> tuple:
    expression = value.decode().strip(" \t.")
    try:
        labels, restriction = evaluate(expression)
    except MalformedExpression:
        labels, restriction = {UNKNOWN}, RESTRICTION_SCORES[UNKNOWN]
    return word_index, "tag", expression, sorted(labels), restriction


def _scan_texts(
    automaton: ahocorasick.Automaton, phrases: Mapping[str, str], texts: pa.Array
) -> pa.Array:
    results = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        findings = []
        word_ends = []
        for phrase, first, last in _find_phrase_matches(
            automaton, _join_padded_words(words)
        ):
            if phrase != _SPDX_TAG:
                label = phrases[phrase]
                findings.append(
                    (
                        first,
                        "notice",
                        phrase,
                        [label],
                        RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN]),
                    )
                )
                continue
            word_ends = word_ends or [
                word.end() for word in re.finditer(rb"[^ ]+", normalized)
            ]
            if value_match := _SPDX_VALUE_RE.match(text, word_ends[last]):
                findings.append(_parse_spdx_tag(first, value_match[1]))
        results.append((len(words), sorted(findings)))
    return pa.array(results, to_arrow_type(_SCAN_SCHEMA))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Scan `docs` (doc_id, text) for licences, returning one row per input row without a shuffle.

    `findings` lists every phrase match (kind `notice`) and every `SPDX-License-Identifier:` with its evaluated
    expression (kind `tag`), ordered by starting word. Overlapping matches are all reported.
    `labels` holds their sorted licence families, and `score` is their highest restriction score, from 0
    (nothing found) to 1 (no reuse). An expression that cannot be parsed is labelled `unknown`.

    Null texts are treated as empty, null ids are preserved, duplicate rows are each scanned, and other columns are
    ignored. Texts are never truncated, and empty input produces empty output.
    """
    scan = map_texts(
        partial(_scan_texts, _build_automaton(phrases), dict(phrases)),
        _SCAN_SCHEMA,
        "text",
    )
    return docs.select("doc_id", scan.alias("scan")).select(
        "doc_id",
        "scan.n_words",
        "scan.findings",
        F.sort_array(F.array_distinct(F.flatten("scan.findings.labels"))).alias(
            "labels"
        ),
        F.coalesce(F.array_max("scan.findings.score"), F.lit(0.0)).alias("score"),
    )
