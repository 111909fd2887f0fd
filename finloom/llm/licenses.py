"""Detect license notices and SPDX tags in documents."""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import ahocorasick
from pyspark.sql import DataFrame

from finloom.llm.columns import text_bytes
from finloom.llm.license_expressions import (
    RESTRICTION_SCORES,
    UNKNOWN,
    ExpressionError,
    evaluate,
    to_postfix,
)
from finloom.llm.ragged import Ragged
from finloom.llm.tasks import derive_columns, cache_per_worker
from finloom.llm.words import PUNCTUATION_TABLE

# Maps each license notice phrase to its license family.
COMMON_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = COMMON_NOTICES | {
    "mit licence": "mit",
    "permission is hereby granted, free of charge": "mit",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "cc by-sa": "cc-by-sa",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "cc by-nd": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "cc by-nc": "cc-by-nc",
    "cc0 1.0": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "SPDX-License-Identifier"
WORD = re.compile(rb"[^ ]+")
# Captures the rest of the line after a tag, stopping at anything invalid in an expression, such as a comment terminator.
EXPRESSION = re.compile(
    rb"""[ \t:="']*((?:[ \t()]|[A-Za-z0-9](?:[A-Za-z0-9.+:]|-(?!-))*+)*+)"""
)
FINDINGS_SCHEMA = """
    n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, expressions array<string>,
    labels array<string>, score double"""


def _normalize_word_spacing(text: bytes) -> tuple[str, int]:
    """Return the words joined and padded with single spaces (one character per byte), and the word count."""
    words = text.translate(PUNCTUATION_TABLE).split()
    return b" ".join([b"", *words, b""]).decode("latin-1"), len(words)


class LicenseScanner:
    """Matches the SPDX tag and all notice phrases in a single pass using an Aho-Corasick automaton."""

    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            pattern, n_phrase_words = _normalize_word_spacing(phrase.encode())
            self._automaton.add_word(pattern, (n_phrase_words, phrase, label))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """Scan one text and return a tuple matching ``FINDINGS_SCHEMA``."""
        normalized, n_words = _normalize_word_spacing(text)
        notices = []
        tag_ends = []
        labels = set()
        scores = [0.0]
        prev_end = word_offset = 0
        for end, (n_phrase_words, phrase, label) in self._automaton.iter(normalized):
            word_offset += normalized.count(" ", prev_end, end)
            if label is None:
                tag_ends.append(word_offset)
            else:
                notices.append((word_offset - n_phrase_words, phrase, label))
                labels.add(label)
                # Of matches ending at the same position, score only the first: it is the longest and most specific.
                if end > prev_end:
                    scores.append(
                        RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN])
                    )
            prev_end = end

        expressions = sorted(set(self._expressions(text, tag_ends))) if tag_ends else []
        for expression in expressions:
            try:
                score, families = evaluate(to_postfix(expression))
            except ExpressionError:
                score, families = RESTRICTION_SCORES[UNKNOWN], {UNKNOWN}
            scores.append(score)
            labels |= families
        return n_words, sorted(notices), expressions, sorted(labels), max(scores)

    @staticmethod
    def _expressions(text: bytes, tag_ends: Sequence[int]) -> Iterator[str]:
        """Yield the expression after each SPDX tag, given the word offsets at which the tags end."""
        words = WORD.finditer(text.translate(PUNCTUATION_TABLE))
        n_consumed = 0
        for tag_end in tag_ends:
            last_word = next(islice(words, tag_end - n_consumed - 1, None))
            n_consumed = tag_end
            yield EXPRESSION.match(text, last_word.end())[1].decode().strip()


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Extract license information from each document without a shuffle.

    - ``n_words``: word count, splitting on non-alphanumeric ASCII characters;
    - ``notices``: all case-insensitive, whole-word matches of the notice phrases, with their positions;
    - ``expressions``: the expressions following ``SPDX-License-Identifier`` tags;
    - ``labels``: sorted license families found in notices or expressions;
    - ``score``: the highest restriction score of any notice or expression, from 0 to 1.

    Texts with no matches, including null or empty ones, get empty lists and a score of 0. An expression that
    is malformed or names an unlisted license is labeled ``unknown``.
    """
    get_scanner = cache_per_worker(docs.sparkSession, dict(notices), LicenseScanner)

    def scan_batch(texts: Ragged) -> list:
        return list(zip(*map(get_scanner().scan, texts.to_binary().to_pylist())))

    return derive_columns(docs, text_bytes(), keep, FINDINGS_SCHEMA, scan_batch)
