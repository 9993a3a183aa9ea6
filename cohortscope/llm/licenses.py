"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so by
the pigeonhole principle every occurrence contains an exact seed. Only seed hits are then verified
by bounded edit distance. This takes a single scan and no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.batches import apply_text_udf
from cohortscope.llm.frames import with_struct_fields
from cohortscope.llm.words import NON_ALPHANUMERIC, Words

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = re.compile(f"[^{SEPARATORS}]+")
NUMBER_PATTERN = re.compile("[0-9]+")
FINDING_SCHEMA = "label string, phrase string, edits int, first_word bigint, start bigint, end bigint"
SCAN_SCHEMA = f"n_words bigint, findings array<struct<{FINDING_SCHEMA}>>"


class Notice(NamedTuple):
    """A phrase that identifies a licence, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common notices. Abbreviations must match exactly, since one letter can change the licence.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("apache-2", "spdx license identifier apache 2", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd-2-clause", "bsd 2 clause license", 1),
    Notice("bsd-3-clause", "bsd 3 clause license", 1),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "cc by nd 4 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("gpl-2", "gnu general public license version 2", 3),
    Notice("gpl-3", "gnu general public license version 3", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit"),
    Notice("mit", "under the mit license", 2),
    Notice("mpl-2", "mozilla public license version 2", 3),
    Notice("public-domain", "released into the public domain", 3),
)


class Match(NamedTuple):
    """A notice match spanning word indices `first` to `last`, inclusive."""

    first: int
    last: int
    edits: int
    notice: Notice


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add columns describing the licence notices found in each document.

    Texts and phrases are normalised to single-space-separated words with A-Z lowercased, so
    punctuation and line breaks are ignored. Matches cover whole words, and numbers must match
    exactly so that a different version isn't treated as a typo. A fuzzy match is dropped if it
    overlaps one with fewer edits; exact matches are always kept.

    - `findings` lists the matches in order: `label`, `phrase`, `edits`, the `first_word` index, and
      code point offsets `start` and `end` (exclusive). All positions are zero-based.
    - `labels` holds their sorted distinct labels, and `n_words` is the text's word count.
    - `score` is the best match's fraction of unedited characters, or 0 if there is no match.

    Null and empty texts have no words and no findings. Texts are never truncated, and duplicate
    rows get the same results. Columns with these names are replaced. Empty input returns no rows.
    """
    findings = F.col("findings")
    similarities = F.transform(
        findings, lambda match: 1 - match.edits / F.length(match.phrase)
    )
    summary_cols = {
        "labels": distinct_labels(findings),
        "score": F.zeroifnull(F.array_max(similarities)),
    }
    return with_struct_fields(
        docs, apply_text_udf(NoticeFinder(notices).scan, SCAN_SCHEMA)
    ).withColumns(summary_cols)


def distinct_labels(findings: Column) -> Column:
    """Return the sorted distinct labels in `findings`."""
    return F.sort_array(F.array_distinct(findings["label"]))


class NoticeFinder:
    """Fuzzy notice matcher that finds exact seed hits and verifies them by edit distance."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("there are no notices to look for")
        normalised = (
            n._replace(phrase=_normalise_words(WORD_PATTERN.findall(n.phrase)))
            for n in notices
        )
        self._seeds = {notice: _split(notice) for notice in normalised}
        seeds = sorted(
            {seed for by_offset in self._seeds.values() for seed in by_offset.values()}
        )
        self._any_seed = "|".join(
            seed.replace(" ", f"[{SEPARATORS}]+") for seed in seeds
        )

    def scan(self, texts: pa.Array) -> dict:
        """Return the word count and findings for each text."""
        findings = [[] for _ in range(len(texts))]
        has_seed = pc.match_substring_regex(texts, self._any_seed, ignore_case=True)
        for row in pc.indices_nonzero(has_seed).to_pylist():
            findings[row] = self.find(
                texts[row].as_buffer().to_pybytes().decode(errors="replace")
            )
        return {"n_words": Words(texts, NON_ALPHANUMERIC).counts, "findings": findings}

    def find(self, text: str) -> list[tuple]:
        """Return the findings for a single text."""
        words = WORD_PATTERN.findall(text)
        word_starts = list(accumulate((len(word) + 1 for word in words), initial=0))
        normalised = _normalise_words(words)
        matches = _resolve_overlaps(
            [
                m
                for notice in self._seeds
                for m in self._verify(notice, normalised, word_starts)
            ]
        )
        spans = [word.span() for word in WORD_PATTERN.finditer(text)] if matches else []
        return [
            (notice.label, notice.phrase, edits, first, spans[first][0], spans[last][1])
            for first, last, edits, notice in matches
        ]

    def _verify(
        self, notice: Notice, normalised: str, word_starts: list[int]
    ) -> Iterator[Match]:
        for first, last in set(self._candidates(notice, normalised, word_starts)):
            edits = _bounded_edit_distance(
                notice, normalised[word_starts[first] : word_starts[last + 1] - 1]
            )
            if edits is not None:
                yield Match(first, last, edits, notice)

    def _candidates(
        self, notice: Notice, normalised: str, word_starts: list[int]
    ) -> Iterator[tuple]:
        """Yield the first and last word indices of candidate spans around each seed hit."""

        def find_words_near(position: int) -> range:
            tolerance = notice.max_edits
            return range(
                bisect_left(word_starts, position - tolerance),
                bisect_right(word_starts, position + tolerance),
            )

        for offset, seed in self._seeds[notice].items():
            position = normalised.find(seed)
            while position >= 0:
                start = position - offset
                for next_word in find_words_near(start + len(notice.phrase) + 1):
                    yield from (
                        (first, next_word - 1)
                        for first in find_words_near(start)
                        if first < next_word
                    )
                position = normalised.find(seed, position + 1)


def _normalise_words(words: list[str]) -> str:
    return " ".join(words).encode().lower().decode()


def _split(notice: Notice) -> dict[int, str]:
    """Split the notice's phrase into seeds, keyed by offset."""
    length = len(notice.phrase)
    n_seeds = notice.max_edits + 1
    if not 0 < n_seeds <= length:
        raise ValueError(f"{notice.phrase!r} can't take {notice.max_edits} edits")
    boundaries = (length * i // n_seeds for i in range(n_seeds + 1))
    return {start: notice.phrase[start:end] for start, end in pairwise(boundaries)}


def _bounded_edit_distance(notice: Notice, passage: str) -> int | None:
    """Return the edit distance, or None if it exceeds `max_edits` or the numbers differ."""
    if NUMBER_PATTERN.findall(passage) == NUMBER_PATTERN.findall(notice.phrase):
        for edits in range(
            abs(len(passage) - len(notice.phrase)), notice.max_edits + 1
        ):
            if regex.fullmatch(f"(?:{notice.phrase}){{e<={edits}}}", passage):
                return edits
    return None


def _resolve_overlaps(matches: list[Match]) -> list[Match]:
    """Drop fuzzy matches that overlap a better match, or an equally good one of the same notice."""
    accepted, matches_by_word = [], defaultdict(list)
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        word_indices = range(match.first, match.last + 1)
        overlapping = (
            other for index in word_indices for other in matches_by_word[index]
        )
        is_superseded = any(
            other.edits < match.edits or other.notice == match.notice
            for other in overlapping
        )
        if match.edits == 0 or not is_superseded:
            accepted.append(match)
            for index in word_indices:
                matches_by_word[index].append(match)
    return sorted(accepted)
