"""Detection and removal of benchmark contamination in training documents.

A generalised suffix automaton is built from the benchmark items' normalised words. Each document's
words are streamed through it to find the longest benchmark match ending at each word. The corpus is
scanned map-side and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import GOLDEN_GAMMA
from cohortscope.llm.batches import apply_text_udf
from cohortscope.llm.frames import let, unique_column_name, with_struct_fields
from cohortscope.llm.suffix_automaton import NO_STATE, SuffixAutomaton
from cohortscope.llm.words import NON_ALPHANUMERIC, Words
from cohortscope.operators.ordering import with_running_totals
from cohortscope.runtime import materialize

SPANS_SCHEMA = "array<struct<start_word bigint, end_word bigint, start_byte bigint, end_byte bigint>>"
MATCHES_SCHEMA = f"n_words bigint, longest_match bigint, item_ids array<string>, spans {SPANS_SCHEMA}"
PAIR_SLOTS_PER_WORD = 16


class Span(NamedTuple):
    """A range of a document in word and UTF-8 byte offsets, zero-based and end-exclusive."""

    start_word: int
    end_word: int
    start_byte: int
    end_byte: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    max_bytes_per_pass: int = 8 * 1024**2,
) -> DataFrame:
    """Annotate each document with its overlap with the `item_id, text` rows of `benchmark`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A word is a
    hit if it is part of a match of `window` consecutive item words, or of an entire shorter item.

    - `n_words` and `n_hit` count all words and hits, and `spans` lists the contiguous hit ranges.
    - `item_ids` lists the matched items as sorted strings; `longest_match` is the length of the
      longest match with one of them, in words, or 0.
    - `contaminated` is true if there are hits and they make up at least `max_hit_percent` of words.
    - `clean_text` is the text with the spans removed.

    Null and empty texts have no words and are unchanged. An item with a null id still matches but
    is omitted from `item_ids`; duplicate items count once. Texts are searched in full, and
    duplicate rows get the same result. Existing columns with these names are replaced. Empty `docs`
    produces no rows, and an empty benchmark produces no hits.

    An automaton holds at most `max_bytes_per_pass` of item text plus one item. A larger benchmark
    takes several passes over the documents, with the same result.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    matches_col = unique_column_name(docs, "_found")
    for pass_index, items in enumerate(_item_batches(benchmark, max_bytes_per_pass)):
        matches = apply_text_udf(BenchmarkIndex(items, window).search, MATCHES_SCHEMA)
        if pass_index > 0:
            docs = materialize(docs)
            matches = _merge_matches(F.col(matches_col), matches)
        docs = docs.withColumn(matches_col, matches)
    zero = F.lit(0).cast("bigint")
    n_hit = F.aggregate(
        "spans", zero, lambda total, span: total + span.end_word - span.start_word
    )
    derived_cols = {
        "n_hit": n_hit,
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= max_hit_percent * F.col("n_words")),
        "clean_text": _remove_spans(F.col("text").cast("string"), F.col("spans")),
    }
    return (
        with_struct_fields(docs, F.col(matches_col))
        .drop(matches_col)
        .withColumns(derived_cols)
    )


class BenchmarkIndex:
    """A suffix automaton over benchmark items, with the states that complete a window match."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = words.spelled().dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_numpy()
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._automaton = SuffixAutomaton(sequences)
        self._window = window
        self._items = self._items_by_state(items["item_id"].to_pylist(), sequences)
        self._next_window = self._automaton.nearest(self._items)

        # Prefilter tables for `_stretches`. The last entry represents all out-of-vocabulary words.
        self._shortest_window = np.full(
            len(self._vocabulary) + 1, np.iinfo(np.int32).max
        )
        np.minimum.at(
            self._shortest_window, tokens, words.counts.clip(max=window)[words.texts()]
        )
        self._pair_bits = (PAIR_SLOTS_PER_WORD * len(tokens) + 1).bit_length()
        self._known_pairs = np.zeros(2**self._pair_bits, bool)
        self._known_pairs[self._pair_slots(tokens)] = True

    def search(self, texts: pa.Array) -> dict:
        """Search each text for benchmark matches and return the fields of `MATCHES_SCHEMA`."""
        words = Words(texts, NON_ALPHANUMERIC)
        vocab_indices = pc.index_in(words.spelled(), value_set=self._vocabulary)
        tokens = pc.fill_null(vocab_indices, len(self._vocabulary)).to_numpy()
        longest = np.zeros(len(texts), np.int64)
        states = defaultdict(set)
        spans = defaultdict(list)
        for text_index, start, end in self._stretches(tokens, words.bounds):
            first_word = words.bounds[text_index]
            first_byte = words.offsets[text_index]
            for stop, state, match_length in self._windows(
                tokens[start:end].tolist(), start
            ):
                begin = stop - min(self._automaton.length[state], self._window)
                byte_range = (
                    words.starts[begin] - first_byte,
                    words.ends[stop - 1] - first_byte,
                )
                spans[text_index].append(
                    Span(begin - first_word, stop - first_word, *byte_range)
                )
                states[text_index].add(state)
                longest[text_index] = max(longest[text_index], match_length)
        rows = range(len(texts))
        return {
            "n_words": words.counts,
            "longest_match": longest,
            "item_ids": [
                sorted(set().union(*map(self._items.get, states[row]))) for row in rows
            ],
            "spans": [merge_spans(spans[row]) for row in rows],
        }

    def _items_by_state(
        self, item_ids: list, sequences: list[list[int]]
    ) -> dict[int, set[str]]:
        window_state = self._automaton.nearest(
            self._automaton.states_of_length(self._window)
        )
        ids_by_state = defaultdict(set)
        for item_id, sequence in zip(item_ids, sequences):
            for state, match_length in self._automaton.walk(sequence):
                if match_length >= self._window:
                    ids_by_state[window_state[state]].add(item_id)
                elif match_length == len(sequence):
                    ids_by_state[state].add(item_id)
        # Adjacent windows usually match the same items, so intern the sets to store each once.
        interned = {}
        non_null_ids = (
            (state, frozenset(ids - {None})) for state, ids in ids_by_state.items()
        )
        return {state: interned.setdefault(ids, ids) for state, ids in non_null_ids}

    def _windows(self, tokens: list[int], start: int) -> Iterator[tuple[int, int, int]]:
        """Yield each matched window's end, its state and the longest match length ending there."""
        automaton = self._automaton
        for stop, (state, match_length) in enumerate(automaton.walk(tokens), start + 1):
            while (state := self._next_window[state]) != NO_STATE:
                if match_length >= min(automaton.length[state], self._window):
                    yield stop, state, match_length
                state = automaton.link[state]

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Return the text index, start and end of each token segment long enough to hold a window.

        No match can span a bigram that occurs in no item. Finding these boundaries for the whole
        batch in one vectorised pass lets the automaton skip nearly all clean text.
        """
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~self._known_pairs[self._pair_slots(tokens)]
        is_boundary[:-1] |= tokens == len(self._vocabulary)
        is_boundary[bounds] = True
        splits = np.flatnonzero(is_boundary)
        may_match = np.diff(splits) >= np.minimum.reduceat(
            self._shortest_window[tokens], splits[:-1]
        )
        starts = splits[:-1][may_match]
        ends = splits[1:][may_match]
        text_indices = np.searchsorted(bounds, starts, side="right") - 1
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())

    def _pair_slots(self, tokens: np.ndarray) -> np.ndarray:
        ids = tokens.astype(np.uint64)
        return (
            (ids[:-1] << 32 | ids[1:]) * GOLDEN_GAMMA >> (64 - self._pair_bits)
        ).view(np.int64)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for span in sorted(spans):
        if not merged or span.start_word > merged[-1].end_word:
            merged.append(span)
        elif span.end_word > merged[-1].end_word:
            merged[-1] = merged[-1]._replace(
                end_word=span.end_word, end_byte=span.end_byte
            )
    return merged


def _item_batches(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more batches, split by cumulative byte size."""
    items = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    items = items.filter(F.col("text") != "").distinct().withColumn("size", size)
    total_bytes = items.agg(F.zeroifnull(F.sum("size"))).first()[0]
    if total_bytes <= max_bytes:
        yield items.toArrow()
        return
    indexed = with_running_totals(items, ["item_id", "text"], [], ["size"])
    for start in range(0, total_bytes, max_bytes):
        batch = indexed.filter(
            F.col("size_before").between(start, start + max_bytes - 1)
        ).toArrow()
        if batch.num_rows:
            yield batch


def _merge_matches(previous: Column, current: Column) -> Column:
    @F.arrow_udf(SPANS_SCHEMA)
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        rows = ([Span(**span) for span in row] for row in spans.to_pylist())
        return pa.array(map(merge_spans, rows), spans.type)

    return F.struct(
        previous.n_words.alias("n_words"),
        F.greatest(previous.longest_match, current.longest_match).alias(
            "longest_match"
        ),
        F.sort_array(F.array_union(previous.item_ids, current.item_ids)).alias(
            "item_ids"
        ),
        merge_spans_udf(F.concat(previous.spans, current.spans)).alias("spans"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(encoded: Column) -> Column:
        starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start_byte"], F.length(encoded).cast("bigint"))
        return F.zip_with(
            starts, ends, lambda start, end: encoded.substr(start + 1, end - start)
        )

    clean_text = F.array_join(
        let(text.cast("binary"), extract_gaps).cast("array<string>"), ""
    )
    return F.when(F.size(spans) > 0, clean_text).otherwise(text)
