"""Finding and cutting benchmark passages with a generalised suffix automaton of the benchmark's items.

Documents stream through the automaton word by word, which tracks the longest match that ends at each. The corpus
is read once and never shuffled, unless the benchmark is too large for one automaton. Then it is read twice and
joined once, however many automata there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from chubasco.llm.frames import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    broadcast_model,
    document_key,
    make_text_udf,
    unique_column_name,
    join_by_document_key,
    with_struct_fields,
)
from chubasco.llm.sieve import filter_candidate_documents
from chubasco.llm.words import NORMALISED, TokenizedTexts, combine_hashes, merge_spans
from chubasco.runtime import materialize_and_clean_up, materialize

WINDOW_WORDS = 13
COVERAGE_THRESHOLD = 0.05

_FINDINGS_TYPE = f"array<struct<hit_spans: {SPANS_TYPE}, items: array<string>, longest_match: bigint>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, items array<string>, longest_match long, clean_text string"


class SuffixAutomaton:
    """The automaton that accepts every run of consecutive words of any of some texts."""

    def __init__(self, texts: Iterable[list[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for words in texts:
            reduce(self._extend, words, 0)

    def _add_state(self, moves: dict[bytes, int], link: int, length: int) -> int:
        self.moves.append(moves)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _follow_exactly(self, state: int, word: bytes) -> int:
        """The state whose longest run is that of `state` plus `word`, split off from a longer one if need be."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        shorter = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = shorter
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = shorter
            state = self.links[state]
        return shorter

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._follow_exactly(state, word)
        added = self._add_state({}, 0, self.lengths[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = added
            state = self.links[state]
        if state >= 0:
            self.links[added] = self._follow_exactly(state, word)
        return added

    def stream(
        self, words: Iterable[bytes], most: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest known run, of `most` words at most, that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                length = min(length + 1, most)
                if length == self.lengths[self.links[state]]:
                    state = self.links[state]
            yield state, length


class _BenchmarkIndex:
    """The automaton of some items, with the states at which their windows end."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"].combine_chunks(), NORMALISED)
        texts = [
            words.between(start, end)
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._automaton = automaton = SuffixAutomaton(texts)
        self._shortest = min([window, *filter(None, map(len, texts))])

        self._windows: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for item, text in zip(items["item"].to_pylist(), texts):
            size = min(window, len(text))
            for state, length in automaton.stream(text, size):
                if length == size:
                    self._windows[state].add((size, item))
        # For each state, the nearest one along its suffix links at which a window ends; 0 if there is none.
        self._nearest = [0] * len(automaton.links)
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            self._nearest[state] = (
                state
                if state in self._windows
                else self._nearest[automaton.links[state]]
            )

        hashes = words.hashes()
        self._seen = np.zeros(2 ** (len(hashes).bit_length() + 5), bool)
        self._seen[
            self._slots(
                np.concatenate([hashes, combine_hashes(hashes[:-1], hashes[1:])])
            )
        ] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._seen) - 1)

    def _passages(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """The row, start and end of the passages worth streaming. No match spans a word pair that no item has."""
        hashes = words.hashes()
        breaks = np.ones(len(hashes) + 1, bool)
        breaks[1:-1] = ~self._seen[self._slots(combine_hashes(hashes[:-1], hashes[1:]))]
        breaks[words.bounds] = True
        edges = np.flatnonzero(breaks)
        sizes = np.diff(edges)
        long = np.flatnonzero(sizes >= self._shortest)
        long = long[(sizes[long] > 1) | self._seen[self._slots(hashes[edges[long]])]]
        rows = np.searchsorted(words.bounds, edges[long], "right") - 1
        return zip(rows.tolist(), edges[long].tolist(), edges[long + 1].tolist())

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, tuple[int, int], str, int]]:
        """Every occurrence of a window: the text's row, the span, the item, and the length of the match so far."""
        for row, start, end in self._passages(words):
            matches = self._automaton.stream(words.between(start, end))
            for after, (state, length) in enumerate(
                matches, start - int(words.bounds[row]) + 1
            ):
                while state := self._nearest[state]:
                    for size, item in self._windows[state]:
                        if size <= length:
                            yield row, (after - size, after), item, length
                    state = self._automaton.links[state]


def _scan_texts(texts: pa.Array, earlier: pa.Array, benchmark: Broadcast) -> list:
    words = TokenizedTexts(texts, NORMALISED)
    spans = [set() for _ in words.texts]
    items = [set() for _ in words.texts]
    longest = [0] * len(texts)
    for row, span, item, length in benchmark.value.occurrences(words):
        spans[row].add(span)
        items[row].add(item)
        longest[row] = max(longest[row], length)
    for row, findings in enumerate(earlier.to_pylist()):
        for found in findings or ():
            spans[row].update(
                (span["start"], span["end"]) for span in found["hit_spans"]
            )
            items[row].update(found["items"])
            longest[row] = max(longest[row], found["longest_match"])
    merged = [merge_spans(own) for own in spans]
    hits = [sum(end - start for start, end in own) for own in merged]
    cut = [words.without(row, own) if own else None for row, own in enumerate(merged)]
    return [
        words.counts,
        hits,
        merged,
        [sorted(own - {None}) for own in items],
        longest,
        cut,
    ]


def _build_scan_column(benchmark: Broadcast, earlier: Column) -> Column:
    return make_text_udf(partial(_scan_texts, benchmark=benchmark), _RESULT_SCHEMA)(
        "text", earlier.cast(_FINDINGS_TYPE)
    )


def _broadcast_benchmark(items: DataFrame, part: int, window: int) -> Broadcast:
    return broadcast_model(
        items.sparkSession,
        _BenchmarkIndex(items.filter(col("part") == part).toArrow(), window),
    )


def _find_benchmark_matches(
    docs: DataFrame, items: DataFrame, parts: range, window: int
) -> DataFrame:
    """What the automata of `parts` have `found` under each document key. They read only the texts that may be hit."""
    texts = materialize(
        filter_candidate_documents(docs.select(*document_key(), "text"), items, window)
    )
    found = []
    kept = struct("found.hit_spans", "found.items", "found.longest_match").alias(
        "found"
    )
    for part in parts:
        benchmark = _broadcast_benchmark(items, part, window)
        scanned = texts.select(
            *DOCUMENT_KEY, _build_scan_column(benchmark, lit(None)).alias("found")
        )
        found.append(
            materialize(scanned.filter("found.n_hit > 0").select(*DOCUMENT_KEY, kept))
        )
        benchmark.destroy()
    return (
        reduce(DataFrame.union, found)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("found").alias("found"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage: float = COVERAGE_THRESHOLD,
    automaton_bytes: int = 2**21,
) -> DataFrame:
    """Every row of `docs` with the passages that its `text` shares with `benchmark`, a table of `item_id` and `text`.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case. A word is hit if it
    lies in an occurrence of `window` consecutive words of an item, or of a whole shorter item. The new columns, which
    replace any of the same names, are `n_words`, `n_hit`, `hit_spans` as half-open ranges of word numbers, the sorted
    ids of the `items` as text, the `longest_match` in words, `clean_text` without the spans, and `contaminated`, true
    if the hits are at least `coverage` of the words.

    Null and empty texts and items have no words and match nothing. An item without an id hits but is not listed.
    Repeated rows get equal results. An automaton takes about `automaton_bytes` of item text at most; a larger
    benchmark is dealt to several, with the same results.
    """
    items = (
        benchmark.selectExpr("string(item_id) AS item", "text")
        .filter("text != ''")
        .distinct()
    )
    parts = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / automaton_bytes
        ),
    )
    items = items.withColumn("part", pmod(xxhash64("item", "text"), lit(parts)))

    name = unique_column_name(docs, "earlier")
    earlier = lit(None)
    if parts > 1:
        found = materialize_and_clean_up(
            docs.sparkSession,
            partial(
                _find_benchmark_matches,
                docs,
                items.filter("part > 0"),
                range(1, parts),
                window,
            ),
        )
        # The findings grow with the corpus, and compress so well that their files would pass for small.
        docs = join_by_document_key(docs, found.hint("merge"), name)
        earlier = col(name).found
    verdict = {
        "clean_text": coalesce("clean_text", "text"),
        "contaminated": when(
            col("n_hit") > 0, col("n_hit") / col("n_words") >= coverage
        ).otherwise(False),
    }
    return (
        with_struct_fields(
            docs, _build_scan_column(_broadcast_benchmark(items, 0, window), earlier)
        )
        .withColumns(verdict)
        .drop(name)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage: float = COVERAGE_THRESHOLD,
) -> DataFrame:
    """`docs` without its contaminated rows, and with the hit spans cut from the `text` of the others."""
    found = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")),
        benchmark,
        window,
        coverage,
    )
    cleaned = col("row").withField("text", col("clean_text"))
    return found.filter("NOT contaminated").select(cleaned.alias("row")).select("row.*")
