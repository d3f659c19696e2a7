"""Substring deduplication by recompression (based on Jeż, "Recompression", JACM 2016).

Starting from words, each pass replaces runs and pairs of symbols with new symbols. A symbol's id is a hash of its
parts, so all tasks assign the same ids without sharing a dictionary. Whether words form a symbol depends only on
those words and one word on either side, so equal windows contain the same interior symbols regardless of position.
A window's anchor is the first of these symbols to reach seven words, or the longest if none does.

Consecutive windows with the same anchor form an anchor span. Only anchor spans are shuffled, about one per six words.
A span whose anchor occurs nowhere else is unique. If all spans of an anchor are equal, the later ones are duplicates.
The few remaining spans, mostly at the edges of duplicated passages, are verified window by window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array, struct

from chubasco.llm.frames import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    document_key,
    map_texts,
    make_text_udf,
    unique_column_name,
    join_by_document_key,
    with_struct_fields,
)
from chubasco.llm.words import (
    VERBATIM,
    TokenizedTexts,
    combine_hashes,
    expand_counts,
    hash_slices,
    merge_spans,
    find_run_starts,
)
from chubasco.runtime import materialize_and_clean_up, materialize

WINDOW_WORDS = 20

# Symbols of this length rarely match by chance, and longer ones would fit inside fewer windows.
_DISTINCTIVE_ANCHOR_WORDS = 7


def recompress(
    word_hashes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, start and length of every symbol of up to `max_length` words, ordered by level, then position.

    Each boundary between symbols is ranked by a hash of its two adjacent words. Each pass merges symbols across
    boundaries whose rank is a local minimum, forming pairs. Boundaries between repeated symbols have equal rank and
    are merged together, forming runs.
    """
    symbol_ids = word_hashes
    starts = np.arange(len(word_hashes))
    ranks = combine_hashes(word_hashes[:-1], word_hashes[1:])
    levels = [(symbol_ids, starts, np.ones(len(word_hashes), np.int64))]
    while len(ranks) and len(levels[-1][0]):
        run_starts = find_run_starts(ranks)
        run_lengths = np.diff(run_starts, append=len(ranks))
        is_rising = ranks[run_starts[:-1]] < ranks[run_starts[1:]]
        is_local_min = np.append(is_rising, True) & np.append(True, ~is_rising)
        unmerged_boundaries = np.flatnonzero(np.repeat(~is_local_min, run_lengths))
        first = run_starts[is_local_min]
        num_parts = run_lengths[is_local_min] + 1

        new_ids = combine_hashes(symbol_ids[first], ~symbol_ids[first + 1])
        runs = np.flatnonzero(num_parts > 2)
        run, part = expand_counts(num_parts[runs])
        new_ids[runs] = hash_slices(
            symbol_ids[first[runs][run] + part],
            np.flatnonzero(part == 0),
            num_parts[runs],
        )
        lengths = np.append(starts, len(word_hashes))[first + num_parts] - starts[first]
        within_limit = np.flatnonzero(lengths <= max_length)
        levels.append(
            (new_ids[within_limit], starts[first[within_limit]], lengths[within_limit])
        )

        symbol_ids = symbol_ids.copy()
        symbol_ids[first] = new_ids
        retained_idx = np.append(0, unmerged_boundaries + 1)
        symbol_ids = symbol_ids[retained_idx]
        starts = starts[retained_idx]
        ranks = ranks[unmerged_boundaries]
    return tuple(np.concatenate(column) for column in zip(*levels))


def select_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all symbol ids and, for the window starting at each word, the index of its anchor among them."""
    interior_length = window - 2
    symbol_ids, starts, lengths = recompress(word_hashes, interior_length)
    # Rank by length, then id, then level and position. None of these depends on words outside the window.
    scores = (
        np.where(
            lengths < _DISTINCTIVE_ANCHOR_WORDS,
            lengths,
            np.maximum(127 - lengths, _DISTINCTIVE_ANCHOR_WORDS),
        )
        << 56
    )
    scores |= (symbol_ids >> np.uint64(40)).astype(np.int64) << 32 | np.arange(
        len(symbol_ids)
    )
    best_scores = scores[: len(word_hashes)]
    scores, starts, lengths = (
        column[len(word_hashes) :] for column in (scores, starts, lengths)
    )
    for length in range(2, interior_length + 1):
        best_scores = np.maximum(best_scores[:-1], best_scores[1:])
        symbol_idx = np.flatnonzero(lengths == length)
        np.maximum.at(best_scores, starts[symbol_idx], scores[symbol_idx])
    return symbol_ids, best_scores[1:-1] & 0xFFFFFFFF


def _extract_anchor_spans(docs: pa.RecordBatch, window: int) -> list:
    words = TokenizedTexts(docs["text"], VERBATIM)
    hashes = words.hashes()
    symbol_ids, anchor = select_anchors(hashes, window)
    row, start = expand_counts(np.maximum(words.counts - window + 1, 0))
    anchor = anchor[words.bounds[row] + start]
    run_starts = find_run_starts(anchor)
    num_windows = np.diff(run_starts, append=len(anchor))
    row = row[run_starts]
    start = start[run_starts]
    anchor = symbol_ids[anchor[run_starts]]
    content_hash = hash_slices(
        hashes, words.bounds[row] + start, num_windows + window - 1
    )
    _, inverse, counts = np.unique(
        combine_hashes(anchor, row), return_inverse=True, return_counts=True
    )
    return [
        docs["order"].take(row),
        docs["version"].take(row),
        start,
        num_windows,
        anchor,
        content_hash,
        counts[inverse] > 1,
    ]


def _windows(docs: pa.RecordBatch, window: int) -> list:
    words = TokenizedTexts(docs["text"], VERBATIM)
    start, num_windows, anchor = (
        field.to_numpy() for field in docs["stretches"].flatten().flatten()
    )
    span_idx, offset = expand_counts(num_windows)
    row = expand_counts(docs["stretches"].value_lengths().to_numpy())[0][span_idx]
    start = start[span_idx] + offset
    content_hash = hash_slices(words.hashes(), words.bounds[row] + start, window)
    seen_in_doc = np.ones(len(row), bool)
    seen_in_doc[np.unique(combine_hashes(content_hash, row), return_index=True)[1]] = (
        False
    )
    return [
        docs["order"].take(row),
        docs["version"].take(row),
        start,
        anchor[span_idx],
        content_hash,
        seen_in_doc,
    ]


def _verify_duplicate_windows(
    texts: DataFrame, anchor_spans: DataFrame, window: int
) -> DataFrame:
    """Return the `start` of each window in `anchor_spans` that duplicates an earlier window in those spans."""
    sorted_spans = sort_array(collect_set(struct("start", "windows", "anchor")))
    windows = materialize(
        map_texts(
            texts.join(
                anchor_spans.groupBy(*DOCUMENT_KEY).agg(
                    sorted_spans.alias("stretches")
                ),
                DOCUMENT_KEY,
            ),
            partial(_windows, window=window),
            "order bigint, version bigint, start int, anchor bigint, content bigint, again boolean",
        )
    )
    first_in_doc = windows.filter("NOT again")
    stats = first_in_doc.groupBy("anchor", "content").agg(
        F.min("order").alias("first"), F.max("order").alias("last")
    )
    shared_windows = first_in_doc.join(
        materialize(stats.filter("first < last").drop("last")), ["anchor", "content"]
    )
    columns = [*DOCUMENT_KEY, "start"]
    return (
        shared_windows.filter("order > first")
        .select(columns)
        .union(windows.filter("again").select(columns))
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the possibly overlapping `spans` of repeated words for each document that has any."""
    texts = docs.select(*document_key(), "text")
    anchor_spans = materialize(
        map_texts(
            texts,
            partial(_extract_anchor_spans, window=window),
            "order bigint, version bigint, start int, windows int, anchor bigint, content bigint, recurs boolean",
        )
    )
    # Partial aggregation reduces a hot anchor to one row per task. Materializing lets Spark split a skewed join.
    anchor_stats = anchor_spans.groupBy("anchor").agg(
        expr("count(*) AS times"),
        expr("min(order) AS first"),
        expr("min(content) = max(content) AS alike"),
    )
    candidates = materialize(
        anchor_spans.join(
            materialize(anchor_stats.filter("times > 1").drop("times")), "anchor"
        )
        .filter("NOT alike OR recurs OR order > first")
        .selectExpr(
            *DOCUMENT_KEY,
            "start",
            "windows",
            "anchor",
            "alike AND order > first AS certain",
        )
    )
    verified = _verify_duplicate_windows(
        texts, candidates.filter("NOT certain"), window
    ).withColumn("windows", lit(1))
    repeats = candidates.filter("certain").select(verified.columns).union(verified)
    span = struct("start", expr(f"start + windows + {window - 1} AS end"))
    return repeats.groupBy(*DOCUMENT_KEY).agg(collect_set(span).alias("spans"))


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> list:
    words = TokenizedTexts(texts, VERBATIM)
    starts, ends = (field.to_numpy().tolist() for field in repeats.flatten().flatten())
    bounds = np.cumsum(repeats.value_lengths().fill_null(0).to_numpy()).tolist()
    spans = [
        merge_spans(zip(starts[low:high], ends[low:high]))
        for low, high in zip([0, *bounds], bounds)
    ]
    deduped_texts = [
        words.without(row, doc_spans) for row, doc_spans in enumerate(spans)
    ]
    return [
        deduped_texts,
        words.counts,
        [sum(end - start for start, end in doc_spans) for doc_spans in spans],
        spans,
    ]


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each `text` every sequence of `window` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same text. Words are split on ASCII
    whitespace, and windows are compared on the original input. Two windows are considered equal if their anchors and
    fingerprints (64 bits each) match.

    Returns every row with the deduplicated `text`, the original word count `n_words`, `n_removed`, and `removed_spans`
    as half-open ranges of word indices. Existing columns with these names are overwritten. Null, empty and short
    texts are unchanged. Null ids sort last. Rows with the same id do not precede one another, so duplicate rows get
    identical results.
    """
    if window < 3:
        raise ValueError("A window needs at least three words to have an interior.")
    repeats_col = unique_column_name(docs, "repeats")
    joined_df = join_by_document_key(
        docs,
        materialize_and_clean_up(
            docs.sparkSession, lambda: _find_repeated_spans(docs, window)
        ),
        repeats_col,
    )
    remove_udf = make_text_udf(
        _remove_spans,
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}",
    )
    return with_struct_fields(
        joined_df, remove_udf("text", col(repeats_col).spans)
    ).drop(repeats_col)
