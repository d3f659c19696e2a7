"""Single-pass, shuffle-free prefilter for documents that may share a word window (n-gram) with a set of items.

Item windows are stored in a Bloom filter of bounded size. There are no false negatives. The false positive rate
rises as the number of windows grows beyond the number of filter cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_set, count, lit, pmod

from chubasco.llm.frames import map_texts, make_text_udf
from chubasco.llm.words import (
    NORMALISED,
    TokenizedTexts,
    expand_counts,
    hash_slices,
    mix64,
)
from chubasco.runtime import materialize_observed, scratch_scope

# Each cell is 64 bits, which caps the filter at 64 MB.
MAX_BLOOM_CELLS = 2**23

_BITS_PER_WINDOW = 8


def _bloom_bit_masks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the bit mask that each fingerprint sets in its cell."""
    hashes = mix64(fingerprints)
    bit_positions = (
        hashes >> np.uint64(6 * i) & np.uint64(63) for i in range(_BITS_PER_WINDOW)
    )
    return reduce(
        np.bitwise_or, (np.uint64(1) << position for position in bit_positions)
    )


def _fingerprint_item_windows(items: pa.RecordBatch, window: int) -> list:
    words = TokenizedTexts(items["text"], NORMALISED)
    sizes = np.clip(words.counts, 1, window)
    row, start = expand_counts(words.counts - sizes + 1)
    fingerprints = hash_slices(words.hashes(), words.bounds[row] + start, sizes[row])
    return [sizes[row], fingerprints, _bloom_bit_masks(fingerprints)]


def _probe_bloom_filter(
    texts: pa.Array, cells: Broadcast, sizes: Sequence[int]
) -> list:
    words = TokenizedTexts(texts, NORMALISED)
    is_candidate = np.zeros(len(texts), bool)
    hashes = words.hashes()
    for size in sizes:
        row, start = expand_counts(np.maximum(words.counts - size + 1, 0))
        fingerprints = hash_slices(hashes, words.bounds[row] + start, size)
        missing_bits = (
            _bloom_bit_masks(fingerprints)
            & ~cells.value[fingerprints.view(np.int64) % len(cells.value)]
        )
        is_candidate[row[missing_bits == 0]] = True
    return [is_candidate]


def filter_candidate_documents(
    docs: DataFrame, items: DataFrame, window: int, max_cells: int = MAX_BLOOM_CELLS
) -> DataFrame:
    """Return the rows whose `text` contains `window` consecutive words of an item, or all of a shorter item.

    The result may include false positives. Words are normalised as in decontamination. Null or empty texts and items
    never match.
    """
    with scratch_scope():
        windows = map_texts(
            items,
            partial(_fingerprint_item_windows, window=window),
            "size bigint, print bigint, bits bigint",
        )
        windows, metrics = materialize_observed(
            windows, windows=count("*"), sizes=collect_set("size")
        )
        cells = np.zeros(min(2 * metrics["windows"] + 1, max_cells), np.uint64)
        by_cell = windows.groupBy(pmod("print", lit(len(cells))).alias("cell"))
        cell_masks = by_cell.agg(bit_or("bits").alias("bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    probe = partial(
        _probe_bloom_filter,
        cells=docs.sparkSession.sparkContext.broadcast(cells),
        sizes=list(metrics["sizes"]),
    )
    return docs.filter(make_text_udf(probe, "passes boolean")("text").passes)
