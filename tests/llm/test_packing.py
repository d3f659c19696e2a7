"""Test sequence packing: subset sums against brute force, and the round trip from text to sequences to token ids."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chubasco.llm import queries
from chubasco.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_chunks,
    plan_sequences,
    tokenize_and_chunk,
)
from chubasco.llm.tables import read_table
from chubasco.runtime import materialize, create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    with_clashing_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def _total_length(combination: Counter) -> int:
    return sum(combination.elements())


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_is_optimal(histogram, capacity):
    candidates = product(*(range(count + 1) for count in histogram.values()))
    totals = (sum(map(int.__mul__, histogram, counts)) for counts in candidates)
    solution = solve_subset_sum(sorted(histogram), histogram, capacity)
    assert solution <= Counter(histogram) and _total_length(solution) == max(
        total for total in totals if total <= capacity
    )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_uses_every_chunk_once(histogram):
    plan = [
        combination
        for combination, num_sequences in plan_sequences(histogram, 30)
        for _ in range(num_sequences)
    ]
    assert sum(plan, Counter()) == Counter(histogram) and all(
        _total_length(combination) <= 30 for combination in plan
    )


def test_plan_is_optimal_where_greedy_packing_is_not():
    assert (
        sum(
            num_sequences
            for _, num_sequences in plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)
        )
        == 2
    )


def _expected_chunks(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk_tokens = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk_tokens),
                    chunk_tokens.tobytes(),
                )
            )
    return chunks


def _sequence_count(packed_chunks: list, capacity: int) -> int:
    """Assert that the sequences have no gaps or overlaps and fit within `capacity`, then return their count."""
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@pytest.mark.parametrize("by_word", [True, False])
def test_packed_sequences_match_tokenizer_output(spark, tokenizer_file, by_word):
    rng = random.Random(10)
    edge_cases = [
        "It's",
        "'S",
        " 's",
        "e\u0301",
        " \u0301",
        "ΟΔΟΣ",
        "İ",
        "\xa0",
        "\x1c",
        "\n",
        " ",
    ]
    edge_cases += ["<|endoftext|>", "12", "…", "😀"]
    texts = ["".join(rng.choices(edge_cases, k=12)) for _ in range(200)] + [
        "a " * 63,
        "a " * 64,
        "same words",
    ] * 40
    rows = [
        *enumerate([*texts, " ".join(random_words(rng, 100_000))]),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = with_clashing_columns(documents(spark, rows), "ids", "length")
    packed_df = materialize(
        pack_chunks(tokenize_and_chunk(docs, tokenizer_file, 64, by_word=by_word), 64)
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        _expected_chunks(rows, tokenizer_file, 64),
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    assert _sequence_count(chunks, 64) == len(sequences)
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    extra_columns = "row", "serial", "number", "lane"
    chunks_df = with_clashing_columns(
        create_small_dataframe(spark, [(3,), (5,)], "length int"),
        *extra_columns,
        "offset",
    )
    assert_rows(
        pack_chunks(chunks_df, 8),
        [(3, *extra_columns, 5, 0), (5, *extra_columns, 0, 0)],
    )
    with pytest.raises(ValueError):
        pack_chunks(chunks_df, 4)


def test_handles_empty_input(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()


def test_query_sequence_count_is_within_one_percent_of_lower_bound(
    spark, medium_dir, tokenizer_file
):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    chunks = _expected_chunks(rows, tokenizer_file, 2048)
    packed_df = materialize(queries.packed_documents(spark, medium_dir))
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert _sequence_count(packed_df.collect(), 2048) <= 1.01 * math.ceil(
        sum(chunk[3] for chunk in chunks) / 2048
    )
