"""Sequence packing for tokenized documents using minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Chunks of equal length are interchangeable, so the packing is planned on a corpus-wide histogram of chunk lengths,
whose size is bounded by the sequence length. Planning cost does not grow with the corpus, and no space is wasted at
partition boundaries. Spark then numbers the chunks of each length and assigns each a sequence and offset.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from chubasco.llm.frames import (
    arrow_schema,
    broadcast_model,
    to_record_batch,
    iter_text_slices,
)
from chubasco.runtime import materialize, create_small_dataframe

MAX_SEQUENCE_LENGTH = 2048

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "length bigint, first bigint, after bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"

# Size of a text batch whose distinct words are tokenized together.
_VOCABULARY_BYTES = 2**25

# Nearly every word is a run of Latin-1 letters, optionally followed by a suffix starting with ASCII punctuation.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_LEADING_LETTERS_PATTERN = (
    rf"(?s)^(?P<letters>[{_LETTERS}]+)(?P<rest>(?:[\x00-\x40\x5B-\x60\x7B-\x7F].*)?)$"
)


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_distinct(
    texts: pa.Array, encode: Callable[[str], list[int]]
) -> tuple[pa.Array, np.ndarray]:
    """Return the token ids of each distinct text, and each input text's index into them."""
    dict_array = texts.dictionary_encode()
    encoded = (
        pa.array(list(map(encode, batch)), _TOKEN_IDS_TYPE)
        for batch in batched(dict_array.dictionary.to_pylist(), 4096)
    )
    return pa.concat_arrays(list(encoded)), dict_array.indices.to_numpy()


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word.

    Normalization and pre-tokenization cost far more than the model itself. A word's leading letters need no splitting
    and are normalized per character, so they go directly to the model. Only the suffix runs through the full pipeline.
    """
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
    }
    tokenize = tokenizer.model.tokenize
    prefixes, suffixes = pc.extract_regex(words, _LEADING_LETTERS_PATTERN).flatten()
    prefix_tokens, prefix_idx = _encode_distinct(
        prefixes.fill_null(""),
        lambda s: [t.id for t in tokenize(s.translate(char_map))],
    )
    suffix_tokens, suffix_idx = _encode_distinct(
        pc.coalesce(suffixes, words), partial(_encode, tokenizer)
    )
    parts = pa.concat_arrays([prefix_tokens, suffix_tokens]).take(
        np.column_stack([prefix_idx, len(prefix_tokens) + suffix_idx]).ravel()
    )
    return pa.LargeListArray.from_arrays(parts.offsets.to_numpy()[::2], parts.values)


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's token ids by concatenating those of its words. Each distinct word is tokenized once."""
    word_batches = [
        pc.ascii_split_whitespace(texts[part]) for part in iter_text_slices(texts)
    ]
    dict_array = pa.chunked_array(
        [part.values for part in word_batches]
    ).dictionary_encode()
    text_starts = [part.offsets.to_numpy()[1:-1] for part in word_batches]
    del word_batches
    vocabulary = _encode_words(tokenizer, dict_array.chunk(0).dictionary)
    for part, starts in zip(dict_array.chunks, text_starts, strict=True):
        word_tokens = vocabulary.take(part.indices)
        yield from np.split(
            word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[starts]
        )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(_encode(tokenizer, text.as_py()), np.uint32)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the result into chunks of at most `capacity` tokens.

    Each row has `doc_id`, a zero-based chunk index (`piece`), its `start` offset in the document, its `length`, and
    the token `ids` as little-endian unsigned 32-bit integers. Null and empty texts yield only the EOS token, and
    duplicate rows each yield their own chunks. `tokenizer_file` is read only on the submitting machine. `by_word` is
    several times faster and produces the same ids, provided the tokenizer drops whitespace and splits each run of
    letters from whatever follows it.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    schema = arrow_schema(_CHUNK_SCHEMA)
    encode = _encode_by_word if by_word else _encode_full_texts
    eos_bytes = eos_id.to_bytes(4, "little")

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for part in iter_text_slices(batch["text"], _VOCABULARY_BYTES):
            for doc_id, tokens in zip(
                batch["doc_id"][part].to_pylist(),
                encode(tokenizer_bc.value, batch["text"][part]),
            ):
                token_bytes = tokens.astype("<u4", copy=False).tobytes() + eos_bytes
                for chunk_idx, start in enumerate(range(0, len(tokens) + 1, capacity)):
                    chunk_bytes = token_bytes[4 * start : 4 * (start + capacity)]
                    yield doc_id, chunk_idx, start, len(chunk_bytes) // 4, chunk_bytes

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            (row for batch in batches for row in iter_chunks(batch)),
            math.ceil(2**20 / capacity),
        ):
            yield to_record_batch(zip(*rows), schema)

    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the chunk counts per length that best fill `capacity`, preferring long chunks. `lengths` must be sorted.

    Bit `n` of `reachable` is set if a subset of the chunks considered so far sums to `n`. Equal-length chunks are
    added in groups of 1, 2, 4 and so on (binary splitting), which can represent any count.
    """
    reachable = 1
    mask = 2 ** (capacity + 1) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        remaining = min(available[length], capacity // length)
        group_size = 1
        while group_size := min(group_size, remaining):
            history.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (chunk counts per length) and their sequence counts until `histogram` is exhausted.

    Each sequence starts with the longest remaining chunk and is filled as tightly as possible. That pattern remains
    the best fit until its chunks run out, so it is repeated as many times as they allow.
    """
    available = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = solve_subset_sum(lengths, available, capacity - longest)
        available[longest] += 1
        pattern[longest] += 1
        num_sequences = min(
            available[length] // num_chunks for length, num_chunks in pattern.items()
        )
        for length, num_chunks in pattern.items():
            available[length] -= num_chunks * num_sequences
            if not available[length]:
                lengths.remove(length)
        yield pattern, num_sequences


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield rows mapping each length's chunk numbers in [`first`, `after`) to sequences and offsets."""
    used, first_sequence = Counter(), 0
    for pattern, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, num_chunks in sorted(pattern.items(), reverse=True):
            yield length, used[length], used[
                length
            ] + num_chunks * num_sequences, num_chunks, first_sequence, offset
            used[length] += num_chunks * num_sequences
            offset += length * num_chunks
        first_sequence += num_sequences


def _number_chunks_by_length(
    chunks: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Assign a consecutive `number` to the chunks of each length, salting frequent lengths by `lane` to avoid skew."""
    spark = chunks.sparkSession
    rows_per_salt = max(
        100,
        sum(histogram.values())
        // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    salt_counts = [
        (length, math.ceil(count / rows_per_salt))
        for length, count in histogram.items()
    ]
    salted = chunks.join(
        broadcast(
            create_small_dataframe(spark, salt_counts, "length bigint, lanes bigint")
        ),
        "length",
    )
    salted = salted.withColumn("lane", expr("pmod(xxhash64(serial), lanes)"))
    # Small enough to broadcast: at most one salted key per length, plus four per shuffle partition.
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - col(
        "count"
    )
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", offset.alias("ahead"))
    )
    local_idx = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    return salted.join(broadcast(salt_offsets), ["length", "lane"]).withColumn(
        "number", col("ahead") + local_idx
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` (consecutive from 0) and `offset`, replacing existing columns of those names.

    Each `length` must be between 1 and `capacity`. Duplicate rows are packed as separate chunks.
    """
    rows = chunks.select(col("length").cast("bigint"), struct("*").alias("row"))
    materialized = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length between 1 and {capacity}.")
    placements = broadcast(
        create_small_dataframe(
            chunks.sparkSession,
            _plan_placements(histogram, capacity),
            _PLACEMENT_SCHEMA,
        )
    )
    assigned = (
        _number_chunks_by_length(materialized, histogram)
        .join(placements, "length")
        .filter("number >= first AND number < after")
    )
    row = col("row").withField(
        "sequence_id", expr("first_sequence + (number - first) div per_sequence")
    )
    row = row.withField(
        "offset", expr("first_offset + (number - first) % per_sequence * length")
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token `ids` and the `doc_ids` and `offsets` of its chunks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids_sql = "aggregate(pieces.ids, X'', (joined, own) -> concat(joined, own)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.selectExpr(
        "sequence_id", ids_sql, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
