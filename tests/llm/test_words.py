"""Test vectorized word tokenization and hashing against a regex reference implementation."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chubasco.llm.frames import iter_text_slices
from chubasco.llm.words import NORMALISED, VERBATIM, TokenizedTexts
from tests.llm.corpora import normalised_words, verbatim_words

TEXTS = st.lists(
    st.none() | st.text("aaaaaaaaaAÉé\0.7 \n\xa0", max_size=60), max_size=6
)


@settings(deadline=None)
@given(
    TEXTS, st.sampled_from([(VERBATIM, verbatim_words), (NORMALISED, normalised_words)])
)
def test_tokenization_matches_regex_and_hashes_are_unique_per_word(texts, mode):
    translation_table, reference_split = mode
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), translation_table)
    words_by_doc = [
        tokenized.between(start, end)
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert [[word.decode() for word in words] for words in words_by_doc] == [
        reference_split(text) for text in texts
    ]
    pairs = set(
        zip(
            (word for words in words_by_doc for word in words),
            tokenized.hashes().tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    array = pa.array(texts, pa.string())
    assert [
        text
        for text_slice in iter_text_slices(array, 600)
        for text in array[text_slice].to_pylist()
    ] == texts


def test_removing_spans_preserves_formatting_of_remaining_text():
    tokenized = TokenizedTexts(
        pa.array(["first", " One two,\nthree  four\tfive"]), VERBATIM
    )
    assert tokenized.without(1, [(0, 1), (3, 4)]) == b" two,\nthree  five"
