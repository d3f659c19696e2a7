"""Test language identification on synthetic languages and its held-out accuracy on the provided documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, when

from chubasco.llm import queries
from chubasco.llm.language import UNDETERMINED, fit_languages, identify_languages
from chubasco.llm.tables import in_fold, read_table
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "lang string, text string"

# One language is written in two scripts, which a single centroid would represent poorly.
SYLLABLES = [
    ("two", "ka ki ku ta ti"),
    ("two", "ка ки ку та ти"),
    ("one", "sor len mor den for"),
]


def _random_text(rng: random.Random, syllables: str, num_words: int = 60) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark):
    rng = random.Random(6)
    train_rows = [
        (lang, _random_text(rng, syllables))
        for lang, syllables in SYLLABLES
        for _ in range(150)
    ]
    train_rows += [train_rows[0]] * 300 + [
        (None, "abc"),
        ("digits", "123"),
        ("one", None),
    ]
    model = fit_languages(
        create_small_dataframe(spark, train_rows, SCHEMA), examples_per_language=100
    )
    assert set(model.languages) == {"one", "two"}

    test_rows = [
        (lang, _random_text(rng, syllables, num_words))
        for lang, syllables in SYLLABLES
        for num_words in (200, 70_000)
    ]
    test_rows += [(UNDETERMINED, text) for text in (None, "", "12 + 3 …", "12 + 3 …")]
    unknown_row = "stranger", _random_text(rng, "λα μπ ου xy")
    result_df = identify_languages(
        with_clashing_columns(
            create_small_dataframe(spark, [*test_rows, unknown_row], SCHEMA), "fields"
        ),
        model,
    )
    for row in result_df.collect():
        if row.lang == "stranger":
            assert (
                row.nearest_lang in model.languages
                and row.accepted_lang == UNDETERMINED
            )
        else:
            assert (
                row.nearest_lang == row.accepted_lang == row.lang
                and row.fields == "fields"
            )
            assert (
                row.lang_score == 0
                if row.lang == UNDETERMINED
                else 0.9 < row.lang_score <= 1
            )


@pytest.mark.parametrize("rows", [[], [(None, "some words")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    docs = create_small_dataframe(spark, rows, SCHEMA)
    expected = [(*row, UNDETERMINED, 0.0, UNDETERMINED) for row in rows]
    assert_rows(identify_languages(docs, fit_languages(docs)), expected)


def test_predicts_held_out_languages_without_label_leakage(spark, medium_dir, tmp_path):
    docs = read_table(spark, medium_dir, "documents")
    mislabeled_df = docs.withColumn(
        "lang", when(in_fold(2, 4), "xx").otherwise(col("lang"))
    )
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and "xx" not in set(predictions.lang_pred)
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98
