"""Test toxicity lexicon matching and training. The toxic terms and their obfuscations are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col, when

from chubasco.llm import queries
from chubasco.llm.tables import in_fold, read_table
from chubasco.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns

LEXICON = Lexicon({"idiot*": 40, "trash": 30, "shut up": 20, "sos": 10}, bias=-4)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def _expected_score(weight: float, num_words: int) -> float:
    return 1 / (1 + math.exp(4 - weight / math.sqrt(num_words + 20)))


def test_matches_obfuscated_terms_and_normalises_score_by_length(spark):
    cases = {
        "You IDIOTS!": _expected_score(40, 2),
        "1d10t": _expected_score(40, 1),
        "\u0456d\u0456\u043et": _expected_score(40, 1),
        "\uff49\uff44i\u200bot": _expected_score(40, 1),
        "tr@$h, trash": _expected_score(60, 2),
        "Shut\n up": _expected_score(20, 2),
        "a trash can": _expected_score(0, 3),
        "trash can, you trash": _expected_score(30, 4),
        "trashy nonidiot 505": _expected_score(0, 2),
        "word " * 150_000 + "idiot": _expected_score(40, 150_001),
    }
    rows = [*enumerate(cases), *EDGE_CASE_DOCUMENTS]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, rows), "fields", "toxicity"), LEXICON
    )
    expected = [
        (doc_id, "fields", cases.get(text, _expected_score(0, 0)))
        for doc_id, text in rows
    ]
    assert_rows(scored_df.select("doc_id", "fields", "toxicity"), expected)
    assert scored_df.where("doc_id = 0").first().toxic_terms == ["idiot*"]


def test_learned_stems_match_unseen_forms_without_overfitting_to_duplicates(spark):
    rng = random.Random(4)

    def generate_text(num_toxic_words: int) -> str:
        words = ["".join(rng.choices("bdkmnaeou", k=6)) for _ in range(80)]
        return " ".join(
            f"grux{word}" if position < num_toxic_words else word
            for position, word in enumerate(words)
        )

    duplicate_text = generate_text(3)
    rows = [(n, generate_text(3 * (n % 8 == 0))) for n in range(400)] + [
        (n, duplicate_text) for n in range(400, 2000, 8)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (901, None),
        (900, 0),
        (0, 0),
    ]
    lexicon = learn_lexicon(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert all(term.startswith("grux") for term in lexicon.weights)
    unseen_df = documents(
        spark,
        [
            (1, generate_text(3)),
            (0, generate_text(0)),
            (0, duplicate_text.replace("grux", "")),
        ],
    )
    assert all(
        round(row.toxicity) == row.doc_id
        for row in score_toxicity(unseen_df, lexicon).collect()
    )


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), (EDGE_CASE_DOCUMENTS, []), (EDGE_CASE_DOCUMENTS, [(903, 1), (900, 1)])],
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows, labels):
    docs = documents(spark, rows)
    scored_df = score_toxicity(
        docs, learn_lexicon(docs, create_small_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert scored_df.where("toxicity < 0.5").count() == len(rows)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    docs, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    predictions = (
        queries.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    true_positives = (predictions.predicted & predictions.toxic).sum()
    assert (
        true_positives >= 0.8 * predictions.toxic.sum() > 0
        and true_positives >= 0.8 * predictions.predicted.sum()
    )

    flipped_df = labels_df.withColumn(
        "toxic", when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.toxicity_lexicon(
        spark, docs, str(tmp_path)
    ) == queries.toxicity_lexicon(spark, docs, medium_dir)
