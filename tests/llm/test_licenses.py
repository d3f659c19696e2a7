"""Test license scanning on exact matches and on notices deliberately reworded for these tests."""

from __future__ import annotations

import random

import pytest

from chubasco.llm import queries, sql
from chubasco.llm.licenses import (
    SHORT_NAME_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_corpus_sql,
    documents,
    normalised_words,
    ngrams,
    with_clashing_columns,
)


def test_exact_findings_match_brute_force(spark):
    rng = random.Random(9)
    templates = [*SHORT_NAME_TEMPLATES, LicenseTemplate("echo", "cc cc cc cc")]
    fragments = [
        "CC",
        "cc by",
        "BY-NC",
        "cc by nc",
        "under the MIT",
        "the mit license",
        "License,",
        "apache",
        "version 2",
    ]
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(150)]
    texts += [
        "cc " * 9,
        "écc by nc",
        "under the MİT license",
        "word " * 100_000 + "cc_by_nc",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        *[(950, "cc by nc"), (None, "cc by nc")] * 2,
    ]

    def find_exact_matches(words: list[str]) -> list[tuple]:
        phrases = [tuple(normalised_words(template.text)) for template in templates]
        return sorted(
            (
                start,
                start + len(phrase),
                template_index,
                templates[template_index].label,
                True,
                1.0,
            )
            for template_index, phrase in enumerate(phrases)
            for start, ngram in enumerate(ngrams(words, len(phrase)))
            if ngram == phrase
        )

    docs = with_clashing_columns(documents(spark, rows), "words", "order", "licenses")
    actual = [
        (*row[:2], list(map(tuple, row.licenses)))
        for row in scan_licenses(docs, templates).collect()
    ]
    expected = [
        (
            doc_id,
            len(normalised_words(text)),
            find_exact_matches(normalised_words(text)),
        )
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_fuzzy_matching_merges_nearby_diagonals_and_ignores_scattered_matches(spark):
    notice = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission")
    )
    reworded = notice.replace("hereby ", "").replace(
        "this software", "this fine little software"
    )
    scattered = (" filler" * 30 + " ").join(
        " ".join(ngram) for ngram in ngrams(notice.split(), 6)[::6]
    )
    findings_by_doc = dict(
        scan_licenses(documents(spark, [(1, reworded), (2, scattered)]))
        .drop("n_words")
        .collect()
    )
    [finding] = findings_by_doc[1]
    assert (finding.label, finding.exact, finding.end) == (
        "mit",
        False,
        len(normalised_words(reworded)),
    )
    assert 0.8 < finding.score < 1 and not findings_by_doc[2]


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="MIT License"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT License")])


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.document_licenses(spark, medium_dir)
    assert_matches_corpus_sql(
        result_df.drop("labels", "score"), medium_dir, sql.SHORT_LICENSE_NAMES
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} and (
            row.score > 0
        ) == bool(row.labels)
