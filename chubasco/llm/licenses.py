"""License detection by n-gram matching and diagonal voting, using only built-in DataFrame functions.

Each word trigram in a document is joined to the template trigrams on its hash. Each match votes for a diagonal: its
document position minus its template position. A verbatim copy falls on a single diagonal. An inserted or deleted word
shifts later matches to an adjacent one, so nearby diagonals are merged before a span is verified.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chubasco.llm.frames import DOCUMENT_KEY, ascii_lower, document_key
from chubasco.runtime import materialize_lookup, create_small_dataframe

NGRAM_WORDS = 3

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


class LicenseTemplate(NamedTuple):
    """Reference `text` for the license `label`. A span matches if it scores at least `least_score`."""

    label: str
    text: str
    least_score: float = 1.0


# The most common short names for these licenses.
SHORT_NAME_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Additional names, plus the openings of standard notices, which are often slightly reworded.
TEMPLATES = (
    *SHORT_NAME_TEMPLATES,
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, v. 2.0"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.7,
    ),
)


def _extract_words() -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_ngrams(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `words` into one row per n-gram, with its start position (`place`), `hash` and text (`gram`)."""
    num_ngrams = greatest(size("words") - (NGRAM_WORDS - 1), lit(0))
    shifted = (
        F.slice("words", shift + 1, num_ngrams).alias(f"word{shift}")
        for shift in range(NGRAM_WORDS)
    )
    ngrams = texts.select(
        *keep_cols, posexplode(arrays_zip(*shifted)).alias("place", "gram")
    )
    words = [col("gram")[f"word{shift}"] for shift in range(NGRAM_WORDS)]
    return ngrams.select(
        *keep_cols,
        "place",
        xxhash64(*words).alias("hash"),
        concat_ws(" ", *words).alias("gram"),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = create_small_dataframe(
        spark, rows, "template int, label string, text string, least_score double"
    )
    texts = texts.select("*", _extract_words()).withColumn("size", size("words"))
    if too_short := texts.filter(col("size") < NGRAM_WORDS).first():
        raise ValueError(
            f"A template needs at least {NGRAM_WORDS} words: {too_short.text!r}"
        )
    ngrams = _explode_ngrams(texts, "template", "label", "least_score", "size")
    return materialize_lookup(
        ngrams.withColumnsRenamed({"place": "position", "gram": "expected"})
    )


def _find_license_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], max_gap: int
) -> DataFrame:
    """Return the spans that meet their template's minimum score, per document key."""
    matches = _explode_ngrams(
        docs.select(*document_key(), _extract_words()), *DOCUMENT_KEY
    )
    matches = matches.join(_build_template_ngrams(docs.sparkSession, templates), "hash")
    # An equality predicate would become part of the join key, forcing Spark to build every n-gram string in the corpus.
    votes = matches.filter("gram BETWEEN expected AND expected")

    group_cols = [*DOCUMENT_KEY, "template", "label", "least_score", "size"]
    matched_positions = collect_set("position").alias("voted")
    diagonals = votes.groupBy(*group_cols, expr("place - position AS diagonal")).agg(
        matched_positions
    )
    diagonals = diagonals.withColumn(
        "exact", size("voted") + NGRAM_WORDS - 1 == col("size")
    )

    window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    exceeds_gap = col("diagonal") - lag("diagonal").over(window) > max_gap
    diagonals = diagonals.withColumn(
        "opens", exceeds_gap | col("exact") | lag("exact").over(window)
    )
    covered_sql = f"flatten(transform(flatten(collect_list(voted)), at -> sequence(at, at + {NGRAM_WORDS - 1})))"
    grouped = diagonals.withColumn("span", count_if("opens").over(window)).groupBy(
        *group_cols, "span"
    )
    spans = grouped.agg(
        expr("bigint(min(diagonal + array_min(voted))) AS start"),
        expr(f"bigint(max(diagonal + array_max(voted)) + {NGRAM_WORDS}) AS end"),
        expr(f"size(array_distinct({covered_sql})) AS covered"),
        expr("every(exact) AS exact"),
    )
    score = expr("least(covered, end - start) / greatest(size, end - start)")
    return spans.withColumn("score", score).filter("score >= least_score")


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, max_gap: int = 4
) -> DataFrame:
    """Scan the full `text` of each row and return `doc_id`, `n_words` and the matched `licenses`, sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has a half-open
    word range from `start` to `end`, its `template` index, the `label`, an `exact` flag and a `score`: the number of
    matched template words divided by the template or span length, whichever is greater. Diagonals up to `max_gap`
    words apart are merged, but each exact occurrence is reported separately.

    Null and empty texts have no words and no matches. Duplicate rows get identical results. Only n-gram matches are
    shuffled, never document text.
    """
    match = struct("start", "end", "template", "label", "exact", "score")
    matches = (
        _find_license_spans(docs, templates, max_gap)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(match).alias("licenses"))
    )
    n_words = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(*document_key(), "doc_id", n_words.alias("n_words"))
    licenses = sort_array(coalesce("licenses", array())).alias("licenses")
    return word_counts.join(matches, DOCUMENT_KEY, "left").select(
        "doc_id", "n_words", licenses
    )
