"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on text normalised to undo obfuscation."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    log,
    when,
    xxhash64,
)

from chubasco.llm.frames import (
    broadcast_model,
    map_texts,
    make_text_udf,
    with_struct_fields,
)
from chubasco.llm.words import VERBATIM, TokenizedTexts, expand_counts, hash_slices
from chubasco.runtime import materialize, materialize_observed, scratch_scope

# Maps each Latin letter to the digits, symbols and Cyrillic or Greek letters that resemble it. Since `1` resembles
# both `i` and `l`, those two letters are treated as equivalent.
HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "һн",
    "i": "l1ıіӏι",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Allowlist of harmless phrases that contain an otherwise insulting word.
EXCEPTIONS = (
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
)

_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_WORD_WITHOUT_LETTERS = re.compile(r"[0-9@$](?<![\w@$].)[0-9@$]*+(?!\w)")

_PADDING_WORDS = 20
_STEM_LENGTHS = range(4, 9)
_SHINGLE_SIZE = 5

# Candidate term thresholds: the toxic to non-toxic frequency ratio, and the log-likelihood ratio supporting it.
_MIN_RATIO = 8
_MIN_EVIDENCE = 8

_L2_PENALTY = 0.0005
_MAX_ITERATIONS = 100


class _NormalisationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        lower = chr(code_point).lower()[0]
        category = unicodedata.category(lower)
        is_invisible = category in ("Cf", "Mn", "Me")
        self[code_point] = _HOMOGLYPH_TO_LETTER.get(
            lower, "" if is_invisible else lower if category[0] in "LMN" else " "
        )
        return self[code_point]


_NORMALISATION_TABLE = _NormalisationTable()


def fold(text: str | None) -> list[str]:
    """Split `text` into lowercase words, replacing homoglyphs and dropping invisible marks and standalone numbers."""
    return (
        _WORD_WITHOUT_LETTERS.sub(" ", unicodedata.normalize("NFKC", text or ""))
        .translate(_NORMALISATION_TABLE)
        .split()
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing `*` marks a prefix match, and matches inside an exception are ignored.

    A text's log-odds are `bias` plus the summed weights of its hits over the square root of its length. Dividing by
    the full length would dilute a burst of abuse in a long text; not dividing would let incidental hits accumulate.
    """

    weights: Mapping[str, float]
    bias: float = -5.0
    exceptions: Sequence[str] = EXCEPTIONS


class _TermMatcher:
    """Matches all terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_idx, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalised := " ".join(fold(phrase)):
                pattern = (
                    f" {normalised}" if phrase.endswith("*") else f" {normalised} "
                )
                self._automaton.add_word(pattern, (term_idx, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, words: list[str]) -> dict[int, float]:
        """Map each matched term's index to its hit count divided by the square root of the padded text length."""
        hits = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if len(self._automaton)
            else []
        )
        exempt_positions = {
            end - i
            for end, (term_idx, size) in hits
            if term_idx is None
            for i in range(1, size - 1)
        }
        counts = Counter(
            term_idx
            for end, (term_idx, size) in hits
            if term_idx is not None
            and not exempt_positions.issuperset(range(end - size + 2, end))
        )
        return {
            term_idx: count / math.sqrt(len(words) + _PADDING_WORDS)
            for term_idx, count in counts.items()
        }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 for each row's full `text` and the matched `toxic_terms`, without a shuffle.

    Null and empty texts score the same as any text without hits. Existing columns with these names are overwritten.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias
    matcher = broadcast_model(
        docs.sparkSession, _TermMatcher(terms, lexicon.exceptions)
    )

    def score_batch(texts: pa.Array) -> list:
        hits = [matcher.value.densities(fold(text)) for text in texts.to_pylist()]
        logits = [
            bias + sum(weights[i] * density for i, density in doc_hits.items())
            for doc_hits in hits
        ]
        return [
            _sigmoid(np.array(logits)),
            [sorted(terms[i] for i in doc_hits) for doc_hits in hits],
        ]

    return with_struct_fields(
        docs,
        make_text_udf(score_batch, "toxicity double, toxic_terms array<string>")(
            "text"
        ),
    )


def _normalise_and_minhash(docs: pa.RecordBatch) -> list:
    """Normalise each text and compute its `family`, a MinHash of word shingles that most near-duplicates share."""
    texts = pa.array(
        [" ".join(fold(text)) for text in docs["text"].to_pylist()], pa.string()
    )
    words = TokenizedTexts(texts, VERBATIM)
    row, start = expand_counts(np.maximum(words.counts - _SHINGLE_SIZE + 1, 1))
    shingles = hash_slices(
        words.hashes(),
        words.bounds[row] + start,
        np.minimum(words.counts, _SHINGLE_SIZE)[row],
    )
    return [
        docs["toxic"],
        np.minimum.reduceat(shingles, np.flatnonzero(start == 0)),
        texts,
    ]


def _sample_per_label(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Take the `max_rows` rows per label with the lowest hash of the unique `key_col`, prefiltering before the sort."""
    key_hash = xxhash64(key_col)
    label_counts = dict(df.groupBy("toxic").count().collect())

    def sample_label(label: bool) -> DataFrame:
        is_candidate = key_hash / 2.0**64 + 0.5 <= 2 * max_rows / label_counts.get(
            label, 1
        )
        return (
            df.filter((col("toxic") == label) & is_candidate)
            .orderBy(key_hash)
            .limit(max_rows)
        )

    return sample_label(True).union(sample_label(False))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` normalised texts per label.

    Keeps one text per group of near-duplicates; otherwise every word in a copied text would appear toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels = _sample_per_label(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        max_per_label,
    )
    labelled_df = docs.select("doc_id", "text").join(broadcast(labels), "doc_id")
    normalised_df = map_texts(
        labelled_df, _normalise_and_minhash, "toxic boolean, family bigint, text string"
    )
    deduped_df = materialize(
        normalised_df.groupBy("toxic", "family").agg(F.min("text").alias("text"))
    )
    # Ids may be duplicated, so limiting the labels alone does not limit the number of texts.
    sampled_keys = _sample_per_label(
        deduped_df.select("toxic", "family"), "family", max_per_label
    )
    return deduped_df.join(broadcast(sampled_keys), ["toxic", "family"])


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and prefixes most associated with toxic examples, ranked by log-likelihood ratio (LLR)."""
    doc_words = examples.selectExpr(
        "toxic", "explode(array_distinct(split(text, ' '))) AS word"
    ).filter("word != ''")
    word_counts = doc_words.groupBy("word").agg(
        expr("count_if(toxic) AS bad"), expr("count_if(NOT toxic) AS good")
    )
    word_counts, totals = materialize_observed(
        word_counts, bad=F.sum("bad"), good=F.sum("good")
    )
    if not totals["bad"] or not totals["good"]:
        return []
    stems = (
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    terms = word_counts.select(
        explode(array("word", *stems)).alias("term"), "bad", "good"
    ).dropna()
    terms = terms.groupBy("term").agg(
        *map(expr, ("count_if(bad > 0) forms", "sum(bad) bad", "sum(good) good"))
    )
    # A prefix of only one word adds no signal over that word, and would match harmless words with the same prefix.
    terms = terms.filter("forms > 1 OR NOT endswith(term, '*')")

    n_toxic = col("bad")
    n_clean = col("good")
    prior = totals["bad"] / (totals["bad"] + totals["good"])
    toxic_rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * log(toxic_rate / prior) + coalesce(
        n_clean * log((1 - toxic_rate) / (1 - prior)), lit(0)
    )
    candidates = terms.filter(
        (n_toxic / totals["bad"] >= _MIN_RATIO * n_clean / totals["good"])
        & (llr >= _MIN_EVIDENCE)
    )
    return [
        row.term
        for row in candidates.orderBy(llr.desc(), "term").select("term").take(max_terms)
    ]


def _fit_weights(features: pa.Table, num_terms: int) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression by coordinate descent.

    Weights are kept non-negative and the bias negative, so a text without hits is never classified as toxic.
    """
    labels = features["toxic"].to_numpy().astype(float)
    hits = features["hits"].combine_chunks()
    term_idx, density = (field.to_numpy() for field in hits.flatten().flatten())
    row = expand_counts(hits.value_lengths().to_numpy())[0]
    by_term = np.split(
        np.argsort(term_idx, kind="stable"),
        np.cumsum(np.bincount(term_idx, minlength=num_terms))[:-1],
    )
    columns = [(row[entries], density[entries]) for entries in by_term]

    weights, bias = np.zeros(num_terms), -3.0
    logits = np.full(len(labels), bias)
    for _ in range(_MAX_ITERATIONS):
        for i, (rows, values) in enumerate(columns):
            probs = _sigmoid(logits[rows])
            gradient = values @ (labels[rows] - probs) - _L2_PENALTY * weights[i]
            # Clipping the step keeps Newton's method stable and lets co-occurring terms share their weight.
            step = max(
                np.clip(
                    gradient / (values**2 @ (probs * (1 - probs)) + _L2_PENALTY), -1, 1
                ),
                -weights[i],
            )
            weights[i] += step
            logits[rows] += step * values
        probs = _sigmoid(logits)
        step = min(
            np.clip(
                (labels - probs).sum() / (probs @ (1 - probs) + _L2_PENALTY), -1, 1
            ),
            -1 - bias,
        )
        bias, logits = bias + step, logits + step
    return weights, float(bias)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 20_000,
    max_terms: int = 1000,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn terms and weights from the texts in `docs` and the `toxic` flags in `labels`, joined on `doc_id`.

    Up to `examples_per_label` texts per label are sampled by id hash. Word counting and candidate matching run in
    Spark; only the hits for up to `max_terms` terms are collected to the driver for fitting. Null ids and labels are
    ignored, and an id with both labels counts as toxic. The lexicon is empty unless both labels have examples.
    """
    with scratch_scope():
        examples = _build_training_examples(docs, labels, examples_per_label)
        if not (terms := _select_candidate_terms(examples, max_terms)):
            return Lexicon({}, exceptions=exceptions)
        matcher = _TermMatcher(terms, exceptions)

        def extract_features(batch: pa.RecordBatch) -> list:
            hits = [
                list(matcher.densities(text.split()).items())
                for text in batch["text"].to_pylist()
            ]
            return [batch["toxic"], batch["family"], hits]

        schema = "toxic boolean, family bigint, hits array<struct<term: int, density: double>>"
        features = map_texts(examples, extract_features, schema).toArrow()
    weights, bias = _fit_weights(
        features.sort_by([("toxic", "ascending"), ("family", "ascending")]), len(terms)
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )
