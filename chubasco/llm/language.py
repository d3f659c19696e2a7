"""Nearest-centroid language identification over TF-IDF character n-grams, with multiple centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    isnotnull,
    row_number,
    xxhash64,
)

from chubasco.llm.frames import (
    broadcast_model,
    map_groups,
    iter_text_slices,
    make_text_udf,
    with_struct_fields,
)
from chubasco.runtime import create_small_dataframe

UNDETERMINED = "und"

# These two constants bound the model size: each centroid takes 128 kB.
MAX_CENTROIDS = 2048
_FEATURE_BITS = 15

_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_KMEANS_ITERATIONS = 10
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalpha() else 0x20 for byte in range(256)
)

SparseVector = tuple[np.ndarray, np.ndarray]


def gram_counts(text: str | None) -> SparseVector | None:
    """Return sparse counts of the hashed character 1- to 4-grams in `text`, or None if it has no letters."""
    if text is None or not any(map(str.isalpha, text)):
        return None
    normalised = b" ".join(
        [b"", *text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split(), b""]
    )
    code_points = np.frombuffer(normalised.decode().encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 13 ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        ngrams.append(hashes >> (32 - _FEATURE_BITS))
    features, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    return features.astype(np.intp), counts


def _unit_tfidf_vector(ngram_counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = ngram_counts
    # Unlike log scaling, square-root scaling dampens frequent n-grams equally in short and long texts.
    weights = np.sqrt(counts.astype(np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector[1] @ centroids.take(vector[0], axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm `centroids`, one per column, each with a language label and a cosine distance rejection threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and whether the text is rejected as an outlier."""
        if not self.languages or (ngram_counts := gram_counts(text)) is None:
            return UNDETERMINED, 0.0, True
        similarities = _cosine_similarities(
            _unit_tfidf_vector(ngram_counts, self.idf), self.centroids
        )
        nearest = similarities.argmax()
        similarity = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], similarity, 1 - similarity > self.radii[nearest]


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            for features, _ in filter(
                None, map(gram_counts, batch["text"][text_slice].to_pylist())
            ):
                doc_freqs[features] += 1
    nonzero_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": nonzero_features, "texts": doc_freqs[nonzero_features]}
    )


def _compute_idf(texts_df: DataFrame, num_docs: int) -> np.ndarray:
    partial_counts_df = texts_df.mapInArrow(
        _document_frequencies, "feature bigint, texts bigint"
    )
    total_counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit_spherical_kmeans(
    examples: list[dict], idf: np.ndarray, clusters: int, outliers: float
) -> Iterator[tuple]:
    """Fit spherical k-means on one language's examples. Empty clusters are dropped."""
    ngram_counts = (
        gram_counts(example["text"])
        for example in sorted(examples, key=lambda example: example["draw"])
    )
    if not (
        vectors := [
            _unit_tfidf_vector(counts, idf) for counts in ngram_counts if counts
        ]
    ):
        return
    assignments = np.arange(len(vectors)) % clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((clusters, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        similarities = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        assignments, previous_assignments = similarities.argmax(axis=1), assignments
        if np.array_equal(assignments, previous_assignments):
            break
    # Use one rejection radius per language, because distances within a small cluster underestimate the true spread.
    radius = float(np.quantile(1 - similarities.max(axis=1), 1 - outliers)) + 1e-6
    for centroid_index, centroid in enumerate(centroids.T):
        yield examples[0]["lang"], centroid_index, radius, centroid.tobytes()


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    outliers: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such rows. Each language's centroids are fitted within a single task,
    on a hash-based sample of at most `examples_per_language` distinct, untruncated texts. A language's rejection
    threshold is the cosine distance exceeded by an `outliers` fraction of its examples.
    """
    spark = docs.sparkSession
    labelled_df = docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    # Base the sampling fractions on distinct counts so that heavy duplication does not undersample the other texts.
    language_counts = (
        labelled_df.groupBy("lang")
        .agg(count("*"), approx_count_distinct("text"))
        .take(MAX_CENTROIDS + 1)
    )
    if len(language_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"These languages would need more than {MAX_CENTROIDS} centroids."
        )
    idf = _compute_idf(
        labelled_df.select("text"),
        sum(row_count for _, row_count, _ in language_counts),
    )

    fractions = [
        (lang, 1.2 * examples_per_language / distinct_count)
        for lang, _, distinct_count in language_counts
    ]
    sampled_df = labelled_df.join(
        broadcast(
            create_small_dataframe(spark, fractions, "lang string, share double")
        ),
        "lang",
    )
    sampled_df = sampled_df.withColumn("draw", xxhash64("text")).filter(
        col("draw") / 2.0**64 + 0.5 <= col("share")
    )
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    examples_df = (
        sampled_df.distinct()
        .withColumn("place", sample_rank)
        .filter(col("place") <= examples_per_language)
    )
    fit_centroids = partial(
        _fit_spherical_kmeans,
        idf=idf,
        clusters=centroids_per_language,
        outliers=outliers,
    )
    schema = "lang string, number int, radius double, centroid binary"
    centroid_rows = sorted(
        map_groups(examples_df, "lang", fit_centroids, schema).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return LanguageModel(
        idf,
        centroids.T.copy(),
        [row.lang for row in centroid_rows],
        [row.radius for row in centroid_rows],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full `text`, without a shuffle.

    Adds `nearest_lang` (the nearest centroid's language), `lang_score` (the cosine similarity to that centroid) and
    `accepted_lang` (the same language, or `und` if the distance exceeds the rejection threshold). If the text is null
    or has no letters, or the model has no languages, both language columns are `und` and the score is 0. Existing
    columns with the same names are replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def identify_batch(texts: pa.Array) -> list:
        languages, scores, rejections = zip(
            *map(model_broadcast.value.identify, texts.to_pylist())
        )
        return [
            languages,
            scores,
            [
                UNDETERMINED if is_rejected else lang
                for lang, is_rejected in zip(languages, rejections)
            ],
        ]

    schema = "nearest_lang string, lang_score double, accepted_lang string"
    return with_struct_fields(docs, make_text_udf(identify_batch, schema)("text"))
