"""Queries that run the corpus operators with production parameters over full tables in a source directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from chubasco.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    search,
    sharding,
    substrings,
    toxicity,
    urls,
)
from chubasco.llm.tables import in_fold, read_table
from chubasco.runtime import create_small_dataframe

TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 20-word spans and return each document's word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, source_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, with vectors quantized to 1/256."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding"), 256).alias("vector")
    )
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def toxicity_lexicon(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> toxicity.Lexicon:
    """Train a toxicity lexicon on `docs` and the labels in `source_dir`, holding out one fifth of the ids."""
    return toxicity.learn_lexicon(
        docs, read_table(spark, source_dir, "labels").filter(~in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from lexicon training."""
    docs = read_table(spark, source_dir, "documents")
    return toxicity.score_toxicity(
        docs, toxicity_lexicon(spark, docs, source_dir)
    ).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, keeping identical texts adjacent."""
    text = coalesce("text", lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        sharding.grouped_key(text, col("doc_id")).alias("key"),
    )
    assigned = sharding.assign_shards(
        docs, col("key"), col("size"), NUM_SHARDS, divide_ties=True
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(null) grown_shard",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the ids, and flag poor matches as rejected."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, 4)
    return language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        col("lang_score").alias("score"),
        (col("accepted_lang") == language.UNDETERMINED).alias("rejected"),
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, source_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with benchmark items, and a digest of the matched items."""
    overlap = decontamination.find_contamination(
        *(read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    )
    item_exprs = (
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    )
    return overlap.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    classified = urls.classify_urls(
        read_table(spark, source_dir, "pages"),
        create_small_dataframe(spark, URL_RULES, urls.RULE_SCHEMA),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def _labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches.label)), ",")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its first and last short-name matches."""
    scanned = licenses.scan_licenses(read_table(spark, source_dir, "documents"))
    name_matches = F.filter(
        "licenses",
        lambda m: m.exact & (m.template < len(licenses.SHORT_NAME_TEMPLATES)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches.start).alias("first_word"),
        array_max(name_matches.start).alias("last_word"),
        _labels(name_matches).alias("base_labels"),
        _labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_and_chunk(docs, tokenizer_path, by_word=True)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's placement in 2,048-token sequences, with a checksum in place of its token ids."""
    return packing.pack_chunks(
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs` into sequences of at most 2,048 tokens, each with its document ids and offsets."""
    return packing.assemble_sequences(
        packing.pack_chunks(_tokenize_documents(docs, tokenizer_dir))
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the packing layout of all documents."""
    return packing_layout(read_table(spark, source_dir, "documents"))
