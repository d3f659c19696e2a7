"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output. All but the last preserve the document schema. The command writes
the token IDs of each sequence; with `--layout` it writes only the packing layout, as returned by `run`.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from chubasco.files import HadoopDirectory
from chubasco.llm import decontamination, near_duplicates, queries, substrings, toxicity
from chubasco.llm.tables import read_table
from chubasco.runtime import materialize_and_clean_up, scratch_scope
from chubasco.session import get_session


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest all input columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, since text may have been removed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon learned from the labels. Null and empty texts are kept."""
    scored = toxicity.score_toxicity(
        _with_row_struct(docs), queries.toxicity_lexicon(spark, docs, sf_dir)
    )
    return scored.filter(col("toxicity") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null and empty texts form a single cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans and drop documents that lose all their words. Texts that had no words are kept."""
    deduped = substrings.remove_repeated_spans(_with_row_struct(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _recompute_n_chars(
        deduped.select(col("row").withField("text", col("text")).alias("row")).select(
            "row.*"
        )
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Null and empty texts are kept."""
    return _recompute_n_chars(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text contributes only the end token."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory.

    Only the final result is retained after the call. Intermediate copies of the corpus are deleted.
    """
    _, final_stage = STAGES[-1]
    return materialize_and_clean_up(
        spark,
        lambda: final_stage(spark, _run_stages(spark, sf_dir, STAGES[:-1]), sf_dir),
    )


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Clean the documents as `run` does and write their packed token IDs to `output_dir`, which must not exist."""
    if HadoopDirectory(spark, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists already.")
    with scratch_scope():
        queries.training_sequences(
            _run_stages(spark, sf_dir, STAGES[:-1])
        ).write.parquet(output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--layout",
        action="store_true",
        help="write where each piece goes, without its token ids",
    )
    arguments = parser.parse_args()
    session = get_session("corpus pipeline")
    if arguments.layout:
        run(session, arguments.corpus).write.parquet(arguments.output)
    else:
        write_sequences(session, arguments.corpus, arguments.output)
