"""Test the pipeline on a corpus seeded with one case for each stage. The toxic terms are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chubasco.files import HadoopDirectory
from chubasco.llm import queries
from chubasco.llm.tables import read_table
from chubasco.runtime import materialize, new_scratch_path, create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    with_clashing_columns,
)

TOXIC_DOC_IDS = range(0, 200, 8)
COPY, NEAR_COPY, QUOTING, ALL_QUOTE, CONTAMINATED, SLIGHTLY_HIT = range(201, 207)


def _write_corpus(
    spark,
    corpus_dir,
    rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    docs = documents(spark, rows).selectExpr(
        "*", "'en' lang", "string(null) source", "bigint(length(text)) n_chars"
    )
    with_clashing_columns(docs, "row", "toxicity", "n_words", "order").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_dataframe(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(11)
    texts = {
        doc_id: random_words(rng, 300) + ["gruxface"] * 5 * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(200)
    }
    benchmark_item = random_words(rng, 15)
    unique_passage = random_words(rng, 100)
    long_passage = random_words(rng, 900)
    texts |= {
        COPY: texts[1],
        NEAR_COPY: ["new", *texts[2][1:]],
        QUOTING: texts[3][:60] + unique_passage,
        ALL_QUOTE: texts[4][:60],
        CONTAMINATED: random_words(rng, 50) + benchmark_item,
        SLIGHTLY_HIT: benchmark_item + long_passage,
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(160)]
    corpus_dir = _write_corpus(
        spark,
        tmp_path,
        rows + EDGE_CASE_DOCUMENTS,
        labels,
        [(1, " ".join(benchmark_item))],
    )

    source_df = docs = read_table(spark, corpus_dir, "documents")
    dropped_ids_by_stage = [
        set(TOXIC_DOC_IDS),
        {COPY, NEAR_COPY, 901, 902},
        {ALL_QUOTE},
        {CONTAMINATED},
        set(),
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs.dtypes == source_df.dtypes
        stage_input, docs = docs.collect(), materialize(stage(spark, docs, corpus_dir))
        assert {row.doc_id for row in stage_input} - {
            row.doc_id for row in docs.collect()
        } == expected

    modified_texts = {
        row.doc_id: row.text
        for row in stage_input
        if row[:2] not in rows + EDGE_CASE_DOCUMENTS
    }
    assert modified_texts == {
        QUOTING: " ".join(unique_passage),
        SLIGHTLY_HIT: " ".join(long_passage),
    }
    assert all(
        row.n_chars == len(row.text) and row.n_words == "n_words"
        for row in stage_input
        if row.text
    )


def test_written_sequences_contain_tokens_of_cleaned_texts(spark, tmp_path):
    rng = random.Random(12)
    texts = {doc_id: " ".join(random_words(rng, 60)) for doc_id in range(30)}
    rows = [
        *texts.items(),
        (30, texts[0]),
        (31, f"{texts[1]} {texts[2]} and a few more words"),
    ]
    corpus_dir = _write_corpus(spark, tmp_path, rows, [], [])
    output_dir = str(tmp_path / "sequences")
    corpus_pipeline.write_sequences(spark, corpus_dir, output_dir)

    tokens_by_doc = {}
    for row in spark.read.parquet(output_dir).collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) <= 2048
        tokens_by_doc |= {
            doc_id: doc_tokens.tolist()
            for doc_id, doc_tokens in zip(
                row.doc_ids, np.split(token_ids, row.offsets[1:])
            )
        }
    encode = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    ).encode
    texts[31] = "and a few more words"
    assert tokens_by_doc == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, corpus_dir, output_dir)


def test_empty_corpus_yields_no_sequences_and_leaves_no_intermediate_files(
    spark, tmp_path
):
    scratch_dir = HadoopDirectory(
        spark, os.path.dirname(new_scratch_path(spark, "rows"))
    )
    entries_before = set(scratch_dir.entries())
    packed_df = corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [], [], []))
    assert len(set(scratch_dir.entries()) - entries_before) == 1
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.url_verdicts, queries.document_licenses]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
