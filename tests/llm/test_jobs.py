"""End-to-end tests that run the jobs against a full data directory."""

import hashlib
import zlib
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ledgerscope.check_sql import get_check_sql
from ledgerscope.llm import queries
from ledgerscope.sources.scratch import materialize
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.llm.test_packing import validate_and_get_lengths
from tests.llm.test_passages import remove_repeats_brute_force
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_toxic_text


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "archived_pages", "similar_documents"]
)
def test_jobs_match_reference_sql(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, get_check_sql(name)) == []


def test_token_digests_and_packed_pieces_match_reference_tokenizer(
    spark, data_dir, texts, library_tokenizer
):
    tokens_by_doc = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    decode = library_tokenizer.decode
    assert_same_rows(
        queries.token_round_trip(spark, data_dir).collect(),
        [
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(decode(ids, False)),
            )
            for doc_id, ids in tokens_by_doc.items()
        ],
    )
    pieces = queries.packed_pieces(spark, data_dir).collect()
    lengths = validate_and_get_lengths(pieces, 4096)
    assert (
        sum(lengths)
        == sum(len(token_ids) + 1 for token_ids in tokens_by_doc.values())
        > 0.99 * 4096 * len(lengths)
    )
    for piece in pieces:
        token_ids = np.array([*tokens_by_doc[piece.doc_id], 2], "<u4")
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])


def test_language_model_outperforms_unigram_baseline_on_held_out_text(
    spark, data_dir, texts
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts
    }
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_embedding_link_counts_match_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    vectors = np.array(table["embedding"])
    labels = np.array(table["label"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = ((vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    result_df = queries.similar_embeddings(spark, data_dir).select("vec_id", "n_links")
    assert_same_rows(
        result_df.collect(), zip(table["vec_id"], link_counts.tolist(), strict=True)
    )


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    expected = [
        (*row[:4], sha256(row[4]))
        for row in remove_repeats_brute_force(list(texts.items()), 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.93
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_pii_report_includes_strict_spans(spark, data_dir, texts):
    for row in queries.pii_spans(spark, data_dir).collect():
        spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(0)
    rows = [
        (n, generate_toxic_text(rng) if n % 8 == 0 else generate_text(rng, 100))
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows[:300]]
    make_documents_df(spark, labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    # The email address is synthetic.
    rows += [
        (601, rows[1][1].upper()),
        (602, rows[2][1] + " more"),
        (603, "ask jo@example.com"),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows(3000)).withColumn(
        "n_chars", length("text")
    )

    stage_dfs = [docs_df]
    for _, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(run_stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs
    ]
    rejected_ids, *dropped_ids = [
        before - after for before, after in pairwise(ids_by_stage)
    ]
    toxic_ids = set(range(104, 500, 8))
    assert rejected_ids <= toxic_ids and len(rejected_ids) >= 0.95 * len(toxic_ids)
    assert dropped_ids == [{1, 4, 8, 101}, {602, 2**62}, set(), set()]
    assert stage_dfs[4].filter("doc_id = 603").select("text", "n_chars").collect() == [
        ("ask [EMAIL]", 11)
    ]
    validate_and_get_lengths(stage_dfs[5].collect(), 4096)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_documents_df(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
