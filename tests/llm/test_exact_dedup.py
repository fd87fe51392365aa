import hashlib
from collections import defaultdict

from pyspark.sql.functions import col

from ledgerscope.llm.exact_dedup import DigestIndex, text_digest
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def test_deduplicates_edge_cases_and_skewed_text(spark, tmp_path, no_broadcast):
    rows = make_edge_case_rows() + [
        (n, "hot" if n % 2 else f"text {n}") for n in range(100, 4000)
    ]
    ids_by_digest, expected = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda n: (n is not None, n or 0), reverse=True)
        expected += [
            (n, ids[0], len(ids), rank == 0, digest) for rank, n in enumerate(ids)
        ]
    index = DigestIndex(spark, str(tmp_path / "index"))
    assert_same_rows(
        index.add(make_documents_df(spark, rows)).drop("key").collect(), expected
    )
    assert index.entries().count() == len(ids_by_digest)


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(spark, tmp_path):
    index_path = str(tmp_path / "an index's place")
    DigestIndex(spark, index_path, buckets=5).add(
        make_documents_df(spark, [(1, "old"), (2, "Older")])
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())

    index = DigestIndex(spark, index_path, buckets=9)
    batch_df = make_documents_df(
        spark, [(7, "OLD"), (8, "new"), (9, "New"), (9, "New")]
    )
    for _ in range(2):
        deduped_df = index.drop_copies(batch_df)
        assert deduped_df.columns == batch_df.columns
        assert deduped_df.select("doc_id", "text").collect() == [(9, "New")]
    assert index.buckets == 5
    assert sorted(row.keep_id for row in index.entries().collect()) == [1, 2, 9]


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    index.add(make_documents_df(spark, [(1, "a")]))
    index.unseen(
        make_documents_df(spark, [(2, "b")]).select(
            text_digest(col("text")).alias("digest")
        )
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path / "index"))
        .add(make_documents_df(spark, []))
        .collect()
        == []
    )
