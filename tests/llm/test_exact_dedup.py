from __future__ import annotations

from pyspark.sql import functions as F

from millrace.llm import exact_dedup, queries
from millrace.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_multiset, table


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(any_session):
    texts = ["ab", "a b", "a\tb", "Ab", "a\u00a0b", None, "", " \n", "😀😀", "😀 😀"]
    keep_ids = [1, 1, 1, 3, 4, 7, 7, 7, 9, 9]
    group_sizes = [3, 3, 3, 1, 1, 3, 3, 3, 2, 2]
    expected = [
        (n, keep_id, size, n == keep_id)
        for n, (keep_id, size) in enumerate(zip(keep_ids, group_sizes))
    ]
    assert to_multiset(
        find_exact_duplicates(create_documents_df(any_session, texts))
    ) == to_multiset(expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    candidate_ids = []
    original = exact_dedup.maybe_among

    def spy(*args):
        candidate_ids.extend(row.doc_id for row in original(*args).collect())
        return original(*args)

    monkeypatch.setattr(exact_dedup, "maybe_among", spy)
    texts = ["a length of its own", "other1", "same-1", "same-2", "same-2"]
    result_df = find_exact_duplicates(create_documents_df(spark, texts), prefix_chars=4)
    assert sorted(candidate_ids) == [2, 3, 4]
    assert to_multiset(result_df.filter("NOT kept")) == to_multiset([(4, 3, 2, False)])


def test_handles_skewed_duplicate_group(any_session):
    texts = ["copy" if n % 3 == 2 else f"text {n}" for n in range(3000)]
    result_df = find_exact_duplicates(create_documents_df(any_session, texts))
    expected = {(1, True): 2000, (1000, True): 1, (1000, False): 999}
    assert to_multiset(result_df.select("group_size", "kept")) == expected


def test_drop_duplicates_preserves_columns_and_keeps_one_row_per_group(any_session):
    rows = [(1, "A"), (1, "A"), (2, "a"), (None, "b"), (3, "c")]
    docs_df = with_conflicting_columns(
        table(any_session, rows, "n bigint, body string")
    )
    deduplicated_df = drop_exact_duplicates(
        docs_df, id_col="n", text_col="body", normalize=F.lower
    )
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("n", "body")) == to_multiset(
        [(1, "A"), (3, "c")]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_sql_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + "\n",
        EDGE_CASE_TEXTS[-1][:-1] + "?",
    ]
    data_dir = write_table(
        tmp_path, "documents", enumerate(texts), "doc_id bigint, text string"
    )
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, data_dir, "documents")


def test_query_matches_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, data_dir, "documents")
