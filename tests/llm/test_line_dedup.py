"""Tests that line deduplication removes only later occurrences of a line window and uses no Python UDFs."""

from tests.llm.support import collect_by_doc_id, create_documents_df, query_corpus
from tests.support import collect_multiset, get_final_plan
from wardlens.llm.duckdb_sql import DEDUPLICATED_LINES
from wardlens.llm.line_dedup import remove_repeated_lines, find_repeated_lines
from wardlens.llm.queries import deduplicated_lines


def test_matches_duckdb_reference(spark, typical, mixed_corpus):
    for corpus_dir in (typical, mixed_corpus):
        expected = query_corpus(corpus_dir, DEDUPLICATED_LINES)
        assert collect_by_doc_id(deduplicated_lines(spark, corpus_dir)) == expected
        assert any(row["removed"] for row in expected.values())


def test_merges_overlapping_windows(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\nb\nc\n\n d \ne\ny\na\nb\nc",
        "a\nb",
        "p\nq\nr\np\nq\nr\np",
    ]
    texts += [texts[0], "\n\n\n\n"]
    rows = collect_by_doc_id(find_repeated_lines(create_documents_df(spark, texts)))
    assert [rows[doc_id]["text"] for doc_id in range(6)] == [
        texts[0],
        "x\ny",
        "a\nb",
        "p\nq\nr",
        "",
        texts[5],
    ]
    assert rows[1]["removed"] == [{"start": 1, "end": 6}, {"start": 7, "end": 10}]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a\nb\nc\nmine"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "other"),
        (6, None),
    ]
    expected = [(None, "mine"), *rows[1:]]
    assert collect_multiset(
        remove_repeated_lines(create_documents_df(spark, rows)).select("doc_id", "text")
    ) == collect_multiset(expected)


def test_handles_documents_with_many_lines(spark):
    lines = [f"line {i}" for i in range(100_000)]
    rows = collect_by_doc_id(
        find_repeated_lines(
            create_documents_df(spark, ["\n".join(lines[:60_000]), "\n".join(lines)])
        )
    )
    assert rows[1]["text"] == "\n".join(lines[60_000:])


def test_plan_uses_native_operators_and_single_join(spark, small, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(deduplicated_lines(spark, small))
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Arrow", "Window")
    )
    assert plan.count("Join") == 1 and "partial_min" in plan
