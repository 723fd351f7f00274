"""Tests that every query and the pipeline handle edge-case rows, column name collisions and empty tables."""

import math
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus
from wardlens.llm import queries
from wardlens.llm.chunks import CHUNK_BYTES
from wardlens.llm.corpus import read_documents
from wardlens.sources.scratch import materialize

PER_DOCUMENT_JOBS = [
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.quality_scores,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.deduplicated_lines,
    queries.predicted_languages,
]
JOBS = [
    *PER_DOCUMENT_JOBS,
    queries.packed_pieces,
    queries.contaminated_documents,
    corpus_pipeline.run,
]
CONFLICTING_COLUMNS = "text_hash row key label score kept count fingerprint length lines salt held_out item_id a.b".split()

BENCHMARK_TEXT = generate_text(77, 30)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, generate_text(1, 80), "aa", "web", -5),
    *[(20, generate_text(2, 80), "aa", None, 0)] * 3,
    (20, generate_text(3, 80, "bb"), "bb", "web"),
    (-(2**63), generate_text(4, 80, "cc"), None, "web", -(2**63)),
    (
        2**63 - 1,
        f"{generate_text(5, CHUNK_BYTES // 6)} {BENCHMARK_TEXT}",
        "aa",
        "web",
        2**63 - 1,
    ),
    (21, "x" * 100_000),
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    labels = [
        (None, 1, 1),
        (0, 0, 1),
        (3, None, None),
        (20, 1, 0),
        (20, 0, 0),
        (404, 1, 1),
    ]
    labels += [(doc_id, 1, 0) for doc_id in range(4, 9)]
    benchmark = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (2, None),
        (3, ""),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), ROWS, labels, benchmark, CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("job", JOBS)
def test_handles_edge_case_rows(result_of, odd_corpus, job):
    rows = result_of(job, odd_corpus).to_pylist()
    doc_id_counts = Counter(row["doc_id"] for row in rows if not row.get("start"))
    if job is queries.contaminated_documents:
        assert doc_id_counts == {2**63 - 1: 2} and {
            row["item_id"] for row in rows
        } == {1, None}
    elif job is corpus_pipeline.run:
        assert doc_id_counts == {None: 1, 20: 2, -(2**63): 1}
    else:
        assert doc_id_counts == Counter(row[0] for row in ROWS)
    if job is queries.near_duplicate_components:
        # Only the document with a null doc_id and no near duplicates gets a null component_id.
        assert [row["doc_id"] for row in rows if row.pop("component_id") is None] == [
            None
        ]
    values = [
        value
        for row in rows
        for name, value in row.items()
        if name not in ("doc_id", "item_id", "text")
    ]
    assert None not in values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(result_of, empty_corpus, job):
    assert len(result_of(job, empty_corpus)) == 0


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(100, 60)
    long_line = generate_text(101, 6000, per_line=6000)
    texts = [generate_text(seed, 90) for seed in range(6)]
    texts[1] += "\n" + footer
    texts[2] += "\n" + footer
    texts[3] += " " + BENCHMARK_TEXT
    texts += [
        "too short",
        generate_text(7, 90).replace(" ", "### "),
        long_line,
        long_line + " more",
    ]
    rows = [(doc_id, text, "aa", "web", len(text)) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(
        tmp_path,
        rows,
        benchmark=[(1, BENCHMARK_TEXT)],
        extra_columns=CONFLICTING_COLUMNS,
    )
    docs = source_df = read_documents(spark, corpus_dir)
    expected = {row.doc_id: row.asDict() for row in source_df.collect()}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(6, 7), (), (9,), (3,)]
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "line_dedup":
            expected[2] |= {
                "text": generate_text(2, 90),
                "n_chars": len(generate_text(2, 90)),
            }
        assert docs.dtypes == source_df.dtypes
        assert sorted((row.doc_id, row.asDict()) for row in docs.collect()) == sorted(
            expected.items()
        )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    } == expected.keys()
