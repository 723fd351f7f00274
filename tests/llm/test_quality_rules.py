"""Tests for exact quality counts and for outlier thresholds computed per language and source."""

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    query_corpus,
    stored,
)
from tests.support import collect_multiset, create_df
from wardlens.llm import quantile_sketch
from wardlens.llm.duckdb_sql import QUALITY_COUNTS
from wardlens.llm.quality_rules import drop_low_quality, evaluate_quality_rules
from wardlens.llm.queries import quality_verdicts


def test_quality_counts_match_reference_sql(spark, mixed_corpus):
    counts_df = quality_verdicts(spark, mixed_corpus).drop("kept", "outliers")
    assert collect_by_doc_id(counts_df) == query_corpus(mixed_corpus, QUALITY_COUNTS)


def test_verdicts_match_labels(spark, typical):
    verdicts = collect_by_doc_id(quality_verdicts(spark, typical))
    for doc_id, label in stored(typical, "labels").items():
        assert verdicts[doc_id]["kept"] == (
            label["quality"] == 1 and not verdicts[doc_id]["base_failed"]
        )


def test_outlier_thresholds_depend_on_source(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "& ")

    rows = [(doc_id, generate_text(doc_id, 80), "aa", "news") for doc_id in range(300)]
    rows += [
        (doc_id, generate_symbol_heavy_text(doc_id), "aa", None)
        for doc_id in range(300, 360)
    ]
    rows += [
        (999, generate_symbol_heavy_text(999), *group)
        for group in [("aa", None), ("aa", "news"), ("aa", "new"), ("zz", "x")]
    ]
    docs_df = create_documents_df(spark, rows)
    verdicts = evaluate_quality_rules(docs_df).filter("doc_id = 999").collect()
    expected = {None: [], "news": ["symbols"], "new": ["symbols"], "x": ["symbols"]}
    assert {row.source: row.outliers for row in verdicts} == expected
    assert collect_multiset(
        drop_low_quality(docs_df).select("doc_id", "text", "lang", "source")
    ) == collect_multiset(rows[:361])


@pytest.mark.parametrize("copies", [60, 1000])
def test_duplicates_do_not_skew_thresholds(spark, copies):
    clean_texts, noisy_text = [generate_text(i, 80) for i in range(120)], generate_text(
        999, 80
    ).replace(" ", "### ")
    docs_df = create_documents_df(
        spark,
        [
            (i, text, "aa", "web")
            for i, text in enumerate([*clean_texts, *[noisy_text] * copies])
        ],
    )
    assert sorted(row.doc_id for row in drop_low_quality(docs_df).collect()) == list(
        range(len(clean_texts))
    )


def test_keeps_documents_cleaner_than_source_baseline(spark):
    texts = [
        generate_text(0, 80),
        *(generate_text(i, 80).replace(" ", "& ") for i in range(1, 80)),
    ]
    docs_df = create_documents_df(
        spark, [(i, text, "aa", "forum") for i, text in enumerate(texts)]
    )
    assert drop_low_quality(docs_df).count() == len(texts)


def test_source_threshold_uses_nonzero_values_when_iqr_is_zero(spark):
    # Generate synthetic 100-line texts with the given number of duplicate lines.
    def build_text(seed, num_duplicates):
        return generate_text(seed, 5 * (99 - num_duplicates), per_line=5).replace(
            "\n", "\nsearch\n", num_duplicates + 1
        )

    repetitive_text = " ".join(
        [generate_text(202, 280), generate_text(203, 110), generate_text(203, 110)]
    ).replace("\n", " ")
    rows = []
    outlier_texts = [build_text(200, 25), build_text(201, 44), repetitive_text]
    for source, baseline_duplicates in {"news": 1, "forum": 12}.items():
        rows += [
            (i, build_text(i, baseline_duplicates if i < 22 else 0), "aa", source)
            for i in range(120)
        ]
        rows += [(i, text, "aa", source) for i, text in enumerate(outlier_texts, 200)]
    rejected = (
        evaluate_quality_rules(create_documents_df(spark, rows))
        .filter("not kept")
        .collect()
    )
    assert {(row.source, row.doc_id): row.outliers for row in rejected} == {
        ("news", 200): ["duplicate_lines"],
        ("news", 201): ["duplicate_lines"],
        ("news", 202): ["repeated_words"],
        ("forum", 201): ["duplicate_lines"],
        ("forum", 202): ["repeated_words"],
    }


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(1000))
    df = create_df(
        spark,
        "part int, value double",
        [(0, None), *((i % 7, value) for i, value in enumerate(values))],
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["part"], "value"), []
    )
    assert collect_multiset(merged_df) == collect_multiset(
        quantile_sketch.build_sketches(df, [], "value")
    )
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )
