"""Tests for the quality and language classifiers and their training-data sampling."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    get_fold,
    stored,
    write_corpus,
)
from tests.support import collect_multiset, create_df
from wardlens.llm import queries
from wardlens.llm.language_id import (
    FtrlConfig,
    count_ngrams,
    fit_language_id,
    fit_temperature,
    identify_languages,
)
from wardlens.llm.quality_classifier import (
    FactorisationMachine,
    fit_quality,
    score_quality,
)
from wardlens.llm.sparse import SparseRows
from wardlens.llm.training import SampleLimits, draw_sample


def test_quality_classifier_held_out_accuracy(spark, typical):
    rows = collect_by_doc_id(queries.quality_scores(spark, typical))
    labels = stored(typical, "labels")
    assert all(
        row["held_out"] == (get_fold(doc_id, 4) == 2) for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                rows[doc_id]["predicted"] == labels[doc_id]["quality"]
                for doc_id in labels
                if rows[doc_id]["held_out"]
            ]
        )
        > 0.97
    )


def test_factorisation_machine_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(9, 4))
    )
    feature_indices = np.array([0, 2, 3, 7, 8])
    weights = rng.normal(size=5)
    pairs = itertools.combinations(model.factors[feature_indices] * weights[:, None], 2)
    expected = (
        0.3
        + model.linear[feature_indices] @ weights
        + sum(left @ right for left, right in pairs)
    )
    assert model.logits(
        SparseRows(np.array([0, 0, 5, 5]), feature_indices, weights)
    ) == pytest.approx([0.3, expected, 0.3])


def test_learns_interaction_between_text_and_metadata(spark):
    # Neither language nor source predicts the label on its own, so a linear model cannot fit this data.
    rows = [
        (
            i,
            generate_text(i, 60, ["aa", "bb"][i % 2]),
            None,
            ["north", None][i // 2 % 2],
        )
        for i in range(600)
    ]
    is_high_quality = [i % 2 == i // 2 % 2 for i in range(600)]
    labels_df = create_df(
        spark, "doc_id long, quality boolean", enumerate(is_high_quality[:500])
    )
    model = fit_quality(
        create_documents_df(spark, rows), labels_df, metadata=["source"]
    )
    scores = collect_by_doc_id(
        score_quality(create_documents_df(spark, rows[500:]), model)
    )
    assert all(
        (row["score"] >= 0.7) == is_high_quality[doc_id]
        for doc_id, row in scores.items()
    )


def test_language_id_held_out_accuracy(spark, typical):
    rows = collect_by_doc_id(queries.predicted_languages(spark, typical))
    docs = stored(typical)
    assert all(
        row["held_out"] == (get_fold(doc_id, 3) == 1) for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[doc_id]["lang"]
                for doc_id, row in rows.items()
                if row["held_out"]
            ]
        )
        > 0.99
    )


def test_sparse_model_learns_rare_language(spark):
    langs = ["aa"] * 900 + ["bb"] * 200 + ["cc"] * 10
    docs = create_documents_df(
        spark, [(i, generate_text(i, 40, lang), lang) for i, lang in enumerate(langs)]
    )
    sparse_model, dense_model = (
        fit_language_id(docs, SampleLimits(rows=90), FtrlConfig(l1=l1))
        for l1 in (0.2, 0.0)
    )
    assert len(sparse_model.slots) < len(dense_model.slots) / 2
    texts = [
        *(generate_text(5000, 6, lang) for lang in SYLLABLES),
        None,
        "",
        "12 + 3 …",
        generate_text(1, 20) + generate_text(1, 9000, "cc"),
    ]
    rows = collect_by_doc_id(
        identify_languages(create_documents_df(spark, texts), sparse_model)
    )
    assert [rows[doc_id]["lang_pred"] for doc_id in range(7)] == [
        *SYLLABLES,
        "und",
        "und",
        "und",
        "cc",
    ]


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["Abab", "", "я😀"]
    batch_counts = count_ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        padded, doc_counts = f" {text.lower()} ", batch_counts.take(np.array([i]))
        ngrams = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(doc_counts.weights) == sorted(ngrams.values())
        assert list(doc_counts.slots) == list(count_ngrams(pa.array([text])).slots)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, 0.1)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    duplicate_text_rows = [(i, f"{i % 300:010d}", "aa") for i in range(900)]
    docs = create_documents_df(
        spark, [*duplicate_text_rows, (900, "x" * 200, "aa"), (901, "y")]
    )
    assert draw_sample(docs, "lang", SampleLimits()).count() == 301
    assert draw_sample(docs, "lang", SampleLimits(rows=70)).count() == 70
    first_df, second_df = (
        draw_sample(
            docs.repartition(num_partitions), "lang", SampleLimits(text_bytes=505)
        )
        for num_partitions in (1, 7)
    )
    assert (
        collect_multiset(first_df) == collect_multiset(second_df)
        and first_df.count() == 50
    )


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.toxicity_scores, 1, 3),
        (queries.quality_scores, 2, 4),
        (queries.predicted_languages, 1, 3),
    ],
)
def test_held_out_labels_and_metadata_do_not_leak(
    spark, small, tmp_path, query, fold, folds
):
    def override_held_out_rows(table_name, **overrides):
        rows = stored(small, table_name)
        return [
            tuple(
                (row | overrides if get_fold(doc_id, folds) == fold else row).values()
            )
            for doc_id, row in rows.items()
        ]

    corpus_dir = write_corpus(
        tmp_path,
        override_held_out_rows("documents", lang="xx", source="xx"),
        override_held_out_rows("labels", quality=0, toxic=1),
    )
    assert collect_by_doc_id(query(spark, corpus_dir)) == collect_by_doc_id(
        query(spark, small)
    )
