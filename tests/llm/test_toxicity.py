"""Tests for context-aware toxicity scoring of clauses and for learning new insults from labels."""

import pytest

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    get_fold,
    stored,
)
from tests.support import create_df
from wardlens.llm import toxicity
from wardlens.llm.queries import toxicity_scores
from wardlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Synthetic toxic and non-toxic sentences, mapped to their expected clause features.
CLAUSES = {
    "You are an idiot.": {"insult"},
    "IDIOTS, all of you!": {"insult"},
    "I'll really hurt you": {"threat"},
    "It is not late. You moron!": {"insult"},
    "What a stupid rule": {"insult", "insult without target"},
    "You aren’t an idiot": {"insult", "negated"},
    "I will never hurt you": {"threat", "negated"},
    "We will kill the process": {"threat", "threat without target"},
    "The witness said that you are a loser": {"insult", "reported"},
    "The note read “I will kill you” in red": {"threat", "reported"},
    '"Fine" is all you know you fool': {"insult"},
    "Not a fool as such but then you are a moron": {"insult"},
    "The drums beat for you, an oxymoron": None,
}


def test_clause_features_and_score_depend_on_context(spark):
    rows = collect_by_doc_id(score_toxicity(create_documents_df(spark, CLAUSES)))
    for doc_id, expected in enumerate(CLAUSES.values()):
        actual = [
            {name for name in clause["features"] if not name.startswith("word ")}
            for clause in rows[doc_id]["clauses"]
        ]
        assert actual == ([expected] if expected else [])
        assert (rows[doc_id]["score"] >= 0.7) == (expected in ({"insult"}, {"threat"}))


def test_long_document_does_not_dilute_trailing_toxic_clause(spark):
    long_text = generate_text(0, 50_000)
    rows = collect_by_doc_id(
        score_toxicity(
            create_documents_df(
                spark, [long_text + " You idiot", "You idiot", long_text, None]
            )
        )
    )
    assert (
        rows[0]["score"]
        == rows[1]["score"]
        > 0.7
        > 0.1
        > rows[2]["score"]
        == rows[3]["score"]
    )


def test_learns_non_english_insults_but_not_cooccurring_words(spark):
    suffixes = ["ый", "ая", "ое", "ые"]
    texts = [
        f"{generate_text(i, 40, 'cc')} шмыгл{suffixes[i % 4]} {generate_text(-i, 9, 'cc')}"
        for i in range(40)
    ]
    texts += [f"{generate_text(999, 40, 'cc')} соседка шмыглый {i}" for i in range(20)]
    texts += [generate_text(i, 50, "cc") for i in range(100, 500)]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(i, int(i < 60)) for i in range(len(texts))]
    )
    model = fit_toxicity(create_documents_df(spark, texts), labels_df)
    assert model.lexicon.keys() - ToxicityModel().lexicon.keys() == {"шмыг*"}
    rows = collect_by_doc_id(
        score_toxicity(
            create_documents_df(
                spark, ["ра Шмыглому но", f"{generate_text(999, 40, 'cc')} соседка"]
            ),
            model,
        )
    )
    assert rows[0]["score"] > 0.7 > 0.1 > rows[1]["score"]


@pytest.mark.parametrize(("insult", "n_learned"), [("idiot", 1), ("grumbix", 2)])
def test_long_toxic_near_duplicates_do_not_displace_other_insults(
    spark, insult, n_learned
):
    # The insults and surrounding text are synthetic.
    long_text = " ".join(f"w{i:04d}" for i in range(5000))
    texts = [f"{long_text} {insult} {i}" for i in range(40)]
    texts += [f"{generate_text(i, 40, 'cc')} шмыг" for i in range(20)]
    texts += [generate_text(i, 50, "cc") for i in range(100, 500)]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(i, int(i < 60)) for i in range(len(texts))]
    )
    model = fit_toxicity(create_documents_df(spark, texts), labels_df)
    learned_terms = model.lexicon.keys() - ToxicityModel().lexicon.keys()
    assert "шмыг" in learned_terms and len(learned_terms) == n_learned
    assert (
        score_toxicity(create_documents_df(spark, ["ра шмыг но"]), model).first().score
        > 0.7
    )


def test_lexicon_is_independent_of_batch_size(spark, monkeypatch):
    # Synthetic insults. Once "qa" is selected, "qb" scores below "qc", so "qc" is selected instead.
    insults = (
        ["qa qb"] * 20
        + ["qa"] * 15
        + ["qb qc"] * 10
        + ["qc"] * 10
        + ["qd"] * 9
        + ["qe"] * 9
    )
    texts = [
        f"{generate_text(i, 20)} {insult}"
        for i, insult in enumerate([*insults, *[""] * 400])
    ]
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [(i, int(i < len(insults))) for i in range(len(texts))],
    )
    baseline_lexicon = fit_toxicity(
        create_documents_df(spark, texts), labels_df
    ).lexicon
    monkeypatch.setattr(toxicity, "CANDIDATES_AT_ONCE", 2)
    assert (
        fit_toxicity(create_documents_df(spark, texts), labels_df).lexicon
        == baseline_lexicon
    )
    assert baseline_lexicon.keys() - ToxicityModel().lexicon.keys() == {
        "qa",
        "qc",
        "qd",
        "qe",
    }


def test_fit_without_usable_labels_returns_prior(spark):
    model = fit_toxicity(
        create_documents_df(spark, ["text"]),
        create_df(spark, "doc_id long, toxic int", [(0, None), (None, 1)]),
    )
    assert model.lexicon == ToxicityModel().lexicon and model.weights == pytest.approx(
        ToxicityModel().weights
    )


def test_held_out_accuracy(spark, typical):
    rows = collect_by_doc_id(toxicity_scores(spark, typical))
    labels = stored(typical, "labels")
    assert all(
        row["held_out"] == (get_fold(doc_id, 3) == 1) for doc_id, row in rows.items()
    )
    outcomes = [
        (labels[doc_id]["toxic"], rows[doc_id]["predicted"])
        for doc_id in labels
        if rows[doc_id]["held_out"]
    ]
    assert outcomes.count((0, 1)) == 0 and outcomes.count((1, 1)) > 3 * outcomes.count(
        (1, 0)
    )
