"""Tests for rule-based PII detection and the span model that covers what the rules miss. All PII is synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support import create_df, collect_tuples
from wardlens.llm.identifiers import find_rule_based_spans
from wardlens.llm.personal_data import (
    default_span_model,
    fit_span_model,
    predict_spans,
    redact_personal_data,
)
from wardlens.llm.queries import personal_data_spans
from wardlens.llm.semi_crf import Lattice, Segment, SemiCrf
from wardlens.llm.span_bounds import SpanBounds
from wardlens.llm.span_examples import generate_synthetic_examples
from wardlens.llm.span_features import generate_candidate_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            2 * digit - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return default_span_model()


@given(
    st.lists(
        st.sampled_from(
            [
                *"@@...+- (é\n",
                "a",
                "a.b",
                "1",
                "0255",
                "256",
                "1.2",
                "4111",
                "4111111111111111",
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=1500)
def test_rule_based_spans_match_reference_regexes(parts):
    assert find_rule_based_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_rule_based_detection_runs_in_linear_time():
    assert (
        find_rule_based_spans(
            "a" * 10**6 + " " + "7" * 10**6 + " @a.b" * 10**5 + " 1.2.3." + "9" * 10**5
        )
        == []
    )


def test_report_includes_rule_based_spans_without_false_positives(spark, typical):
    rows = collect_by_doc_id(personal_data_spans(spark, typical))
    docs = stored(typical)
    assert rows.keys() == docs.keys()
    for doc_id, row in rows.items():
        text = docs[doc_id]["text"]
        rule_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in rule_spans)
            for kind in PATTERNS
        )
        extra_matches = re.finditer(
            r'\b(?P<card>\d{16})\b|(?<=")(?P<secret>\w{40})', text
        )
        allowed_spans = {
            *rule_spans,
            *(
                f"{match.lastgroup}:{match.start()}:{match.end()}"
                for match in extra_matches
            ),
        }
        assert (
            set(rule_spans)
            <= set(filter(None, row["spans"].split(",")))
            <= allowed_spans
        )
    assert any("secret" in row["spans"] for row in rows.values())


def test_span_boundaries_and_kinds_are_predicted_jointly(spark, model):
    cases = {
        "😀 Ask Dr. Lena Ortiz, or call (212) 555-0147 today.": "😀 Ask Dr. <name>, or call <phone> today.",
        "é\nwrite to lena [at] example [dot] com or l@example.com": "é\nwrite to <email> or <email>",
        "her SSN 078-05-1120 and card 4111 1111 1111 1112 leaked": "her SSN <ssn> and card <card> leaked",
        "dial +1 10.20.30.40 now": "dial <phone> now",
        "On 2024-03-15 version 3.11 cost $1,299.00 at 10:30": "On 2024-03-15 version 3.11 cost $1,299.00 at 10:30",
    }
    redacted_df = (
        redact_personal_data(create_documents_df(spark, cases), model)
        .orderBy("doc_id")
        .select("redacted")
    )
    assert collect_tuples(redacted_df) == list(zip(cases.values()))


def test_held_out_accuracy(model):
    held_out = [
        (line, spans)
        for line, spans in generate_synthetic_examples(340, seed=1)
        if not find_rule_based_spans(line)
    ]
    assert (
        np.mean([predict_spans(line, [], model) == spans for line, spans in held_out])
        > 0.93
    )


def test_learns_new_span_kind_from_annotations(spark):
    prefixes = [f"{generate_text(i, 20)} record " for i in range(40)]
    rows = [
        (f"{prefix}MRN-{i:05d} is open", [("record", len(prefix), len(prefix) + 9)])
        for i, prefix in enumerate(prefixes)
    ]
    model = fit_span_model(
        create_df(
            spark,
            "text string, spans array<struct<kind: string, start: long, end: long>>",
            rows,
        )
    )
    assert predict_spans("see record MRN-70412 first", [], model) == [
        ("record", 11, 20)
    ]


def test_redacts_pii_without_digits_at_signs_or_titles(spark, model):
    # The email address and the secret are synthetic.
    cases = {
        "hello\nwrite to lena at example.com today": "hello\nwrite to <email> today",
        'use api_key = "kQzRwXpLmNvBtYcHdGfJsAeU" here': 'use api_key = "<secret>" here',
        "we met at noon. Then we left": "we met at noon. Then we left",
    }
    redacted_df = (
        redact_personal_data(create_documents_df(spark, cases), model)
        .orderBy("doc_id")
        .select("redacted")
    )
    assert collect_tuples(redacted_df) == list(zip(cases.values()))


def test_learns_names_without_titles_and_warns_on_unlearnable_spans(spark):
    # The names are synthetic.
    parts = [
        (f"{generate_text(i, 6)} signed ", generate_text(-i, 2)[:-1].title())
        for i in range(1, 60)
    ]
    rows = [
        (f"{prefix}{name} today", [("name", len(prefix), len(prefix + name))])
        for prefix, name in parts
    ]
    rows.append(("half a word", [("name", 0, 2)]))
    annotated_df = create_df(
        spark,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
        rows,
    )
    with pytest.warns(UserWarning, match="^1 spans are not learned"):
        model = fit_span_model(annotated_df)
    redacted_df = redact_personal_data(
        create_documents_df(spark, ["it was signed Lena Ortiz today"]), model
    )
    assert redacted_df.first().redacted == "it was signed <name> today"


@pytest.mark.parametrize("noise", [0, 1, 3])
def test_span_bounds_retain_all_viable_candidates(model, noise):
    model = model._replace(
        weights=model.weights
        + np.random.default_rng(0).normal(0, noise, model.weights.shape)
    )
    text = "\n".join(
        [
            *(line for line, _ in generate_synthetic_examples(300, seed=3)),
            *EDGE_CASE_TEXTS[1:],
            "+٣² (a) b_c—ǅ",
            "",
        ]
    )
    ranges_by_line = SpanBounds(model).promising(text)
    for i, line in enumerate(text.split("\n")):
        if segments := [segment for _, _, segment in generate_candidate_spans(line)]:
            viable_ranges = {
                segment[:2]
                for segment in itertools.compress(
                    segments, model.could_be_chosen(segments)
                )
            }
            assert (
                viable_ranges
                <= set(map(tuple, ranges_by_line.get(i, [])))
                <= {segment[:2] for segment in segments}
            )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    token_ranges = [
        (start, stop)
        for start, stop in itertools.combinations(range(5), 2)
        if stop - start <= 2
    ]
    segments = [
        Segment(*token_range, (str(token_range),)) for token_range in token_ranges
    ]
    feature_rows = {
        segment.features[0]: row for row, segment in enumerate(segments, start=1)
    }
    model = SemiCrf(
        ["", "a", "b"],
        feature_rows,
        rng.normal(size=(len(feature_rows) + 1, 3)),
        rng.normal(size=(3, 3)),
    )

    def enumerate_paths(start):
        if start == 4:
            yield ()
            return
        entities = [
            ((i, label), seg.stop)
            for i, seg in enumerate(segments)
            if seg.first == start
            for label in (1, 2)
        ]
        for step, stop in [((None, 0), start + 1), *entities]:
            yield from ((step, *rest) for rest in enumerate_paths(stop))

    def path_weight(path):
        transition_score = sum(
            model.transitions[pair]
            for pair in itertools.pairwise([0, *(label for _, label in path), 0])
        )
        return np.exp(
            transition_score
            + sum(model.weights[i + 1, label] for i, label in path if label)
        )

    lattice = Lattice(segments, feature_rows)
    expected = np.zeros((len(segments), 3))
    for path in enumerate_paths(0):
        for step in (step for step in path if step[1]):
            expected[step] += path_weight(path)
    assert lattice.best(model) == [
        step for step in max(enumerate_paths(0), key=path_weight) if step[1]
    ]
    assert lattice.expectations(model)[0] == pytest.approx(
        expected / sum(map(path_weight, enumerate_paths(0)))
    )


def test_segment_pruning_does_not_change_predictions(model):
    for line, _ in generate_synthetic_examples(200, seed=2):
        segments = [segment for _, _, segment in generate_candidate_spans(line)]
        best_path = Lattice(segments, model.feature_rows).best(model)
        assert all(model.could_be_chosen(segments)[index] for index, _ in best_path)
        assert [span.kind for span in predict_spans(line, [], model)] == [
            model.kinds[label] for _, label in best_path
        ]
