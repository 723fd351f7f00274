"""Detect and redact personally identifiable information (PII).

Well-formed identifiers are matched by rules and always reported. A semi-Markov conditional random field labels the
rest of each line, predicting boundaries and types jointly. It detects what strict patterns miss: obfuscated
addresses, national phone numbers, mistyped card numbers, social security numbers, access secrets and titled names.

Detection runs in a single pass with no shuffle. Every span of every line is considered: spans are pruned in bulk
using a bound on their score, and the remaining ones are scored exactly.
"""

import itertools
import warnings
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.chunks import Columns, map_text_to_columns
from wardlens.llm.corpus import select_keyed_texts, sanitized_text
from wardlens.llm.identifiers import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_rule_based_spans,
)
from wardlens.llm.semi_crf import Lattice, SemiCrf, fit_semi_crf
from wardlens.llm.span_bounds import SpanBounds
from wardlens.llm.span_examples import generate_synthetic_examples
from wardlens.llm.span_features import MAX_TOKENS, generate_candidate_spans
from wardlens.llm.training import SampleLimits, draw_sample

# Long numeric lines produce many candidates per token, so prune them in batches to limit memory use.
SEGMENT_BATCH_SIZE = 4096

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, certain: boolean>>"
)


def find_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Return each row's key and PII ``spans``, with ``kind``, ``start``, ``end`` and ``certain`` (true if rule-based).

    Offsets are in code points, and ends are exclusive. Spans are sorted by kind (``identifiers.PII_KINDS``, then the
    others by name) and start. Rule-based spans of different kinds may overlap. Predicted spans never overlap another
    span, and none is added when labellings tie. If ``model`` is omitted, one is fitted on synthetic examples.

    Null and empty texts have no spans. Long texts are not truncated. Duplicate rows get identical results.
    Empty input produces empty output. Other columns are ignored.
    """
    model = model or default_span_model()
    bounds = SpanBounds(model)
    return map_text_to_columns(
        select_keyed_texts(docs),
        lambda chunk: {"spans": _detect_spans(chunk["text"], model, bounds)},
        _SPANS_SCHEMA,
    )


def redact_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Like ``find_personal_data``, but return the ``redacted`` text with each span replaced by ``<kind>``."""
    model = model or default_span_model()
    bounds = SpanBounds(model)

    def redact_chunk(chunk: pa.RecordBatch) -> Columns:
        spans = _detect_spans(chunk["text"], model, bounds)
        return {"redacted": list(map(_redact_text, chunk["text"].to_pylist(), spans))}

    return map_text_to_columns(
        select_keyed_texts(docs), redact_chunk, "redacted string"
    )


def fit_span_model(
    annotated_docs: DataFrame, sample_limits: SampleLimits = SampleLimits(2000, 1 << 20)
) -> SemiCrf:
    """Fit a model on the synthetic examples plus a bounded sample of rows with ``text`` and fully annotated ``spans``.

    Warns about spans that cannot be learned because they are not 1 to ``MAX_TOKENS`` whole tokens on a single line.
    """
    texts = annotated_docs.select(
        F.lit(None).alias("doc_id"), sanitized_text(), "spans"
    )
    rows = (
        draw_sample(texts, "spans", sample_limits)
        .toArrow()
        .sort_by("text_hash")
        .to_pylist()
    )
    annotated_examples = (
        (row["text"], [Span(*map(span.get, Span._fields)) for span in row["label"]])
        for row in rows
    )
    return _fit_from_texts(
        itertools.chain(generate_synthetic_examples(), annotated_examples)
    )


def default_span_model() -> SemiCrf:
    """Fit a model on the synthetic examples only. This takes a few seconds."""
    return _fit_from_texts(generate_synthetic_examples())


def predict_spans(
    line: str,
    rule_spans: Sequence[Span],
    model: SemiCrf,
    candidate_ranges: Iterable[Sequence[int]] | None = None,
) -> list[Span]:
    """Return the entities in a line's best labelling with ``rule_spans`` fixed, limited to ``candidate_ranges`` if given."""
    candidates, candidate_iter = [], generate_candidate_spans(
        line, rule_spans, candidate_ranges
    )
    while batch := list(itertools.islice(candidate_iter, SEGMENT_BATCH_SIZE)):
        candidates += itertools.compress(
            batch, model.could_be_chosen([segment for _, _, segment in batch])
        )
    if not candidates:
        return []
    best_path = Lattice(
        [segment for _, _, segment in candidates], model.feature_rows
    ).best(model)
    return [
        Span(model.kinds[label], *candidates[index][:2]) for index, label in best_path
    ]


def _fit_from_texts(annotated_texts: Iterable[tuple[str, Sequence[Span]]]) -> SemiCrf:
    examples, n_unlearnable = [], 0
    for text, spans in annotated_texts:
        kinds, offset = {(span.start, span.end): span.kind for span in spans}, 0
        for line in text.split("\n"):
            rule_spans = find_rule_based_spans(line)
            candidates = list(generate_candidate_spans(line, rule_spans))
            span_ranges = (
                (offset + start, offset + end) for start, end, _ in candidates
            )
            entities = {
                index: kinds.pop(span_range)
                for index, span_range in enumerate(span_ranges)
                if span_range in kinds
            }
            examples.append(([segment for _, _, segment in candidates], entities))
            for _, start, end in rule_spans:
                kinds = {
                    span_range: kind
                    for span_range, kind in kinds.items()
                    if span_range[1] <= offset + start or offset + end <= span_range[0]
                }
            offset += len(line) + 1
        n_unlearnable += len(kinds)
    if n_unlearnable:
        warnings.warn(
            f"{n_unlearnable} spans are not learned: each must be 1 to {MAX_TOKENS} whole tokens of a line"
        )
    return fit_semi_crf(examples)


def _detect_spans(
    texts: pa.Array, model: SemiCrf, bounds: SpanBounds
) -> list[list[tuple]]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    row_indices = pc.list_parent_indices(lines_per_text).to_numpy()
    global_offsets = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1))
    line_offsets = (
        global_offsets[:-1] - global_offsets[np.searchsorted(row_indices, row_indices)]
    ).tolist()
    ranges_by_line = bounds.promising("\n".join(texts.to_pylist()))
    spans_per_text = [[] for _ in range(len(texts))]
    for line_index in {
        *ranges_by_line,
        *pc.indices_nonzero(
            pc.match_substring_regex(lines, PREFILTER_PATTERN)
        ).to_pylist(),
    }:
        line, offset = lines[line_index].as_py(), line_offsets[line_index]
        rule_spans = find_rule_based_spans(line)
        model_spans = (
            predict_spans(
                line,
                rule_spans,
                model,
                map(np.ndarray.tolist, ranges_by_line[line_index]),
            )
            if line_index in ranges_by_line
            else []
        )
        for spans, is_certain in ((rule_spans, True), (model_spans, False)):
            spans_per_text[row_indices[line_index]] += [
                (kind, offset + start, offset + end, is_certain)
                for kind, start, end in spans
            ]
    kind_ranks = {kind: rank for rank, kind in enumerate(PII_KINDS)}
    return [
        sorted(spans, key=lambda span: (kind_ranks.get(span[0], len(PII_KINDS)), span))
        for spans in spans_per_text
    ]


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
