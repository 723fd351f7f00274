"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Each matched clause adds exp(path weight) to a cumulative hazard, and the score is 1 - exp(-hazard), as in a
noisy-OR model. Training extends the insult lexicon with words and stems that predict toxic labels, in any
language, and then fits the feature weights to the labels, starting from their priors.
"""

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.chunks import (
    Batches,
    Columns,
    map_text_to_columns,
    map_batches,
    split_alphanumeric_words,
    iter_text_chunks,
)
from wardlens.llm.corpus import select_keyed_texts
from wardlens.llm.toxicity_grammar import (
    INSULT,
    OTHER,
    PRIOR_WEIGHTS,
    VIOLENCE,
    WORD_CLASSES,
    build_clause_grammar,
)
from wardlens.llm.training import SampleLimits, to_binary_labels, draw_sample
from wardlens.llm.transducers import best_path
from wardlens.operators.joins import null_safe_join
from wardlens.sources.scratch import staged

# Feature name for the baseline hazard, which applies even when no clause matches.
BACKGROUND = "background"
STEM_LENGTHS = (4, 5, 6)
# Minimum fraction of texts containing a learned term that must be toxic. Stems risk more false positives.
MIN_WORD_PRECISION = 0.6
MIN_STEM_PRECISION = 0.95
# Number of candidate terms fetched per batch. Bounds memory without affecting which terms are learned.
CANDIDATES_AT_ONCE = 4096
PRIOR_DEVIATION = 1.5
FITTING_STEPS = 300

_CLAUSE_ENDS = ".!?;"
_CONTRACTIONS = {
    "n['’]t\\b": " not",
    "['’]ll\\b": " will",
    '["“”„«»]': ' " ',
    '[^\\pL\\pM\\pN"]+': " ",
}
_CLAUSES = (
    "clauses array<struct<clause: string, weight: double, features: array<string>>>"
)


class ToxicityModel(NamedTuple):
    """A lexicon mapping words and stems to word classes, and the grammar's feature weights."""

    lexicon: Mapping[str, str] = {
        word: word_class
        for word_class, words in WORD_CLASSES.items()
        for word in words.split()
    }
    weights: Mapping[str, float] = PRIOR_WEIGHTS | {BACKGROUND: -4.0}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=30_000, text_bytes=96 << 20),
    prior: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit ``labels.toxic`` on a bounded sample without collecting its texts. Return ``prior`` if there are no labels."""
    with staged(draw_sample(docs, to_binary_labels(labels, "toxic"), limits)) as sample:
        model = prior._replace(
            lexicon=dict.fromkeys(_learn_insults(sample, prior), INSULT)
            | dict(prior.lexicon)
        )
        paths = _with_clauses(sample, model).select(
            "text_hash", "label", F.col("clauses.features").alias("paths")
        )
        paths = paths.withColumn(
            "features", F.explode(F.array_append("paths", F.lit([BACKGROUND])))
        )
        path_counts = (
            paths.groupBy("text_hash", "label", "features")
            .count()
            .orderBy("text_hash", "features")
            .toArrow()
        )
    return model._replace(weights=_fit_weights(path_counts, prior.weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's key, matched ``clauses`` with their weights and features, and a ``score`` from 0 to 1.

    Null or empty texts match no clauses and get the background score. Long texts are not truncated, and a toxic
    clause is not diluted by the surrounding text. Identical texts get the same score, and duplicate rows are
    preserved. Empty input returns an empty result. Other columns are ignored.
    """
    background = F.lit(math.exp(model.weights[BACKGROUND]))
    hazard = F.aggregate(
        "clauses", background, lambda acc, clause: acc + F.exp(clause["weight"])
    )
    return _with_clauses(select_keyed_texts(docs), model).withColumn(
        "score", -F.expm1(-hazard)
    )


def _with_clauses(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the matched ``clauses``. Clauses with no candidate head word are skipped, as the grammar would reject them."""
    grammar = build_clause_grammar()
    head_pattern = _build_term_pattern(model, INSULT, VIOLENCE)
    stem_lengths = sorted(
        {len(term) - 1 for term in model.lexicon if term.endswith("*")}, reverse=True
    )

    def to_token(word: str) -> tuple[str, str]:
        for term in (word, *(f"{word[:length]}*" for length in stem_lengths)):
            if term in model.lexicon:
                return model.lexicon[term], term
        return OTHER, word

    def match_clauses(chunk: pa.RecordBatch) -> Columns:
        lines = pc.utf8_lower(chunk["text"])
        for delimiter in _CLAUSE_ENDS:
            lines = pc.replace_substring(lines, delimiter, "\n")
        clause_lists = pc.split_pattern(lines, "\n")
        has_head = pc.match_substring_regex(clause_lists.flatten(), head_pattern)
        rows = pc.list_parent_indices(clause_lists).filter(has_head)
        clauses = clause_lists.flatten().filter(has_head)
        for pattern, replacement in _CONTRACTIONS.items():
            clauses = pc.replace_substring_regex(clauses, pattern, replacement)
        matches = [[] for _ in range(len(chunk))]
        for row, clause in zip(rows.to_pylist(), clauses.to_pylist()):
            if path := best_path(grammar, map(to_token, clause.split()), model.weights):
                matches[row].append((clause.strip(), *path))
        return {"clauses": matches}

    return map_text_to_columns(texts, match_clauses, _CLAUSES)


def _build_term_pattern(model: ToxicityModel, *word_classes: str) -> str:
    """Build a regex that matches lexicon terms of the given word classes in lowercase text."""
    terms = (
        term for term, word_class in model.lexicon.items() if word_class in word_classes
    )
    patterns = (
        re.escape(term[:-1]) if term.endswith("*") else f"{re.escape(term)}(?:[^a-z]|$)"
        for term in terms
    )
    return f"(?:^|[^a-z])(?:{'|'.join(patterns)})"


def _learn_insults(sample: DataFrame, prior: ToxicityModel) -> list[str]:
    """Learn terms that cover the toxic texts containing no known insult.

    Terms are selected greedily, and only uncovered texts count as support. This avoids learning a harmless word
    that co-occurs with an insult, however many near-duplicates contain both. Top candidates are fetched in
    batches until no remaining term exceeds the log-likelihood ratio (LLR) threshold.
    """
    label_counts = dict(sample.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return []
    base_rate = label_counts[1] / sum(label_counts.values())
    learned_terms = []
    with staged(_count_terms(sample).filter(F.col("texts") > 1)) as terms:
        # Multiple-testing correction: the likelihood ratio must exceed the number of terms tested.
        min_llr = math.log(1 + terms.count())
        min_precision = F.when(
            F.col("term").endswith("*"), MIN_STEM_PRECISION
        ).otherwise(MIN_WORD_PRECISION)
        candidates = terms.filter(
            (F.col("toxic") >= min_precision * F.col("texts"))
            & ~F.col("term").isin(*prior.lexicon)
        )
        while True:
            with staged(_filter_uncovered_texts(sample, prior, learned_terms)) as texts:
                batch = _fetch_top_terms(texts, candidates, base_rate, min_llr)
                if not len(batch):
                    return learned_terms
                present = _collect_presence_matrix(
                    texts, batch["term"].combine_chunks()
                )
            is_last_batch = len(batch) < CANDIDATES_AT_ONCE
            selected = list(
                _greedy_set_cover(
                    present,
                    batch["clean"].to_numpy(),
                    base_rate,
                    min_llr,
                    is_last_batch,
                )
            )
            learned_terms += [batch["term"][index].as_py() for index in selected]
            if is_last_batch or not selected:
                return learned_terms


def _filter_uncovered_texts(
    sample: DataFrame, prior: ToxicityModel, learned_terms: list[str]
) -> DataFrame:
    """Return the toxic texts that contain no insult from ``prior`` and none of the ``learned_terms``."""
    insult_pattern = _build_term_pattern(prior, INSULT)
    terms = pa.array(learned_terms, pa.string())

    def filter_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            covered = pc.match_substring_regex(
                pc.utf8_lower(chunk["text"]), insult_pattern
            ).to_numpy(zero_copy_only=False)
            if len(terms):
                covered = covered | _build_presence_matrix(chunk["text"], terms).any(
                    axis=1
                )
            yield {name: chunk[name].filter(~covered) for name in chunk.schema.names}

    toxic_texts = sample.filter(F.col("label") == 1).select("label", "text")
    return map_batches(toxic_texts, filter_batches, toxic_texts.schema)


def _fetch_top_terms(
    texts: DataFrame, terms: DataFrame, base_rate: float, min_llr: float
) -> pa.Table:
    """Collect the top batch of ``terms`` by log-likelihood ratio on the toxic ``texts``, sorted in tie-break order."""
    term_counts = null_safe_join(
        terms,
        _count_terms(texts).select("term", F.col("toxic").alias("support")),
        ["term"],
    )
    support = F.col("support")
    clean = F.col("texts") - F.col("toxic")
    precision = F.least(
        F.greatest(support / F.greatest(support + clean, F.lit(1)), F.lit(base_rate)),
        F.lit(1 - 1e-9),
    )
    llr = support * F.log(precision / base_rate) + clean * F.log(
        (1 - precision) / (1 - base_rate)
    )
    eligible = term_counts.filter((precision >= MIN_WORD_PRECISION) & (llr > min_llr))
    scored = eligible.withColumns(
        {"evidence": llr, "clean": clean, "length": F.length("term")}
    )
    batch = (
        scored.orderBy(F.desc("evidence"), F.desc("toxic"), "length", "term")
        .limit(CANDIDATES_AT_ONCE)
        .toArrow()
    )
    return batch.sort_by(
        [("toxic", "descending"), ("length", "ascending"), ("term", "ascending")]
    )


def _collect_presence_matrix(texts: DataFrame, terms: pa.Array) -> np.ndarray:
    """Run ``_build_presence_matrix`` on all texts and collect the result, bit-packed for transfer to the driver."""

    def pack_presence(chunk: pa.RecordBatch) -> Columns:
        return {
            "present": [
                row.tobytes()
                for row in np.packbits(
                    _build_presence_matrix(chunk["text"], terms), axis=1
                )
            ]
        }

    bitmaps = (
        map_text_to_columns(texts, pack_presence, "present binary")
        .toArrow()["present"]
        .to_pylist()
    )
    packed = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)
    return np.unpackbits(packed, axis=1, count=len(terms)).view(bool)


def _build_presence_matrix(texts: pa.Array, terms: pa.Array) -> np.ndarray:
    """Build a boolean document-term matrix indicating which texts contain which terms."""
    present = np.zeros((len(texts), len(terms) + 1), bool)
    for vocabulary, rows, codes in _extract_terms(texts):
        present[
            rows, pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()[codes]
        ] = True
    return present[:, :-1]


def _greedy_set_cover(
    present: np.ndarray,
    clean: np.ndarray,
    base_rate: float,
    min_llr: float,
    is_last_batch: bool,
) -> Iterator[int]:
    """Greedily yield column indices of the toxic document-term matrix by log-likelihood ratio against the base rate.

    Ratios can only decrease as texts are covered, so no term in a later batch can outrank a selection that is at
    or above this batch's lowest initial rank. Unless ``is_last_batch`` is set, selection stops below that cutoff.
    """

    def compute_llr(support: np.ndarray) -> np.ndarray:
        precision = np.clip(
            support / np.maximum(support + clean, 1), base_rate, 1 - 1e-9
        )
        llr = support * np.log(precision / base_rate) + clean * np.log(
            (1 - precision) / (1 - base_rate)
        )
        return np.where(precision >= MIN_WORD_PRECISION, llr, 0)

    support, uncovered = present.sum(axis=0), np.ones(len(present), bool)
    cutoff = min((llr, -column) for column, llr in enumerate(compute_llr(support)))
    while True:
        llr = compute_llr(support)
        best = int(llr.argmax())
        if llr[best] <= min_llr or (not is_last_batch and (llr[best], -best) < cutoff):
            return
        yield best
        newly_covered = uncovered & present[:, best]
        support, uncovered = (
            support - present[newly_covered].sum(axis=0),
            uncovered & ~newly_covered,
        )


def _count_terms(sample: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``term``, overall (``texts``) and among toxic texts (``toxic``)."""

    def count_per_chunk(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            labels = chunk["label"].to_numpy()
            for vocabulary, rows, codes in _extract_terms(chunk["text"]):
                yield {
                    "term": vocabulary,
                    "texts": np.bincount(codes, minlength=len(vocabulary)),
                    "toxic": np.bincount(
                        codes[labels[rows] == 1], minlength=len(vocabulary)
                    ),
                }

    by_term = map_batches(
        sample, count_per_chunk, "term string, texts long, toxic long"
    ).groupBy("term")
    return by_term.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield a vocabulary and its distinct (row, code) pairs as two arrays, for whole words and for each stem length."""
    words = split_alphanumeric_words(texts)
    packed_pairs = np.sort(words.rows << 32 | words.codes)
    rows, codes = np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 1 << 32
    )
    yield words.vocabulary, rows, codes
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            words.vocabulary, length, 1 << 30, "*"
        ).dictionary_encode()
        has_stem = (pc.utf8_length(words.vocabulary).to_numpy() >= length)[codes]
        packed_pairs = np.sort(
            rows[has_stem] << 32 | stems.indices.to_numpy()[codes[has_stem]]
        )
        yield stems.dictionary, *np.divmod(
            packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 1 << 32
        )


def _fit_weights(paths: pa.Table, priors: Mapping[str, float]) -> dict[str, float]:
    """Fit MAP weights under Gaussian priors from per-text path counts, using Rprop-style adaptive step sizes."""
    features = paths["features"].combine_chunks()
    names = sorted({*priors, *features.flatten().unique().to_pylist()})
    feature_ids = pc.index_in(features.flatten(), pa.array(names)).to_numpy()
    path_ids = pc.list_parent_indices(features).to_numpy()
    _, text_ids = np.unique(paths["text_hash"].to_numpy(), return_inverse=True)
    is_toxic = paths["label"].to_numpy() == 1
    counts = paths["count"].to_numpy()
    prior = np.array([priors.get(name, 0.0) for name in names])
    weights = prior
    step_sizes = np.full(len(names), 0.05)
    prev_direction = 0
    for _ in range(FITTING_STEPS):
        hazards = counts * np.exp(
            np.bincount(path_ids, weights[feature_ids], len(paths))
        )
        total_hazards = np.bincount(text_ids, hazards)[text_ids].clip(1e-12, 100)
        gradients = hazards * np.where(is_toxic, 1 / np.expm1(total_hazards), -1)
        direction = np.sign(
            np.bincount(feature_ids, gradients[path_ids], len(names))
            - (weights - prior) / PRIOR_DEVIATION**2
        )
        step_sizes = np.minimum(
            step_sizes * np.where(direction == -prev_direction, 0.5, 1.2), 0.5
        )
        weights = weights + step_sizes * direction
        prev_direction = direction
    return dict(zip(names, weights.tolist()))
