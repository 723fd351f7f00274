"""Document quality scoring with a factorisation machine (Rendle, "Factorization Machines", 2010).

Each feature (structure statistic, hashed word or metadata value) has a linear weight and a short latent vector.
Pairwise interactions are dot products of these vectors. Their total is half the difference between the square of the
sum and the sum of the squares, so scoring is linear in the number of features and runs in one pass with no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardlens.llm.chunks import Columns, map_text_to_columns, split_words
from wardlens.llm.corpus import select_keyed_texts
from wardlens.llm.measures import RATIOS, compute_text_counts
from wardlens.llm.sparse import SPARSE_COLUMNS, SparseRows
from wardlens.llm.training import SampleLimits, to_binary_labels, draw_sample, sigmoid

SLOT_BITS = 16
# The first feature indices hold the ratios and the log word count; words and metadata are hashed into the rest.
NUM_STATISTICS = len(RATIOS) + 1
# Statistics are clipped to this many standard deviations from the mean.
MAX_Z_SCORE = 6


class TrainingConfig(NamedTuple):
    """Hyperparameters: the number of latent factors and the AdaGrad settings for minimising log loss."""

    rank: int = 8
    steps: int = 1000
    batch_rows: int = 32
    learning_rate: float = 0.1
    l2: float = 1e-3


class FactorisationMachine(NamedTuple):
    """A factorisation machine with one ``linear`` weight and one row of ``factors`` per feature index."""

    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """Compute each row's logit as the sum of the bias, linear terms and pairwise interactions."""
        scaled = self.factors.take(features.slots, axis=0) * features.weights[:, None]
        interactions = (features.sum(scaled) ** 2).sum(axis=1) - features.sum(
            np.einsum("ij,ij->i", scaled, scaled)
        )
        return (
            self.bias
            + features.sum(self.linear[features.slots] * features.weights)
            + interactions / 2
        )


class QualityModel(NamedTuple):
    """A fitted factorisation machine with its metadata column names and standardisation parameters."""

    machine: FactorisationMachine
    metadata: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_limits: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` on a bounded sample of the labelled documents.

    ``metadata`` lists columns of ``docs``. Numeric values are bucketed by power of two, and null is its own category.
    If there are no labelled documents, the model scores everything 0.5.
    """
    sample = draw_sample(
        docs,
        to_binary_labels(labels, "quality"),
        sample_limits,
        _metadata_hashes(docs, metadata),
    )
    examples = (
        map_text_to_columns(
            sample, lambda chunk: extract_features(chunk).to_arrow(), SPARSE_COLUMNS
        )
        .toArrow()
        .sort_by("text_hash")
    )
    features = SparseRows.from_arrow(examples)
    statistics = (
        features.weights[features.slots < NUM_STATISTICS]
        if len(examples)
        else np.zeros(NUM_STATISTICS)
    )
    statistics = statistics.reshape(-1, NUM_STATISTICS)
    means = statistics.mean(axis=0)
    stddevs = np.maximum(statistics.std(axis=0), 0.01)
    fm = train_factorisation_machine(
        _standardise(features, means, stddevs), examples["label"].to_numpy(), config
    )
    return QualityModel(fm, tuple(metadata), means, stddevs)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's key and ``score``, the predicted probability that the document is of good quality.

    Null texts are scored as empty, with all statistics 0. Long texts are not truncated. Rows with the same text and
    metadata get the same score, and duplicates are kept. Empty input produces empty output. Other columns are ignored.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        features = _standardise(extract_features(chunk), model.means, model.deviations)
        return {"score": sigmoid(model.machine.logits(features).astype(float))}

    return map_text_to_columns(
        select_keyed_texts(docs, _metadata_hashes(docs, model.metadata)),
        score_chunk,
        "score double",
    ).drop("metadata")


def extract_features(chunk: pa.RecordBatch) -> SparseRows:
    """Build each row's features: statistics, square roots of relative hashed term frequencies, and one-hot metadata."""
    words = split_words(chunk["text"])
    counts = compute_text_counts(chunk["text"], words)
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    statistics = np.log1p(np.column_stack([*ratios, counts["n_words"]]))
    metadata_indices = _hash_to_feature_indices(
        chunk["metadata"].flatten().to_numpy()
    ).reshape(len(chunk), -1)
    term_counts = SparseRows.count(
        words.rows << SLOT_BITS | _hash_to_feature_indices(words.hashes()),
        SLOT_BITS,
        len(chunk),
    )

    feature_indices = np.column_stack(
        [np.tile(np.arange(NUM_STATISTICS), (len(chunk), 1)), metadata_indices]
    )
    weights = np.column_stack([statistics, np.ones(metadata_indices.shape)])
    term_weights = np.sqrt(
        term_counts.weights / term_counts.spread(counts["n_words"])
    ).astype(np.float32)
    insert_positions = np.repeat(term_counts.bounds[:-1], feature_indices.shape[1])
    return SparseRows(
        term_counts.bounds + np.arange(len(chunk) + 1) * feature_indices.shape[1],
        np.insert(term_counts.slots, insert_positions, feature_indices.ravel()),
        np.insert(term_weights, insert_positions, weights.ravel()),
    )


def train_factorisation_machine(
    features: SparseRows, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> FactorisationMachine:
    """Train with AdaGrad on random mini-batches. Each step updates only the bias and the features in its batch."""
    rng = np.random.default_rng(0)
    # Column 0 holds the linear weights, and the last row holds the bias.
    params = np.zeros(((1 << SLOT_BITS) + 1, 1 + config.rank), np.float32)
    fm = FactorisationMachine(params[-1, :1], params[:-1, 0], params[:-1, 1:])
    active_indices = np.unique(features.slots)
    fm.factors[active_indices] = rng.normal(0, 0.05, (len(active_indices), config.rank))
    squared_gradient_sums = np.full_like(params, 1e-3)
    for _ in range(config.steps if len(labels) else 0):
        row_indices = rng.integers(len(labels), size=config.batch_rows)
        batch = features.take(row_indices)
        feature_indices, local_indices = np.unique(batch.slots, return_inverse=True)
        batch = batch._replace(slots=local_indices)
        batch_fm = FactorisationMachine(
            fm.bias, fm.linear[feature_indices], fm.factors[feature_indices]
        )
        errors = (sigmoid(batch_fm.logits(batch)) - labels[row_indices]) / len(
            row_indices
        )
        weighted_errors = batch.spread(errors) * batch.weights
        cross_terms = (
            batch.spread(batch.dot(batch_fm.factors))
            - batch_fm.factors.take(local_indices, axis=0) * batch.weights[:, None]
        )
        update_indices = np.append(feature_indices, -1)
        gradient = config.l2 * params[update_indices]
        gradient[:-1] += np.column_stack(
            [
                np.bincount(local_indices, weighted_errors * column)
                for column in (1, *cross_terms.T)
            ]
        )
        gradient[-1, 0] = errors.sum()
        squared_gradient_sums[update_indices] += gradient**2
        params[update_indices] -= (
            config.learning_rate
            * gradient
            / np.sqrt(squared_gradient_sums[update_indices])
        )
    return FactorisationMachine(*map(np.ascontiguousarray, fm))


def _metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if isinstance(docs.select(name).schema[0].dataType, NumericType):
            return F.signum(name) * F.floor(
                F.log2(1 + F.abs(F.col(name).cast("double")))
            )
        return F.col(name)

    return (
        F.array(*(F.xxhash64(F.lit(name), to_category(name)) for name in column_names))
        .cast("array<long>")
        .alias("metadata")
    )


def _hash_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return NUM_STATISTICS + (hashes % ((1 << SLOT_BITS) - NUM_STATISTICS)).astype(
        np.int64
    )


def _standardise(
    features: SparseRows, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    weights = features.weights.copy()
    is_statistic = features.slots < NUM_STATISTICS
    z_scores = (weights[is_statistic].reshape(-1, NUM_STATISTICS) - means) / stddevs
    weights[is_statistic] = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE).ravel()
    return features._replace(weights=weights)
