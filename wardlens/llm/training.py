"""Size-limited sampling of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike
from wardlens.llm.corpus import key_columns, select_keyed_texts, sanitized_text
from wardlens.operators.joins import null_safe_join
from wardlens.sources.scratch import materialize


class SampleLimits(NamedTuple):
    """Maximum rows and text bytes in a training sample. A single text may use at most a quarter of the byte limit."""

    rows: int = 10_000
    text_bytes: int = 32 << 20


def to_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary ``label`` per non-null ``doc_id``. Null labels are ignored, and conflicts resolve to 1."""
    label = F.max((F.col(column).cast("double") > 0).cast("int")).alias("label")
    return (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(label).dropna()
    )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame | str,
    limits: SampleLimits,
    *extra_cols: ColumnLike,
    balanced: bool = False,
) -> DataFrame:
    """Sample the labelled documents, returning ``text_hash``, ``label``, ``extra_cols`` and the full ``text``.

    ``labels`` is a column name in ``docs`` or the output of ``to_binary_labels``. Texts are deduplicated, keeping
    the maximum label. Sampling is by text hash, so it is independent of ids and partitioning. A ``balanced`` sample
    gives each label an equal share, provided it has enough texts. Only the sampled texts are shuffled.
    """
    size = F.octet_length(sanitized_text()).cast("long").alias("size")
    if isinstance(labels, str):
        labelled = docs.select(*key_columns(), size, F.col(labels).alias("label"))
    else:
        labelled = null_safe_join(docs.select(*key_columns(), size), labels, ["doc_id"])
    eligible = labelled.filter(
        F.col("label").isNotNull() & (F.col("size") <= limits.text_bytes // 4)
    )
    texts = eligible.groupBy("text_hash", "size").agg(F.max("label").alias("label"))
    sort_key = F.shiftrightunsigned("text_hash", 1).cast("double")
    if balanced:
        texts = materialize(texts)
        texts = null_safe_join(texts, texts.groupBy("label").count(), ["label"])
        sort_key = sort_key * F.col("count")
    sampled = texts.orderBy(sort_key, "text_hash").limit(limits.rows).toArrow()
    sampled = sampled.slice(
        0,
        np.searchsorted(
            np.cumsum(sampled["size"].to_numpy()), limits.text_bytes, "right"
        ),
    )
    sampled_labels = docs.sparkSession.createDataFrame(sampled, texts.schema).select(
        "text_hash", "label"
    )
    sampled_docs = (
        select_keyed_texts(docs, *extra_cols)
        .drop("doc_id")
        .join(F.broadcast(sampled_labels), "text_hash")
    )
    return (
        sampled_docs.groupBy("text_hash")
        .agg(F.min(F.struct("*")).alias("row"))
        .select("row.*")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
