"""Quality rules whose thresholds adapt to each language and source.

German words are longer than English ones, and a code forum uses more symbols than a newspaper, so one fixed
cutoff suits neither. Here each ratio is sketched per language and source over all documents, and a document
is rejected if it lies far outside the quartiles of its own group. Fences, unlike percentiles, reject nothing
from a group that is clean. A text weighs the same however many copies it has, so no flood of them sets the norm.

Most clean texts have no faults of a kind, so the quartiles of their ratio tend to coincide. The spread then comes
from the texts of the group that do have some.
"""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm import quantile_sketch
from wardlens.llm.chunks import Columns, map_text_to_columns, split_words
from wardlens.llm.corpus import select_keyed_texts, anti_join_documents
from wardlens.llm.measures import COUNT_COLUMNS, RATIOS, compute_text_counts
from wardlens.operators.joins import null_safe_join
from wardlens.sources.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
# No group excuses a text that is shorter, or more repetitive, than this.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The least spread assumed for a short text, in which one fault is a large share. Only non-zero ratios up to these
# count as a group's ordinary faults, so that junk does not widen its own fence.
MIN_SPREAD = {
    "word_length": 0.5,
    "symbols": 0.04,
    "duplicate_lines": 0.15,
    "repeated_words": 0.15,
    "upper_case_words": 0.06,
    "letterless_words": 0.06,
}
# A text is short up to these counts. Beyond them, what it is excused falls in inverse proportion to its length.
SHORT_TEXT_THRESHOLDS = {"n_words": MIN_WORDS, "n_lines": 5}
# Only these can be too low. The others count faults, and no text is the worse for having fewer than its neighbours.
TWO_SIDED_RATIOS = ("word_length",)


class OutlierConfig(NamedTuple):
    """How thresholds follow from a sketch: ``width`` spreads beyond the quartiles.

    The spread is the interquartile range, or the upper quartile of the ordinary non-zero faults if that is more.
    A group with fewer than ``min_documents`` takes the quartiles of its language, or else those of the corpus.
    Likewise for faults that fewer than ``min_faulty_documents`` have; with too few in the corpus, none are ordinary.
    """

    width: float = 3.0
    min_documents: int = 50
    least_spread: Mapping[str, float] = MIN_SPREAD
    min_faulty_documents: int = 20


def drop_low_quality(
    docs: DataFrame, fences: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """The unchanged rows that ``judge_quality`` keeps."""
    return anti_join_documents(
        docs,
        evaluate_quality_rules(docs, fences).filter(~F.col("kept")),
        also_by=GROUP_COLUMNS,
    )


def evaluate_quality_rules(
    docs: DataFrame, fences: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Per row: key, group, ``measures.COUNTS``, ``base_failed``, the ``outliers`` among its ratios, and ``kept``.

    A null or empty text has no words, so it fails the base rule and adds nothing to the sketches. Long texts
    are measured whole. A null language or source is a group like any other. A ratio exactly on its threshold
    passes. Copies of a text count once in their group's sketch, and each is judged. No rows give no rows. Other
    columns are ignored.
    """
    measured = materialize(compute_document_metrics(docs))
    # Storing the thresholds shows their size, so they are broadcast if small; otherwise a hot group is split.
    limits = materialize(
        compute_adaptive_thresholds(materialize(sketch_ratios(measured)), fences)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    outside = (F.when(_is_outlier(name, fences), name) for name in RATIOS)
    judged = null_safe_join(measured, limits, GROUP_COLUMNS, "left").select(
        *measured.columns,
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*outside)).alias("outliers"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """The key, the group and the ``measures.COUNTS`` of every row."""

    def measure(chunk: pa.RecordBatch) -> Columns:
        return compute_text_counts(chunk["text"], split_words(chunk["text"]))

    group = (F.col(name).cast("string").alias(name) for name in GROUP_COLUMNS)
    return map_text_to_columns(
        select_keyed_texts(docs, *group),
        measure,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def sketch_ratios(measured: DataFrame) -> DataFrame:
    """A quantile sketch per group and ``ratio``. Sketches of several corpora may be stored and united."""
    ratios = F.create_map(
        *(part for name in RATIOS for part in (F.lit(name), _ratio(name)))
    )
    texts = measured.select(*GROUP_COLUMNS, "text_hash", *COUNT_COLUMNS).distinct()
    values = texts.select(*GROUP_COLUMNS, F.explode(ratios).alias("ratio", "value"))
    return quantile_sketch.build_sketches(values, [*GROUP_COLUMNS, "ratio"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame, fences: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """One row per group, with maps from each ratio to its thresholds ``low`` and ``high`` and to its ``quartiles``."""

    def most_specific(rows: DataFrame, least: int, least_in_corpus: int) -> DataFrame:
        levels = sketches.select(*GROUP_COLUMNS, "ratio").distinct()
        for name, keys in {
            "own": GROUP_COLUMNS,
            "language": ("lang",),
            "corpus": (),
        }.items():
            found = quantile_sketch.estimate_quantiles(
                rows, [*keys, "ratio"], lower=0.25, upper=0.75
            )
            is_reliable = F.col("n") >= (least if keys else least_in_corpus)
            level = found.select(
                *keys,
                "ratio",
                F.when(is_reliable, F.struct("lower", "upper")).alias(name),
            )
            levels = null_safe_join(levels, level, [*keys, "ratio"], "left")
        return levels.select(
            *GROUP_COLUMNS,
            "ratio",
            F.coalesce("own", "language", "corpus").alias("quartiles"),
        )

    most = F.create_map(
        *(
            F.lit(part)
            for name in RATIOS
            for part in (name, float(fences.least_spread.get(name, 0)))
        )
    )
    is_two_sided = F.col("ratio").isin(*TWO_SIDED_RATIOS)
    value = quantile_sketch.bucket_value()
    ordinary = sketches.filter(
        ~is_two_sided & (value > 0) & (value <= most[F.col("ratio")])
    )
    faults = most_specific(
        ordinary, fences.min_faulty_documents, fences.min_faulty_documents
    )
    groups = most_specific(sketches, fences.min_documents, 0)
    groups = null_safe_join(
        groups,
        faults.withColumnRenamed("quartiles", "faults"),
        [*GROUP_COLUMNS, "ratio"],
    )
    lower = F.col("quartiles.lower")
    upper = F.col("quartiles.upper")
    margin = fences.width * F.greatest(
        upper - lower, F.col("faults.upper"), quantile_sketch.RELATIVE_ERROR * upper
    )
    low = F.when(is_two_sided, lower - margin).otherwise(0.0)
    maps = {"low": low, "high": upper + margin, "quartiles": "quartiles"}
    entries = {
        name: F.collect_list(F.struct("ratio", entry)) for name, entry in maps.items()
    }
    return groups.groupBy(*GROUP_COLUMNS).agg(
        *(F.map_from_entries(listed).alias(name) for name, listed in entries.items())
    )


def _is_outlier(name: str, fences: OutlierConfig) -> Column:
    """Whether a ratio lies beyond its group's thresholds by more than the shortness of the text excuses."""
    length = RATIOS[name][1]
    low = F.col("low")[name]
    high = F.col("high")[name]
    quartiles = F.col("quartiles")[name]
    widest = fences.width * fences.least_spread.get(name, 0)
    excused = (
        widest
        * SHORT_TEXT_THRESHOLDS[length]
        / F.greatest(length, F.lit(SHORT_TEXT_THRESHOLDS[length]))
    )
    low = F.least(low, F.greatest(low - excused, quartiles["lower"] - widest))
    high = F.greatest(high, F.least(high + excused, quartiles["upper"] + widest))
    return ~_ratio(name).between(low, high)


def _ratio(name: str) -> Column:
    return F.try_divide(*RATIOS[name])
