"""Queries that run each operator on a corpus folder with production parameters and return a flat report.

Queries that train a model exclude one fold and flag it as ``held_out``, so the report can also evaluate the model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import (
    decontamination,
    identifiers,
    language_id,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    toxicity,
)
from wardlens.llm.corpus import in_fold, read_benchmark, read_documents, read_labels
from wardlens.sources.folders import Location

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7


def packed_pieces(spark: SparkSession, folder: Location) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents in the corpus."""
    return build_packing_manifest(read_documents(spark, folder))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the 1024-token sequences, replacing its token IDs with a checksum."""
    pieces = (
        packing.tokenize_into_pieces(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packing.pack_pieces(pieces).select(columns)


def contaminated_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the match position and similarity."""
    matches = decontamination.find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )
    return matches.drop("text_hash")


def near_duplicate_components(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest ID in its near-duplicate group."""
    groups = near_duplicates.find_near_duplicate_groups(read_documents(spark, folder))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality filter, and which ratios are outliers."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.evaluate_quality_rules(read_documents(spark, folder))
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def deduplicated_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and report each document's removed line ranges."""
    ranges = F.transform(
        "removed",
        lambda line_range: F.concat_ws(":", line_range["start"], line_range["end"]),
    )
    return line_dedup.find_repeated_lines(read_documents(spark, folder)).withColumn(
        "removed", F.array_join(ranges, ",")
    )


def toxicity_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Score each document's toxicity, holding out the second of three folds from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity(docs, read_labels(spark, folder).filter(~held_out))
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Score each document's quality from its text and ``n_chars``, holding out the third of four folds."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, 4)
    model = quality_classifier.fit_quality(
        docs, read_labels(spark, folder).filter(~held_out), metadata=["n_chars"]
    )
    return _select_predictions(quality_classifier.score_quality(docs, model), held_out)


def language_model_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute each document's log10 probability, holding out the second of five folds from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(1, 5)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, folder: Location) -> DataFrame:
    """Predict each document's language, holding out the second of three folds from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(1, 3)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_id(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: Location) -> DataFrame:
    """Return per-document counts and a hash of high-confidence PII spans, plus all spans as ``kind:start:end``."""
    confident_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(confident_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return personal_data.find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *map(count_spans, identifiers.PII_KINDS),
        F.sha2(format_spans(confident_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _select_predictions(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
