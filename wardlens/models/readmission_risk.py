"""Predict 30-day readmission risk to help target follow-up care."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import days_between, length_of_stay
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.models.fitting import (
    ADMISSION_FEATURES,
    fit_and_save,
    load_model,
    with_admission_features,
)
from wardlens.schema import TEXT
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder, staged
from wardlens.timelines import is_readmitted, build_timelines

logger = logging.getLogger(__name__)

FEATURES = [
    *ADMISSION_FEATURES,
    "discharge_disposition",
    "log_stay",
    "log_visits",
    "time_since_last_stay",
]


def readmission_risk_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    learn_before: date = date(2024, 6, 1),
    score_from: date = date(2024, 7, 1),
    score_through: date = date(2024, 12, 1),
) -> DataFrame:
    """Train a logistic regression on earlier discharges, and return the ``risk`` and actual outcome of later ones.

    The default dates leave 30 days after each period, so that every outcome is observed. The release
    contains the model and the scores, and records the ROC AUC in its notes.
    """
    estimator = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=40, tol=1e-4
    )
    with (
        staged(build_discharge_features(open_hospital(spark, source))) as discharges,
        publish(
            spark, resolve_output_folder(spark, target, "readmission_risk")
        ) as release,
    ):
        fit_and_save(
            estimator,
            discharges.filter(F.col("discharge_date") < learn_before),
            FEATURES,
            release,
        )
        holdout = discharges.filter(
            F.col("discharge_date").between(score_from, score_through)
        )
        predictions = load_model(spark, release.folder).transform(holdout)
        risk = vector_to_array(F.col("probability"))[1]
        scores = write_parquet(
            predictions.select(
                "encounter_id",
                (F.col("label") == 1).alias("readmitted"),
                risk.alias("risk"),
            ),
            join_path(release.folder, "scores"),
        )
        release.notes["area_under_roc"] = _area_under_roc(scores)
    logger.info(
        "readmission risk: area under the ROC curve %s", release.notes["area_under_roc"]
    )
    return scores


def build_discharge_features(hospital: Hospital) -> DataFrame:
    """Build the ``FEATURES`` for each discharge on a timeline. To avoid leakage, only ``label`` uses later encounters."""
    history = (
        build_timelines(hospital.encounters)
        .lag(previous_admit_date="admit_date")
        .accumulate(visits=F.lit(1))
        .rows.filter(F.isnotnull("discharge_date"))
    )
    log2_gap_bucket = F.floor(
        F.log2(days_between("previous_admit_date", "admit_date") + 1)
    )
    examples = with_admission_features(history, hospital).withColumns(
        {
            "label": is_readmitted().cast("double"),
            "log_stay": F.log1p(F.greatest(length_of_stay(), F.lit(0))),
            "log_visits": F.log("visits"),
            "time_since_last_stay": log2_gap_bucket.cast(TEXT),
        }
    )
    return examples.select("encounter_id", "discharge_date", "label", *FEATURES)


def _area_under_roc(scores: DataFrame) -> float | None:
    if scores.isEmpty():
        return None
    labelled = scores.withColumn("label", F.col("readmitted").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
