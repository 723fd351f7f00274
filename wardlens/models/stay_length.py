"""Length-of-stay prediction at admission, for bed planning."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import length_of_stay
from wardlens.hospital import Source, open_hospital
from wardlens.models.fitting import (
    ADMISSION_FEATURES,
    fit_and_save,
    load_model,
    with_admission_features,
)
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import write_parquet
from wardlens.sources.releases import publish
from wardlens.sources.scratch import resolve_output_folder, staged

logger = logging.getLogger(__name__)


def los_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on stays that ended before ``cutoff`` and return predictions for those that began on or after it.

    The ridge regression is fitted to the log-transformed length of stay, so it predicts a typical stay and
    is not skewed by outliers that last for months. The release contains the model and the predictions,
    and records their mean absolute error in its notes.
    """
    hospital = open_hospital(spark, source)
    valid_stays = hospital.encounters.withColumn("los_days", length_of_stay()).filter(
        F.col("los_days") >= 0
    )
    features_df = with_admission_features(valid_stays, hospital).select(
        "encounter_id", "admit_date", "discharge_date", "los_days", *ADMISSION_FEATURES
    )
    estimator = LinearRegression(
        regParam=0.001, standardization=False, solver="l-bfgs", maxIter=40, tol=1e-4
    )
    with staged(features_df) as stays, publish(
        spark, resolve_output_folder(spark, target, "stay_length")
    ) as release:
        train_df = stays.filter(F.col("discharge_date") < cutoff).withColumn(
            "label", F.log1p("los_days")
        )
        fit_and_save(estimator, train_df, ADMISSION_FEATURES, release)
        scored_df = load_model(spark, release.folder).transform(
            stays.filter(F.col("admit_date") >= cutoff)
        )
        predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0))
        predictions = write_parquet(
            scored_df.select(
                "encounter_id", "los_days", predicted_days.alias("predicted_days")
            ),
            join_path(release.folder, "scores"),
        )
        mae = F.avg(F.abs(F.col("predicted_days") - F.col("los_days")))
        release.notes["mean_absolute_error"] = predictions.agg(mae).first()[0]
    logger.info(
        "length of stay: mean absolute error %s days",
        release.notes["mean_absolute_error"],
    )
    return predictions
