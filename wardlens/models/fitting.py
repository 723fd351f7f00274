"""Shared utilities for the two encounter models: admission-time features, training and persistence."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wardlens.functions.dates import approx_age_years
from wardlens.hospital import Hospital
from wardlens.schema import TEXT, struct
from wardlens.session import create_local_dataframe
from wardlens.sources.folders import Location, join_path
from wardlens.sources.releases import Release, resolve_current_folder

logger = logging.getLogger(__name__)

ADMISSION_FEATURES = [
    "department",
    "admission_type",
    "age_decade",
    "gender",
    "primary_code",
]

# Feature hashing needs no vocabulary, ignores nulls and handles unseen categories.
NUM_HASH_FEATURES = 2**14


def with_admission_features(encounters: DataFrame, hospital: Hospital) -> DataFrame:
    """Add the ``ADMISSION_FEATURES`` columns. All are categorical and nullable."""
    age_decade = F.floor(approx_age_years("birth_date", F.col("admit_date")) / 10)
    return (
        encounters.join(
            hospital.patients.select("patient_id", "birth_date", "gender"),
            "patient_id",
            "left",
        )
        .join(hospital.primary_codes, "encounter_id", "left")
        .withColumns(
            {
                "department": F.col("department_id").cast(TEXT),
                "age_decade": age_decade.cast(TEXT),
            }
        )
    )


def fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    release: Release,
) -> None:
    """Fit a feature hashing and linear model pipeline to the ``label`` of ``examples`` and save it in the release.

    If ``examples`` is empty, save a placeholder model that predicts 0.5 and flag ``is_placeholder`` in the release notes.
    """
    training_data = examples.select("label", *feature_cols)
    release.notes["is_placeholder"] = training_data.isEmpty()
    if release.notes["is_placeholder"]:
        logger.warning(
            "there is no history to learn from; the model at %s is a placeholder",
            release.target,
        )
        placeholder_rows = create_local_dataframe(
            examples.sparkSession, [(0.0,), (1.0,)], struct(label=DoubleType())
        ).coalesce(1)
        training_data = training_data.unionByName(
            placeholder_rows, allowMissingColumns=True
        )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    Pipeline(stages=[hasher, estimator]).fit(training_data).save(
        join_path(release.folder, "model")
    )


def load_model(spark: SparkSession, location: Location) -> PipelineModel:
    """Load the saved model from a job's target location."""
    return PipelineModel.load(
        join_path(resolve_current_folder(spark, location), "model")
    )
