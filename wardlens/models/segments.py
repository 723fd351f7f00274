"""Patient segmentation by encounters, bed days and charges: a richer alternative to the spend quartiles."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import length_of_stay
from wardlens.functions.money import money_sum
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.session import run_concurrently
from wardlens.sources.folders import Location
from wardlens.sources.releases import publish, require_current_release
from wardlens.sources.scratch import materialize, resolve_output_folder

MEASURES = ("encounters", "bed_days", "lifetime_billed")
# K-means can converge to a poor local optimum, so keep the best of several initializations.
STARTS = 3


@dataclass(frozen=True)
class Segmentation:
    """Standardization parameters for the log-transformed ``MEASURES``, and cluster centres in segment order."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, target: Location) -> "Segmentation":
        """Load the model that ``patient_segments`` last published at ``target``, for scoring new patients."""
        return cls(**require_current_release(spark, target).notes)

    def point(self) -> list[Column]:
        """Return a profile's standardized features, using 0 for a measure with zero variance."""
        return [
            (_log_transform(measure) - mean) / stddev if stddev else F.lit(0.0)
            for measure, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def segment(self) -> Column:
        """Return the one-based index of the centre nearest to a row of ``build_patient_profiles``."""
        features = self.point()
        distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        return F.array_position(distances, F.array_min(distances))


def patient_segments(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    segments: int = 4
) -> DataFrame:
    """Publish a k-means model and return patient profiles with a ``segment``, numbered by ascending mean charges."""
    profiles = materialize(build_patient_profiles(open_hospital(spark, source)))
    segmentation = _fit_segmentation(profiles, segments)
    with publish(
        spark,
        resolve_output_folder(spark, target, "patient_segments"),
        **asdict(segmentation)
    ):
        return profiles.withColumn("segment", segmentation.segment())


def build_patient_profiles(hospital: Hospital) -> DataFrame:
    """Aggregate the ``MEASURES`` for each patient with an encounter. Null and negative stays add no bed days."""
    return (
        hospital.encounters.filter(F.isnotnull("patient_id"))
        .join(hospital.claim_totals, "encounter_id", "left")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounters"),
            F.sum(F.greatest(length_of_stay(), F.lit(0))).alias("bed_days"),
            money_sum("total_billed").alias("lifetime_billed"),
        )
    )


def _fit_segmentation(profiles: DataFrame, segments: int) -> Segmentation:
    log_measures = [_log_transform(measure) for measure in MEASURES]
    means, stddevs, distinct_points = profiles.agg(
        F.array(*map(F.avg, log_measures)),
        F.array(*map(F.stddev_pop, log_measures)),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*log_measures))),
    ).first()
    scaler = Segmentation(means, stddevs, [[0.0] * len(MEASURES)])
    # K-means fails with fewer distinct points than centres. The HLL sketch is exact at such low cardinalities.
    segments = min(segments, distinct_points)
    if segments < 2:
        return scaler
    features = profiles.select(
        array_to_vector(F.array(*scaler.point())).alias("features")
    )
    models = run_concurrently(
        profiles.sparkSession,
        lambda seed: KMeans(k=segments, seed=seed).fit(features),
        range(STARTS),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    segmentation = replace(
        scaler, centres=[centre.tolist() for centre in best_model.clusterCenters()]
    )
    mean_charges = (
        profiles.groupBy(segmentation.segment()).agg(F.avg("lifetime_billed")).collect()
    )
    sorted_centres = sorted(
        (mean, segmentation.centres[segment_id - 1])
        for segment_id, mean in mean_charges
    )
    return replace(segmentation, centres=[centre for _, centre in sorted_centres])


def _log_transform(measure: str) -> Column:
    return F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))
