"""Running the 25 analyses, or some topics of them, over one load and publishing every result."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.analyses import (
    demographics,
    diagnoses,
    providers,
    readmissions,
    revenue,
    stays,
)
from wardlens.hospital import Hospital, Source, open_hospital
from wardlens.schema import CORE_TABLES, COUNT, TEXT, struct
from wardlens.session import create_local_dataframe, run_concurrently
from wardlens.sources.folders import Location, join_path
from wardlens.sources.parquet import (
    compute_fingerprint,
    list_table_files,
    write_parquet,
)
from wardlens.sources.releases import get_current_release, publish
from wardlens.sources.scratch import resolve_output_folder

Report = Callable[[SparkSession, Source], DataFrame]

_MANIFEST = struct(analysis=TEXT, topic=TEXT, row_count=COUNT)


@dataclass(frozen=True)
class Topic:
    """Analyses that belong together, and the relations of a ``Hospital`` that are worth computing once for them."""

    analyses: tuple[Report, ...]
    shared: tuple[str, ...] = ()


TOPICS = {
    "demographics": Topic(
        (
            demographics.gender_split,
            demographics.age_distribution,
            demographics.insurance_mix,
            demographics.top_locations,
        )
    ),
    "stays": Topic(
        (
            stays.monthly_admissions,
            stays.los_by_department,
            stays.los_by_admission_type,
            stays.same_day_share,
        )
    ),
    "readmissions": Topic(
        (
            readmissions.readmission_flags,
            readmissions.readmission_rate,
            readmissions.readmission_by_department,
        ),
        shared=("next_admissions",),
    ),
    "providers": Topic(
        (
            providers.provider_leaderboard,
            providers.top_provider_per_department,
            providers.department_throughput,
            providers.encounters_per_provider,
        )
    ),
    "revenue": Topic(
        (
            revenue.financial_summary,
            revenue.revenue_by_payer,
            revenue.revenue_by_department,
            revenue.outstanding_by_status,
            revenue.monthly_revenue,
        ),
        shared=("claims", "billed_encounters"),
    ),
    "advanced": Topic(
        (
            stays.admissions_growth,
            revenue.cumulative_revenue,
            stays.los_percentiles,
            revenue.spend_quartiles,
            diagnoses.diagnosis_pareto,
        ),
        shared=("billed_encounters",),
    ),
}
_TOPIC_OF = {
    analysis: name for name, topic in TOPICS.items() for analysis in topic.analyses
}


def run_analysis_pack(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    topics: Sequence[str] = tuple(TOPICS),
) -> DataFrame:
    """Publish each analysis of ``topics`` at ``<target>/<analysis>`` and return their row counts.

    A result records the load it was made from. Run again on the same files, the pack computes only
    what is missing; on other files it replaces everything. ``<target>/manifest`` lists the load's results.
    """
    if unknown := set(topics) - set(TOPICS):
        raise ValueError(
            f"unknown topics {sorted(unknown)}; choose from {list(TOPICS)}"
        )
    target = resolve_output_folder(spark, target, "analyses")
    hospital, load = _load_with_fingerprint(spark, source)

    def run(shared: Hospital, analysis: Report) -> int:
        with publish(spark, join_path(target, analysis.__name__), load=load) as release:
            release.notes["row_count"] = write_parquet(
                analysis(spark, shared), release.folder
            ).count()
        return release.notes["row_count"]

    row_counts = _get_completed_analyses(spark, target, load)
    missing = [
        analysis
        for analysis, topic in _TOPIC_OF.items()
        if topic in topics and analysis not in row_counts
    ]
    relations = dict.fromkeys(
        name for analysis in missing for name in TOPICS[_TOPIC_OF[analysis]].shared
    )
    with hospital.sharing(*relations) as shared:
        row_counts |= run_concurrently(spark, partial(run, shared), missing)

    entries = [
        (analysis.__name__, _TOPIC_OF[analysis], count)
        for analysis, count in row_counts.items()
    ]
    with publish(spark, join_path(target, "manifest"), load=load) as release:
        manifest = write_parquet(
            create_local_dataframe(spark, entries, _MANIFEST), release.folder
        )
    return manifest.filter(F.col("topic").isin(list(topics)))


def _load_with_fingerprint(spark: SparkSession, source: Source) -> tuple[Hospital, str]:
    """The tables and a name for their present content. DataFrames cannot be recognised, so they are always new."""
    hospital = open_hospital(spark, source)
    if hospital.folder is None:
        return hospital, uuid.uuid4().hex
    return hospital, compute_fingerprint(
        list_table_files(spark, hospital.folder, CORE_TABLES)
    )


def _get_completed_analyses(
    spark: SparkSession, target: str, load: str
) -> dict[Report, int]:
    releases = {
        analysis: get_current_release(spark, join_path(target, analysis.__name__))
        for analysis in _TOPIC_OF
    }
    return {
        analysis: release.notes["row_count"]
        for analysis, release in releases.items()
        if release and release.notes["load"] == load
    }
