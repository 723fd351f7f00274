"""Graph analysis of patient handovers between providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.hospital import Source, open_hospital
from wardlens.operators.graphs import page_rank
from wardlens.timelines import build_timelines


def provider_handover_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's inbound and outbound handover counts and PageRank centrality ``score``.

    A handover is two consecutive encounters of a patient with different known providers, regardless of the time gap.
    """
    hospital = open_hospital(spark, source)
    providers = hospital.providers.select("provider_id")
    handovers = (
        build_timelines(hospital.encounters, dst="provider_id")
        .rows.filter(F.col("provider_id") != F.col("dst"))
        .groupBy(F.col("provider_id").alias("src"), "dst")
        .agg(F.count("*").alias("weight"))
        .join(providers.toDF("src"), "src")
        .join(providers.toDF("dst"), "dst")
    )
    return page_rank(providers.toDF("node"), handovers).toDF(
        "provider_id", "handovers_in", "handovers_out", "score"
    )
