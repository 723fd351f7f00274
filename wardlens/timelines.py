"""Patient timelines and the readmission definition shared by all reports.

A patient's encounters are ordered by ``admit_date``, then ``encounter_id``. An encounter is flagged as
readmitted if the next one, in any department, begins at most 30 days after its discharge. There is
no lower bound, so overlapping stays count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike, as_column
from wardlens.functions.dates import days_between
from wardlens.operators.ordered import OrderedGroups, sort_within_groups

READMISSION_DAYS = 30


def is_on_timeline() -> Column:
    """Return whether an encounter has the non-null ``patient_id`` and ``admit_date`` required for a timeline."""
    return F.isnotnull("patient_id") & F.isnotnull("admit_date")


def gap_days() -> Column:
    """Return the days from discharge to the next admission; negative when the stays overlap."""
    return days_between("discharge_date", "next_admit_date")


def is_readmitted(days: int = READMISSION_DAYS) -> Column:
    """Return whether the next admission is within ``days`` of discharge; false, not null, if the gap is unknown."""
    return F.coalesce(gap_days() <= days, F.lit(False))


def build_timelines(
    encounters: DataFrame,
    *,
    stored: DataFrame | None = None,
    **lead_columns: ColumnLike
) -> OrderedGroups:
    """Sort each patient's encounters and add ``next_admit_date``, excluding rows that fail ``is_on_timeline``.

    ``lead_columns`` adds further values from the next encounter. If ``encounters`` only adds columns to a
    stored table, pass that table as ``stored`` to sample it for skewed keys (patients with very long timelines).
    """
    on_timeline = is_on_timeline()
    groups = sort_within_groups(
        encounters.filter(on_timeline),
        ["patient_id"],
        ["admit_date", "encounter_id"],
        sample_from=None if stored is None else stored.filter(on_timeline),
    )
    return groups.lead(next_admit_date="admit_date", **lead_columns)


def with_next_admission(
    encounters: DataFrame,
    *,
    stored: DataFrame | None = None,
    **lead_columns: ColumnLike
) -> DataFrame:
    """Add the ``build_timelines`` columns and ``gap_days`` to all encounters; null where ``is_on_timeline`` fails."""

    def add_partition_key(df: DataFrame) -> DataFrame:
        """Put each encounter that is not on a timeline in its own group, so a single scan handles all rows."""
        return df.withColumn("_alone", F.when(~is_on_timeline(), F.col("encounter_id")))

    sample_df = None if stored is None else add_partition_key(stored)
    groups = sort_within_groups(
        add_partition_key(encounters),
        ["patient_id", "_alone"],
        ["admit_date", "encounter_id"],
        sample_from=sample_df,
    )
    lead_exprs = {
        name: F.when(is_on_timeline(), as_column(value))
        for name, value in lead_columns.items()
    }
    next_admission_df = groups.lead(
        next_admit_date=F.when(is_on_timeline(), F.col("admit_date")), **lead_exprs
    ).rows
    return next_admission_df.drop("_alone").withColumn("gap_days", gap_days())
