"""Access to a snapshot of the hospital tables and the derived DataFrames shared across reports."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from copy import copy
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import schema
from wardlens.functions.dates import length_of_stay
from wardlens.functions.money import (
    charged_amount,
    collected_amount,
    outstanding_amount,
)
from wardlens.schema import Table
from wardlens.sources.folders import Location
from wardlens.sources.parquet import compute_fingerprint, list_table_files, read_table
from wardlens.sources.releases import get_current_release
from wardlens.sources.scratch import staged
from wardlens.timelines import with_next_admission

# Default reporting period. Reports take dates as parameters and never read the system clock.
PERIOD_START = date(2023, 1, 1)
PERIOD_END = date(2024, 12, 31)


def _table_property(table: Table) -> property:
    return property(
        lambda hospital: hospital.table(table),
        doc=f"The rows of ``{table.name}``, as stored.",
    )


class Hospital:
    """Hospital dataset that lazily opens each table once, so all reports using it read the same files.

    ``folder`` is the location of file-backed tables. ``unique_keys`` means key uniqueness was enforced on load.
    """

    departments = _table_property(schema.DEPARTMENTS)
    providers = _table_property(schema.PROVIDERS)
    patients = _table_property(schema.PATIENTS)
    encounters = _table_property(schema.ENCOUNTERS)
    diagnoses = _table_property(schema.DIAGNOSES)
    procedure_log = _table_property(schema.PROCEDURE_LOG)
    prescriptions = _table_property(schema.PRESCRIPTIONS)
    billing = _table_property(schema.BILLING)
    csv_lines = _table_property(schema.CSV_LINES)
    encounter_feed = _table_property(schema.ENCOUNTER_FEED)
    billing_feed = _table_property(schema.BILLING_FEED)

    def __init__(
        self,
        table_loader: Callable[[Table], DataFrame],
        folder: str | None = None,
        unique_keys: bool = False,
    ):
        self.table = cache(table_loader)
        self.folder = folder
        self.unique_keys = unique_keys

    def fingerprint(self, *tables: Table) -> str:
        """Fingerprint the tables from file names, sizes and timestamps, or from their rows if not file-backed."""
        if self.folder is None:
            return ",".join(compute_fingerprint(self.table(table)) for table in tables)
        return compute_fingerprint(
            list_table_files(self.table(tables[0]).sparkSession, self.folder, tables)
        )

    @contextmanager
    def sharing(self, *relation_names: str) -> Iterator["Hospital"]:
        """Yield a copy with the named relations materialized once, in the given order, for reuse within the block."""
        shared = copy(self)
        with ExitStack() as stack:
            for name in relation_names:
                setattr(
                    shared, name, stack.enter_context(staged(getattr(shared, name)))
                )
            yield shared

    @cached_property
    def department_names(self) -> DataFrame:
        """Lookup from ``department_id`` to ``department_name``. Grouping by name merges departments that share one."""
        return self.departments.select("department_id", "department_name")

    @cached_property
    def payers(self) -> DataFrame:
        """Lookup from ``patient_id`` to ``insurance_provider``, the payer for all of that patient's claims."""
        return self.patients.select("patient_id", "insurance_provider")

    @cached_property
    def stays(self) -> DataFrame:
        """Encounters pruned to encounter, patient and department IDs and dates, to reduce shuffle and cache size."""
        return self.encounters.select(
            "encounter_id",
            "patient_id",
            "department_id",
            "admit_date",
            "discharge_date",
        )

    @cached_property
    def claims(self) -> DataFrame:
        """Deduplicated billing rows. The billing system resends rows, and duplicates are not new claims."""
        return self.billing if self.unique_keys else self.billing.distinct()

    @cached_property
    def claim_totals(self) -> DataFrame:
        """Totals per ``encounter_id``: ``claims``, ``open_claims``, ``total_billed`` and ``total_collected``."""
        claim_metrics = {
            "claims": F.lit(1),
            "open_claims": (outstanding_amount() > 0).cast("int"),
            "total_billed": charged_amount(),
            "total_collected": collected_amount(),
        }
        totals = self.claims.groupBy("encounter_id").agg(
            *(F.sum(expr).alias(name) for name, expr in claim_metrics.items())
        )
        return (
            self.claims.withColumns(claim_metrics).to(totals.schema)
            if self.unique_keys
            else totals
        )

    @cached_property
    def billed_encounters(self) -> DataFrame:
        """The ``stays`` joined to their claim totals, with one row per stay that has a claim."""
        return self.stays.join(self.claim_totals, "encounter_id")

    @cached_property
    def next_admissions(self) -> DataFrame:
        """All ``stays`` with the patient's ``next_admit_date`` and the ``gap_days`` until that admission."""
        return with_next_admission(self.stays)

    @cached_property
    def department_stays(self) -> DataFrame:
        """Encounter counts by department and ``los_days``, with ``department_name``. Excludes unknown departments."""
        grouped = self.encounters.groupBy(
            "department_id", length_of_stay().alias("los_days")
        )
        return grouped.agg(F.count("*").alias("encounters")).join(
            self.department_names, "department_id"
        )

    @cached_property
    def primary_codes(self) -> DataFrame:
        """The ``primary_code`` of the first recorded primary diagnosis, for each ``encounter_id`` that has one."""
        primary_diagnoses = self.diagnoses.filter(
            F.col("is_primary") & F.isnotnull("encounter_id")
        )
        return primary_diagnoses.groupBy("encounter_id").agg(
            F.min_by("icd10_code", "diagnosis_id").alias("primary_code")
        )


Source = Location | Mapping[str, DataFrame] | Hospital


def open_hospital(spark: SparkSession, source: Source) -> Hospital:
    """Open a dataset from a Parquet folder, a load's target folder, DataFrames by table name, or a ``Hospital``."""
    if isinstance(source, Hospital):
        return source
    if isinstance(source, Mapping):
        return Hospital(lambda table: source[table.name].select(*table.columns))
    release = get_current_release(spark, source)
    folder, metadata = (release.folder, release.notes) if release else (str(source), {})
    return Hospital(
        partial(read_table, spark, folder), folder, metadata.get("unique_keys", False)
    )
