"""The hospital data model: tables, column types, primary keys, foreign keys and check constraints.

Spark does not enforce constraints on files, so they are declared here once and applied by
``wardlens.quality`` and by the loads in ``wardlens.plans``.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def struct(**columns: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class RowRule:
    """A check constraint in SQL. ``holds`` is the predicate (null passes); ``evidence`` is the value to report."""

    name: str
    column: str
    holds: str
    evidence: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key; foreign keys are named after the parent's key."""

    name: str
    schema: StructType
    parents: tuple["Table", ...] = ()
    rules: tuple[RowRule, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def ancestors(self) -> set["Table"]:
        """All upstream tables that must be loaded before this one."""
        return set(self.parents).union(*(parent.ancestors for parent in self.parents))


DEPARTMENTS = Table(
    "departments",
    struct(department_id=ID, department_name=TEXT, department_type=TEXT, floor=INT),
)
PROVIDERS = Table(
    "providers",
    struct(
        provider_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        specialty=TEXT,
        department_id=ID,
        hire_date=DATE,
    ),
    parents=(DEPARTMENTS,),
)
PATIENTS = Table(
    "patients",
    struct(
        patient_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        birth_date=DATE,
        city=TEXT,
        state=TEXT,
        insurance_provider=TEXT,
        registration_date=DATE,
    ),
    rules=(
        RowRule("gender", "gender", holds="gender IN ('M', 'F')", evidence="gender"),
        RowRule("state_width", "state", holds="length(state) <= 2", evidence="state"),
    ),
)
ENCOUNTERS = Table(
    "encounters",
    struct(
        encounter_id=ID,
        patient_id=ID,
        provider_id=ID,
        department_id=ID,
        admit_date=DATE,
        discharge_date=DATE,
        admission_type=TEXT,
        discharge_disposition=TEXT,
    ),
    parents=(PATIENTS, PROVIDERS, DEPARTMENTS),
    rules=(
        RowRule(
            "date_order",
            "discharge_date",
            holds="discharge_date >= admit_date",
            evidence="datediff(discharge_date, admit_date)",
        ),
    ),
)
DIAGNOSES = Table(
    "diagnoses",
    struct(
        diagnosis_id=ID,
        encounter_id=ID,
        icd10_code=TEXT,
        diagnosis_description=TEXT,
        is_primary=FLAG,
    ),
    parents=(ENCOUNTERS,),
)
PROCEDURE_LOG = Table(
    "procedure_log",
    struct(procedure_id=ID, encounter_id=ID, procedure_name=TEXT, procedure_date=DATE),
    parents=(ENCOUNTERS,),
)
PRESCRIPTIONS = Table(
    "prescriptions",
    struct(prescription_id=ID, encounter_id=ID, medication_name=TEXT, route=TEXT),
    parents=(ENCOUNTERS,),
)
BILLING = Table(
    "billing",
    struct(
        encounter_id=ID,
        total_charge=MONEY,
        insurance_paid=MONEY,
        patient_paid=MONEY,
        payment_status=TEXT,
    ),
    parents=(ENCOUNTERS,),
)

CORE_TABLES = (
    DEPARTMENTS,
    PROVIDERS,
    PATIENTS,
    ENCOUNTERS,
    DIAGNOSES,
    PROCEDURE_LOG,
    PRESCRIPTIONS,
    BILLING,
)

# The tables in each step depend only on earlier steps, so they can be loaded concurrently.
LOAD_STEPS = (
    (DEPARTMENTS, PATIENTS),
    (PROVIDERS,),
    (ENCOUNTERS,),
    (DIAGNOSES, PROCEDURE_LOG, PRESCRIPTIONS, BILLING),
)

# Additional inputs: raw lines from CSV deliveries, and two change data capture (CDC) feeds.
CSV_LINES = Table(
    "csv_lines",
    struct(line_id=ID, delivery=TEXT, table_name=TEXT, line_no=INT, line_text=TEXT),
)
ENCOUNTER_FEED = Table(
    "encounter_feed",
    StructType(
        struct(
            message_id=ID,
            encounter_id=ID,
            is_delete=FLAG,
            changed_at=TIME,
            received_at=TIME,
        ).fields
        + ENCOUNTERS.schema.fields[1:]
    ),
)
BILLING_FEED = Table(
    "billing_feed",
    StructType(
        struct(message_id=ID, encounter_id=ID, changed_at=TIME, received_at=TIME).fields
        + BILLING.schema.fields[1:]
    ),
)
