"""Generate the eight synthetic tables as DataFrames.

Every value is a deterministic function of the seed and a row's id. A value needed from another table, such as
the payer of a claim's patient, is recomputed instead of joined, which avoids large shuffles.
A child row's id is derived from its parent's id and its position (``slot``), so ids are unique but not contiguous.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import length_of_stay
from wardlens.functions.draws import RandomColumnGenerator
from wardlens.schema import ID, MONEY
from wardlens.synthetic import vocabulary as words

PATIENTS_PER_TASK = 500_000

_DEPARTMENT_IDS = {
    name: dept_id for dept_id, name in enumerate(words.DEPARTMENT_TYPES, start=1)
}
_CODES, _DESCRIPTIONS, _ADMITTING_DEPARTMENTS = zip(*words.CONDITIONS)


def generate_tables(
    spark: SparkSession, patients: int, providers: int, seed: int
) -> dict[str, DataFrame]:
    """Generate all eight tables, keyed by name, for use as the source of any report."""
    if patients < 0 or providers < 1:
        raise ValueError(
            "a hospital needs at least one provider, and cannot have fewer than no patients"
        )
    staff = sample_staffing(spark, providers, seed)
    patients_df = generate_patients(spark, patients, seed)
    encounters_df = generate_encounters(patients_df, staff, seed)
    return {
        "departments": generate_departments(spark, seed),
        "providers": generate_providers(spark, staff, seed),
        "patients": patients_df,
        "encounters": encounters_df,
        "diagnoses": generate_diagnoses(encounters_df, seed),
        "procedure_log": generate_procedures(encounters_df, seed),
        "prescriptions": generate_prescriptions(encounters_df, seed),
        "billing": generate_billing(encounters_df, seed),
    }


def sample_staffing(spark: SparkSession, providers: int, seed: int) -> list[int]:
    """Randomly assign providers to departments and return the cumulative provider counts as id offsets.

    Department ``d`` gets ids in ``(offsets[d - 1], offsets[d]]``, so encounters can sample a provider from a range.
    """
    department_id = RandomColumnGenerator(seed, "id").randint(
        "home_department", 1, len(_DEPARTMENT_IDS)
    )
    provider_counts = dict(
        spark.range(providers)
        .groupBy(department_id.alias("department_id"))
        .count()
        .collect()
    )
    return list(
        accumulate(
            (provider_counts.get(dept_id, 0) for dept_id in _DEPARTMENT_IDS.values()),
            initial=0,
        )
    )


def generate_departments(spark: SparkSession, seed: int) -> DataFrame:
    """Generate the fixed set of departments, each on a random floor."""
    return _ids(spark, "department_id", len(_DEPARTMENT_IDS)).withColumns(
        {
            "department_name": _lookup_value(
                list(words.DEPARTMENT_TYPES), F.col("department_id") - 1
            ),
            "department_type": _lookup_value(
                list(words.DEPARTMENT_TYPES.values()), F.col("department_id") - 1
            ),
            "floor": RandomColumnGenerator(seed, "department_id").randint(
                "floor", *words.FLOORS
            ),
        }
    )


def generate_providers(spark: SparkSession, staff: list[int], seed: int) -> DataFrame:
    """Generate providers from the ``sample_staffing`` offsets, using the department name as the specialty."""
    rng = RandomColumnGenerator(seed, "provider_id")
    department_id = F.size(
        F.filter(F.lit(staff), lambda last_id: last_id < F.col("provider_id"))
    )
    return _ids(spark, "provider_id", staff[-1]).withColumns(
        {
            "first_name": rng.choice("first_name", words.FIRST_NAMES),
            "last_name": rng.choice("last_name", words.LAST_NAMES),
            "specialty": _lookup_value(list(words.DEPARTMENT_TYPES), department_id - 1),
            "department_id": department_id.cast(ID),
            "hire_date": rng.random_date("hire_date", *words.HIRE_DATES),
        }
    )


def generate_patients(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate patients whose age at the end of the admission period follows a clamped normal distribution."""
    rng = RandomColumnGenerator(seed, "patient_id")
    mean, stddev, max_age = words.PATIENT_AGE
    age = F.greatest(
        F.lit(0), F.least(F.lit(max_age), rng.gaussian("age", mean, stddev))
    ).cast("int")
    birth_year = words.ADMIT_DATES[1].year - age
    return _ids(spark, "patient_id", count).withColumns(
        {
            "first_name": rng.choice("first_name", words.FIRST_NAMES),
            "last_name": rng.choice("last_name", words.LAST_NAMES),
            "gender": rng.choice("gender", ["M", "F"]),
            "birth_date": F.make_date(
                birth_year, rng.randint("month", 1, 12), rng.randint("day", 1, 28)
            ),
            "city": rng.choice("home", list(words.CITY_STATES)),
            "state": rng.choice("home", list(words.CITY_STATES.values())),
            "insurance_provider": _lookup_value(
                list(words.PAYERS), _sample_payer_index(seed)
            ),
            "registration_date": rng.random_date(
                "registration_date", *words.REGISTRATION_DATES
            ),
        }
    )


def generate_encounters(patients: DataFrame, staff: list[int], seed: int) -> DataFrame:
    """Generate each patient's encounters. The condition sets the department, which drives provider and stay length."""
    visit_count = RandomColumnGenerator(seed, "patient_id").weighted_choice(
        "visits", words.VISITS_PER_PATIENT
    )
    rng = RandomColumnGenerator(seed, "encounter_id")
    department_id = rng.choice(
        "condition", [_DEPARTMENT_IDS[name] for name in _ADMITTING_DEPARTMENTS]
    )
    admissions_df = _generate_child_rows(
        patients,
        "patient_id",
        "encounter_id",
        visit_count,
        max(words.VISITS_PER_PATIENT),
    ).withColumns(
        {
            "department_id": department_id.cast(ID),
            "admit_date": rng.random_date("admit_date", *words.ADMIT_DATES),
        }
    )
    return admissions_df.select(
        "encounter_id",
        "patient_id",
        _sample_provider(rng, staff).cast(ID).alias("provider_id"),
        "department_id",
        "admit_date",
        F.date_add("admit_date", _sample_length_of_stay(rng)).alias("discharge_date"),
        rng.weighted_choice("admission_type", words.ADMISSION_TYPES).alias(
            "admission_type"
        ),
        rng.weighted_choice("disposition", words.DISPOSITIONS).alias(
            "discharge_disposition"
        ),
    )


def generate_diagnoses(encounters: DataFrame, seed: int) -> DataFrame:
    """Generate diagnoses, with the admitting condition as primary. Codes may repeat within an encounter."""
    is_primary = F.col("slot") == 1

    def sample_condition(values: tuple[str, ...]) -> Column:
        primary_condition = RandomColumnGenerator(seed, "encounter_id").choice(
            "condition", values
        )
        return F.when(is_primary, primary_condition).otherwise(
            RandomColumnGenerator(seed, "diagnosis_id").choice("condition", values)
        )

    return _generate_encounter_child_rows(
        encounters, "diagnosis_id", words.DIAGNOSES_PER_ENCOUNTER, seed
    ).select(
        "diagnosis_id",
        "encounter_id",
        sample_condition(_CODES).alias("icd10_code"),
        sample_condition(_DESCRIPTIONS).alias("diagnosis_description"),
        is_primary.alias("is_primary"),
    )


def generate_procedures(encounters: DataFrame, seed: int) -> DataFrame:
    """Generate procedures dated between the encounter's admission and discharge."""
    rng = RandomColumnGenerator(seed, "procedure_id")
    return _generate_encounter_child_rows(
        encounters, "procedure_id", words.PROCEDURES_PER_ENCOUNTER, seed
    ).select(
        "procedure_id",
        "encounter_id",
        rng.choice("name", words.PROCEDURE_NAMES).alias("procedure_name"),
        rng.random_date("date", F.col("admit_date"), F.col("discharge_date")).alias(
            "procedure_date"
        ),
    )


def generate_prescriptions(encounters: DataFrame, seed: int) -> DataFrame:
    """Generate prescriptions, pairing each medication with its usual route of administration."""
    rng = RandomColumnGenerator(seed, "prescription_id")
    return _generate_encounter_child_rows(
        encounters, "prescription_id", words.PRESCRIPTIONS_PER_ENCOUNTER, seed
    ).select(
        "prescription_id",
        "encounter_id",
        rng.choice("medication", list(words.MEDICATION_ROUTES)).alias(
            "medication_name"
        ),
        rng.choice("medication", list(words.MEDICATION_ROUTES.values())).alias("route"),
    )


def generate_billing(encounters: DataFrame, seed: int) -> DataFrame:
    """Generate one claim per encounter. Same-day stays are billed as one day; status is independent of the amounts."""
    rng = RandomColumnGenerator(seed, "encounter_id")
    bed_charge = rng.uniform("day_rate", *words.DAY_RATE) * F.greatest(
        F.lit(1), length_of_stay()
    )
    service_count = rng.randint("services", *words.SERVICES_PER_CLAIM)
    service_charges = sum(
        F.when(
            service_count > index,
            rng.uniform(f"service/{index}", *words.SERVICE_CHARGE),
        ).otherwise(0)
        for index in range(words.SERVICES_PER_CLAIM[1])
    )
    coverage_rate = _lookup_value(
        [rate for _, rate in words.PAYERS.values()], _sample_payer_index(seed)
    )
    charge = F.col("total_charge")
    insurance_paid = (
        charge * coverage_rate * rng.uniform("insurer", *words.SHARE_PAID_BY_INSURER)
    )
    patient_paid = (charge - F.col("insurance_paid")) * rng.uniform(
        "patient", *words.SHARE_PAID_BY_PATIENT
    )
    return (
        encounters.withColumn(
            "total_charge",
            (bed_charge + service_charges + rng.uniform("fee", *words.BASE_FEE)).cast(
                MONEY
            ),
        )
        .withColumn("insurance_paid", insurance_paid.cast(MONEY))
        .select(
            "encounter_id",
            "total_charge",
            "insurance_paid",
            patient_paid.cast(MONEY).alias("patient_paid"),
            rng.weighted_choice("status", words.PAYMENT_STATUSES).alias(
                "payment_status"
            ),
        )
    )


def _ids(spark: SparkSession, key: str, count: int) -> DataFrame:
    num_partitions = max(
        count // PATIENTS_PER_TASK,
        min(spark.sparkContext.defaultParallelism, count // 1000),
        1,
    )
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(key)


def _generate_child_rows(
    parents: DataFrame, parent_key: str, key: str, count: Column, max_count: int
) -> DataFrame:
    """Explode each parent into ``count`` child rows (possibly zero), numbered by ``slot``."""
    exploded_df = parents.withColumn(
        "slot", F.explode(F.slice(F.lit(list(range(1, max_count + 1))), 1, count))
    )
    return exploded_df.withColumn(
        key, (F.col(parent_key) - 1) * max_count + F.col("slot")
    )


def _generate_encounter_child_rows(
    encounters: DataFrame, key: str, count_range: tuple[int, int], seed: int
) -> DataFrame:
    count = RandomColumnGenerator(seed, "encounter_id").randint(key, *count_range)
    return _generate_child_rows(encounters, "encounter_id", key, count, count_range[1])


def _lookup_value(values: list, index: Column) -> Column:
    return F.get(F.lit(values), index.cast("int"))


def _sample_payer_index(seed: int) -> Column:
    weights = {index: weight for index, (weight, _) in enumerate(words.PAYERS.values())}
    return RandomColumnGenerator(seed, "patient_id").weighted_choice("payer", weights)


def _sample_provider(rng: RandomColumnGenerator, staff: list[int]) -> Column:
    """Sample a provider id from the encounter's department, falling back to all providers if it has none."""
    first_id = _lookup_value(staff, F.col("department_id") - 1) + 1
    last_id = _lookup_value(staff, F.col("department_id"))
    fallback_id = rng.randint("provider", 1, staff[-1])
    return F.when(
        first_id <= last_id, rng.randint("provider", first_id, last_id)
    ).otherwise(fallback_id)


def _sample_length_of_stay(rng: RandomColumnGenerator) -> Column:
    def sample_gaussian_days(mean: int, stddev: int, min_days: int) -> Column:
        return F.greatest(
            F.lit(min_days), rng.gaussian("stay", mean, stddev).cast("int")
        )

    department_id = F.col("department_id")
    days = F.when(
        department_id == _DEPARTMENT_IDS["Emergency"],
        rng.choice("stay", words.EMERGENCY_STAYS),
    )
    for names, params in words.STAY_PARAMS_BY_DEPARTMENTS.items():
        days = days.when(
            department_id.isin([_DEPARTMENT_IDS[name] for name in names]),
            sample_gaussian_days(*params),
        )
    return days.otherwise(sample_gaussian_days(*words.DEFAULT_STAY_PARAMS))
