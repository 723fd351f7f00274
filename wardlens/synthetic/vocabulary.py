"""Values and weights used to sample synthetic data. None are derived from real patient data."""

from datetime import date

# Department name to type, in department id order.
DEPARTMENT_TYPES = {
    "Cardiology": "Inpatient",
    "Emergency": "Emergency",
    "Oncology": "Inpatient",
    "Orthopedics": "Inpatient",
    "Pediatrics": "Inpatient",
    "Neurology": "Inpatient",
    "General Surgery": "Surgical",
    "Internal Medicine": "Outpatient",
    "Obstetrics": "Inpatient",
    "Radiology": "Diagnostic",
    "Psychiatry": "Outpatient",
    "Pulmonology": "Inpatient",
}

# (ICD-10 code, description, admitting department). This list determines each department's encounter volume.
CONDITIONS = (
    ("I48.91", "Atrial fibrillation", "Cardiology"),
    ("I35.0", "Aortic valve stenosis", "Cardiology"),
    ("R55", "Syncope and collapse", "Emergency"),
    ("T78.2", "Anaphylactic shock, unspecified", "Emergency"),
    ("C18.9", "Colon cancer", "Oncology"),
    ("C83.3", "Diffuse large B-cell lymphoma", "Oncology"),
    ("M48.06", "Lumbar spinal stenosis", "Orthopedics"),
    ("M75.1", "Rotator cuff tear", "Orthopedics"),
    ("J21.9", "Acute bronchiolitis", "Pediatrics"),
    ("G35", "Multiple sclerosis", "Neurology"),
    ("G70.0", "Myasthenia gravis", "Neurology"),
    ("K40.90", "Inguinal hernia", "General Surgery"),
    ("D50.9", "Iron deficiency anemia", "Internal Medicine"),
    ("E03.9", "Hypothyroidism", "Internal Medicine"),
    ("L03.90", "Cellulitis", "Internal Medicine"),
    ("O14.9", "Pre-eclampsia", "Obstetrics"),
    ("F20.9", "Schizophrenia", "Psychiatry"),
    ("F31.9", "Bipolar disorder", "Psychiatry"),
    ("J47.9", "Bronchiectasis", "Pulmonology"),
    ("J93.9", "Pneumothorax", "Pulmonology"),
)

# Payer name to (percentage of patients, maximum fraction of a charge covered).
PAYERS = {
    "Medicare": (30, 0.80),
    "Medicaid": (18, 0.90),
    "BlueCross BlueShield": (20, 0.75),
    "UnitedHealthcare": (14, 0.72),
    "Aetna": (10, 0.70),
    "Self-Pay": (8, 0.0),
}

# Patient home city to state.
CITY_STATES = {
    "Boise": "ID",
    "Missoula": "MT",
    "Bend": "OR",
    "Eugene": "OR",
    "Ogden": "UT",
    "Spokane": "WA",
    "Tacoma": "WA",
    "Yakima": "WA",
}

# Sampling weights in percent.
VISITS_PER_PATIENT = {1: 40, 2: 25, 3: 15, 4: 10, 5: 7, 8: 3}
ADMISSION_TYPES = {"Emergency": 40, "Elective": 30, "Urgent": 25, "Newborn": 5}
DISPOSITIONS = {
    "Home": 70,
    "Home Health Care": 10,
    "Skilled Nursing Facility": 8,
    "Transferred": 5,
    "Rehabilitation": 4,
    "Expired": 2,
    "Left Against Medical Advice": 1,
}
PAYMENT_STATUSES = {"Paid": 65, "Partially Paid": 20, "Pending": 10, "Written Off": 5}

# Length of stay in days as (mean, standard deviation, minimum). Emergency stays are sampled from a list.
DEFAULT_STAY_PARAMS = (4, 3, 0)
STAY_PARAMS_BY_DEPARTMENTS = {
    ("Internal Medicine", "Psychiatry"): (2, 2, 0),
    ("Oncology", "Cardiology", "Neurology"): (6, 4, 1),
}
EMERGENCY_STAYS = (0, 0, 1, 1, 2)

# Age in years as (mean, standard deviation, maximum).
PATIENT_AGE = (52, 22, 95)

# Inclusive (min, max) ranges, sampled uniformly.
FLOORS = (1, 8)
HIRE_DATES = (date(2010, 1, 1), date(2022, 12, 31))
REGISTRATION_DATES = (date(2015, 1, 1), date(2024, 12, 31))
ADMIT_DATES = (date(2023, 1, 1), date(2024, 12, 31))
DIAGNOSES_PER_ENCOUNTER = (1, 4)
PROCEDURES_PER_ENCOUNTER = (0, 3)
PRESCRIPTIONS_PER_ENCOUNTER = (0, 4)
DAY_RATE = (1800, 4200)
SERVICES_PER_CLAIM = (0, 3)
SERVICE_CHARGE = (500, 9000)
BASE_FEE = (200, 1500)
SHARE_PAID_BY_INSURER = (0.9, 1.0)
SHARE_PAID_BY_PATIENT = (0.5, 1.0)

FIRST_NAMES = (
    "Adele Amir Anika Bruno Camille Dario Delphine Edwin Elif Farid Greta Hana Hugo Imani Ivan Jonas Kaito "
    "Leila Lucian Marta Mateo Nadia Nils Odette Omar Paloma Quentin Rosa Samir Tessa Umar Vera Yara Zoltan"
).split()
LAST_NAMES = (
    "Abbott Adeyemi Baptiste Bergstrom Castillo Dimitrov Eastman Farrow Fujita Gallagher Haddad Ibarra Jansen "
    "Kowalski Lindqvist Mbeki Moreau Novak Oakley Pereira Quinlan Rahman Sandoval Tanaka Underhill Varga "
    "Whitlock Xiong Yilmaz Zamora"
).split()
PROCEDURE_NAMES = (
    "Blood transfusion",
    "Bronchoscopy",
    "Cardiac catheterization",
    "Chest X-ray",
    "Electrocardiogram",
    "Fracture fixation",
    "Gallbladder removal",
    "Lumbar puncture",
    "Needle biopsy",
    "Radiotherapy session",
    "Ultrasound scan",
    "Wound closure",
)
MEDICATION_ROUTES = {
    "Acetaminophen": "Oral",
    "Amoxicillin": "Oral",
    "Apixaban": "Oral",
    "Budesonide": "Inhalation",
    "Citalopram": "Oral",
    "Enoxaparin": "Injection",
    "Gabapentin": "Oral",
    "Glipizide": "Oral",
    "Hydromorphone": "Injection",
    "Ibuprofen": "Oral",
    "Losartan": "Oral",
    "Metoprolol": "Oral",
    "Pantoprazole": "Oral",
    "Simvastatin": "Oral",
    "Vancomycin": "Injection",
}
