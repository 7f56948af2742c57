"""Constants shared by the load jobs and the reports."""

import datetime as _dt

# Reporting day used when a job is not given one; it replaces "now" so that a
# rerun gives the same answer.
AS_OF = _dt.date(2025, 1, 1)

# The six entity tables, parents before children.
TABLES = ("specializations", "drugs", "doctors", "patients", "visits", "prescriptions")

# Request tables that carry the arguments of the ward's routines.
REQUEST_TABLES = (
    "raise_requests",
    "stay_requests",
    "dose_requests",
    "history_requests",
    "renewal_requests",
)

# Primary key of every entity table.
KEYS = {
    "specializations": "specialization_id",
    "drugs": "drug_id",
    "doctors": "doctor_id",
    "patients": "patient_id",
    "visits": "visit_id",
    "prescriptions": "prescription_id",
}

# Declared text widths in characters, per table and column.
WIDTHS = {
    "specializations": {"specialization_id": 10, "specialization_name": 15},
    "drugs": {"drug_name": 20, "drug_description": 200, "dosage_method": 50},
    "doctors": {"first_name": 20, "last_name": 20, "gender": 1},
    "patients": {"patient_id": 11, "first_name": 20, "last_name": 20, "gender": 1},
    "visits": {"patient_id": 11},
}

# Columns that must hold a value, per table.
REQUIRED = {
    "specializations": ("specialization_id", "specialization_name"),
    "drugs": ("drug_id", "drug_name"),
    "doctors": (
        "doctor_id",
        "specialization_id",
        "first_name",
        "last_name",
        "gender",
        "date_of_birth",
        "hire_date",
    ),
    "patients": ("patient_id", "first_name", "last_name", "gender", "date_of_birth"),
    "visits": ("visit_id", "doctor_id", "patient_id"),
    "prescriptions": ("prescription_id", "drug_id", "visit_id"),
}

# References from child columns to parent tables (the parent's key has the
# same column name).
REFERENCES = (
    ("doctors", "specialization_id", "specializations"),
    ("visits", "doctor_id", "doctors"),
    ("visits", "patient_id", "patients"),
    ("prescriptions", "drug_id", "drugs"),
    ("prescriptions", "visit_id", "visits"),
)

# Allowed phone numbers: nine digits, inclusive bounds.
PHONE_MIN = 111111111
PHONE_MAX = 999999999

# A daily dose is a two-digit number.
DOSE_LIMIT = 99

# Days per year used to turn a span of days into an age in years.
DAYS_PER_YEAR = 365.242199

# Weights of a national id's first ten digits; their sum plus the 11th digit
# is a multiple of 10.
ID_WEIGHTS = (1, 3, 7, 9, 1, 3, 7, 9, 1, 3)

# Century coded in a national id's month field: months 1-12 are the 1900s,
# +20 the 2000s, +40 the 2100s, +60 the 2200s and +80 the 1800s.
ID_CENTURIES = (1900, 2000, 2100, 2200, 1800)
