"""Declared schemas of the raw feeds and request tables.

Feeds are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_MONEY = T.DecimalType(8, 2)
_RECEIVED = T.StructField("received_at", T.TimestampNTZType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t) if isinstance(t, T.DataType) else t for n, t in fields])


SPECIALIZATIONS = _struct(
    ("specialization_id", _S),
    ("specialization_name", _S),
    ("min_salary", _MONEY),
    ("max_salary", _MONEY),
)

DRUGS = _struct(
    ("drug_id", _L),
    ("drug_name", _S),
    ("drug_description", _S),
    ("dosage_method", _S),
)

DOCTORS = _struct(
    ("doctor_id", _L),
    ("specialization_id", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("gender", _S),
    ("date_of_birth", _D),
    ("phone_number", _I),
    ("hire_date", _D),
    ("salary", _MONEY),
)

PATIENTS = _struct(
    ("patient_id", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("gender", _S),
    ("date_of_birth", _D),
    ("phone_number", _I),
)

VISITS = _struct(
    ("visit_id", _L),
    ("doctor_id", _L),
    ("patient_id", _S),
    ("registration_date", _D),
    ("discharge_date", _D),
)

PRESCRIPTIONS = _struct(
    ("prescription_id", _L),
    ("drug_id", _L),
    ("visit_id", _L),
    ("start_date", _D),
    ("end_date", _D),
    ("daily_amount", _I),
)

# Stored (accepted) schema of each entity table.
STORED = {
    "specializations": SPECIALIZATIONS,
    "drugs": DRUGS,
    "doctors": DOCTORS,
    "patients": PATIENTS,
    "visits": VISITS,
    "prescriptions": PRESCRIPTIONS,
}

# Tables whose feed carries a received_at column: later rows are newer
# versions of the same record.
VERSIONED = ("doctors", "patients", "visits", "prescriptions")

# Schema of each raw feed as delivered.
FEED = {
    name: (T.StructType(list(schema.fields) + [_RECEIVED]) if name in VERSIONED else schema)
    for name, schema in STORED.items()
}

RAISE_REQUESTS = _struct(("request_id", _L), ("specialization_id", _S), ("pct", T.DecimalType(9, 4)))
STAY_REQUESTS = _struct(("request_id", _L), ("specialization_name", _S))
DOSE_REQUESTS = _struct(
    ("request_id", _L), ("drug_name", _S), ("min_age", T.DoubleType()), ("max_age", T.DoubleType())
)
HISTORY_REQUESTS = _struct(("request_id", _L), ("patient_id", _S))
RENEWAL_REQUESTS = _struct(
    ("request_id", _L), ("visit_id", _L), ("drug_name", _S), ("end_date", _D), ("daily_amount", _I)
)

REQUESTS = {
    "raise_requests": RAISE_REQUESTS,
    "stay_requests": STAY_REQUESTS,
    "dose_requests": DOSE_REQUESTS,
    "history_requests": HISTORY_REQUESTS,
    "renewal_requests": RENEWAL_REQUESTS,
}

# Shared record layouts of the reject and notice tables.
REJECTED = T.StructType(
    [
        T.StructField("table_name", _S),
        T.StructField("record_key", _S),
        T.StructField("reasons", T.ArrayType(_S)),
    ]
)
NOTICES = _struct(("table_name", _S), ("record_key", _S), ("code", _S), ("message", _S))
