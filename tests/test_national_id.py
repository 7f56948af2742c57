"""Gender and birth date derived from the national id, including odd ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardbook.functions.national_id import (
    birth_date_from_id,
    birth_date_from_id_legacy,
    gender_from_id,
    pad_patient_id,
)

D = dt.date
# Made-up ids covering each century code, impossible dates and a letter in
# the parity position.
CASES = [
    ("85010212340", "F", D(1985, 1, 2), D(2085, 1, 2)),
    ("04251512350", "M", D(2004, 5, 15), D(2004, 5, 15)),
    ("10320312360", "F", D(2010, 12, 3), D(2010, 12, 3)),
    ("03211012370", "M", D(2003, 1, 10), D(2003, 11, 10)),
    ("03223012380", "F", None, D(2003, 12, 30)),
    ("99851512390", "M", D(1899, 5, 15), D(2099, 5, 15)),
    ("85130212340", "F", None, None),
    ("850102123X0", None, D(1985, 1, 2), D(2085, 1, 2)),
    ("85023112340", "F", None, None),
    ("00422912340", "F", None, D(2000, 12, 29)),
    ("8501", None, None, None),
]


@pytest.fixture(scope="module")
def derived(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "pid string")
    out = df.select(
        "pid",
        gender_from_id(F.col("pid")).alias("g"),
        birth_date_from_id(F.col("pid")).alias("d"),
        birth_date_from_id_legacy(F.col("pid")).alias("l"),
    ).collect()
    return {r.pid: r for r in out}


@pytest.mark.parametrize("pid,gender,standard,legacy", CASES)
def test_id_fields(derived, pid, gender, standard, legacy):
    r = derived[pid]
    assert (r.g, r.d, r.l) == (gender, standard, legacy)


def test_padding_only_for_ten_digits(spark):
    rows = spark.createDataFrame(
        [("5010212340",), ("85010212340",), (" 5010212340",), ("501021234X",), (None,)], "pid string"
    )
    got = [r[0] for r in rows.select(pad_patient_id(F.col("pid"))).collect()]
    assert got == ["05010212340", "85010212340", " 5010212340", "501021234X", None]
