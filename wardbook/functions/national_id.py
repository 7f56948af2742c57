"""Column expressions over the 11-character national patient id.

The id is ``yyMMdd`` + a four-digit serial + a check digit.  The month field
carries the century (+20 for the 2000s, +40 the 2100s, +60 the 2200s, +80 the
1800s) and the serial's last digit (the id's 10th character) is even for
women.  All expressions stay JVM-side so they run inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.config import ID_CENTURIES, ID_WEIGHTS


def pad_patient_id(pid: Column) -> Column:
    """Restore the leading zero of an id that arrived as exactly 10 digits.

    Nothing else is changed: surrounding spaces or letters stay, so the
    validation can see them.
    """
    return F.when(pid.rlike("^[0-9]{10}$"), F.concat(F.lit("0"), pid)).otherwise(pid)


def gender_digit(pid: Column) -> Column:
    """The id's 10th character as an int, or NULL when it is not a digit."""
    c = F.substring(pid, 10, 1)
    return F.when(c.rlike("^[0-9]$"), c.try_cast("int"))


def gender_from_id(pid: Column) -> Column:
    """'F' for an even 10th digit, 'M' for an odd one, NULL without a digit."""
    d = gender_digit(pid)
    return F.when(d % 2 == 0, F.lit("F")).when(d % 2 == 1, F.lit("M"))


def _digits(pid: Column, start: int, length: int) -> Column:
    return F.substring(pid, start, length).try_cast("int")


def birth_date_from_id(pid: Column) -> Column:
    """Birth date encoded in the id, with the century taken from the month.

    NULL when the first six characters are not digits or form no valid date
    (month 0 or 13, 31 February and so on).
    """
    six = F.substring(pid, 1, 6)
    yy = _digits(pid, 1, 2)
    m = _digits(pid, 3, 2)
    dd = _digits(pid, 5, 2)
    centuries = F.array(*[F.lit(c) for c in ID_CENTURIES])
    year = F.element_at(centuries, (m / 20).cast("int") + 1) + yy
    text = F.format_string("%04d-%02d-%02d", year, m % 20, dd)
    return F.when(six.rlike("^[0-9]{6}$"), F.try_to_date(text, "yyyy-MM-dd"))


def id_problem(pid: Column) -> Column:
    """What is wrong with an id: length, not_digits, birth_date or check_digit (the first that applies), else NULL."""
    total = _digits(pid, 11, 1)
    for place, weight in enumerate(ID_WEIGHTS, start=1):
        total = total + _digits(pid, place, 1) * weight
    return (
        F.when(F.length(pid) != 11, "length")
        .when(~pid.rlike("^[0-9]{11}$"), "not_digits")
        .when(birth_date_from_id(pid).isNull(), "birth_date")
        .when(total % 10 != 0, "check_digit")
    )


def birth_date_from_id_legacy(pid: Column) -> Column:
    """Birth date as the ward's original row trigger derived it.

    The 3rd character, when a digit above 1, is replaced by 0 if the 4th is
    above 2 and by 1 otherwise; the six characters are then read as yyMMdd
    with every year in the 2000s.  So 85-01-02 gives 2085-01-02 and month 21
    gives November.
    """
    c3 = F.substring(pid, 3, 1)
    c4 = F.substring(pid, 4, 1)
    c3_new = (
        F.when(c3.rlike("^[2-9]$") & c4.rlike("^[3-9]$"), F.lit("0"))
        .when(c3.rlike("^[2-9]$"), F.lit("1"))
        .otherwise(c3)
    )
    six = F.concat(F.substring(pid, 1, 2), c3_new, F.substring(pid, 4, 3))
    text = F.concat(F.lit("20"), six)
    return F.when(six.rlike("^[0-9]{6}$"), F.try_to_date(text, "yyyyMMdd"))
