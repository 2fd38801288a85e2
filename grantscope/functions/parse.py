"""Column expressions that turn exported text into typed values.

Every function here returns a built-in Spark expression, so the work stays
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money field is accepted only when it is an optional minus sign followed by
# ASCII digits and nothing else ("\z" so that a trailing newline also fails).
AMOUNT_PATTERN = r"^-?[0-9]+\z"

# An exported date is usable when its first ten characters are yyyy-MM-dd and
# they are the whole text or are followed by 'T' or a space.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# SQL forms of the rules below, for column names: one expression each, so a
# plan with many typed columns is built with few calls into the JVM.
_AMOUNT_SQL = "CASE WHEN {c} RLIKE '^-?[0-9]+\\\\z' THEN try_cast({c} AS BIGINT) END"
_DATE_SQL = (
    "CASE WHEN {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]|\\\\z)' "
    "THEN try_cast(substring({c}, 1, 10) AS DATE) END"
)
_UTC_DATE_SQL = "date_from_unix_date(CAST(floor(unix_micros({c}) / 86400000000) AS INT))"


def parse_amount(c: Column | str) -> Column:
    """Exported money text as bigint; NULL for anything but a plain integer.

    Text with separators, fractions, blanks or junk, and values outside the
    64-bit range, become NULL. Nothing is trimmed.
    """
    if isinstance(c, str):
        return F.expr(_AMOUNT_SQL.format(c=_quoted(c)))
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("bigint"))


# Decimal money: optional minus, digits with optional comma thousands groups,
# optional fraction.
DECIMAL_AMOUNT_PATTERN = r"^-?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]+)?\z"


def parse_amount_decimal(c: Column | str, precision: int = 20, scale: int = 2) -> Column:
    """Exported money text as a decimal, accepting separators and fractions.

    An opt-in alternative to `parse_amount`: `1,200` gives 1200.00 and `12.5`
    gives 12.50. Junk, blanks and values that do not fit give NULL.
    """
    c = _col(c)
    cleaned = F.regexp_replace(c, ",", "")
    return F.when(
        c.rlike(DECIMAL_AMOUNT_PATTERN), cleaned.try_cast(f"decimal({precision},{scale})")
    )


def amount_is_bad(c: Column | str) -> Column:
    """True when a money text is present but does not parse as an amount."""
    c = _col(c)
    return c.isNotNull() & parse_amount(c).isNull()


def parse_export_date(c: Column | str) -> Column:
    """Exported date text as a date, or NULL.

    Takes the leading yyyy-MM-dd when it stands alone or is followed by 'T' or
    a space, so `2020-03-01T23:00:00-05:00` and `2020-03-01 10:00:00` both give
    2020-03-01. Impossible days such as February 30, `TBD` and empty text give
    NULL instead of failing under ANSI mode.
    """
    if isinstance(c, str):
        return F.expr(_DATE_SQL.format(c=_quoted(c)))
    return F.when(c.rlike(DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def date_is_bad(c: Column | str) -> Column:
    """True when a date text is present but yields no date."""
    c = _col(c)
    return c.isNotNull() & parse_export_date(c).isNull()


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    if isinstance(c, str):
        return F.expr(_UTC_DATE_SQL.format(c=_quoted(c)))
    micros = F.unix_micros(c)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def alias_key(c: Column | str) -> Column:
    """Text for matching names and codes ignoring letter case, lower-cased letter by letter.

    Lower-casing whole texts would turn İ into two characters and a Σ at the
    end of a word into ς.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def round_half_up_ratio(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """`numerator / denominator` rounded half away from zero, as a double.

    The rounding is exact: it is done in integer arithmetic on decimals, so a
    quotient that lies exactly on a half step always rounds outward, and no
    binary floating-point error can move it. NULL when either side is NULL or
    the denominator is 0.
    """
    scale = 10**digits
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    sign = F.signum(num) * F.signum(den)
    # round(|n| * scale / |d|) = floor((2 * scale * |n| + |d|) / (2 * |d|)); the
    # remainder is taken off first so the decimal division is exact.
    top = (F.abs(num) * F.lit(2 * scale) + F.abs(den)).cast("decimal(38,0)")
    bottom = (F.abs(den) * F.lit(2)).cast("decimal(38,0)")
    quotient = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    value = (sign * quotient).cast("double") / F.lit(float(scale))
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        value
    )


def share_sql(part: str, whole: str, digits: int = 1) -> str:
    """SQL text of `100 * part / whole` rounded half away from zero, as a double.

    Same rule as `percent_share`, for SQL expressions given as text.
    """
    scale = 10**digits
    p = f"CAST(({part}) AS DECIMAL(38,0)) * 100"
    w = f"CAST(({whole}) AS DECIMAL(38,0))"
    top = f"CAST(abs({p}) * {2 * scale} + abs({w}) AS DECIMAL(38,0))"
    bottom = f"CAST(abs({w}) * 2 AS DECIMAL(38,0))"
    q = f"CAST(({top} - {top} % {bottom}) / {bottom} AS DECIMAL(38,0))"
    return (
        f"CASE WHEN ({whole}) IS NULL OR ({whole}) = 0 OR ({part}) IS NULL "
        f"THEN CAST(NULL AS DOUBLE) "
        f"ELSE CAST(signum({p}) * signum({w}) * {q} AS DOUBLE) / {float(scale)} END"
    )


def percent_share(part: Column, whole: Column, digits: int = 1) -> Column:
    """`100 * part / whole` rounded half up; NULL when part is NULL or whole is 0."""
    return round_half_up_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, digits)
