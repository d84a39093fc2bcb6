"""Column expressions shared by every operator.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from checkpost.schema import NULL_MARKERS

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
LEADING_NUMBER = r"^([0-9]+(\.[0-9]+)?)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_name(name: str, case: str = "lower") -> str:
    """A column name without outer spaces, in one letter case ('lower', 'upper' or 'capitalize')."""
    return {"lower": str.lower, "upper": str.upper, "capitalize": str.capitalize}[case](name.strip())


def marker_to_null(c) -> Column:
    """NULL when the text is one of the null markers, the text otherwise."""
    c = _col(c)
    return F.when(~c.isin(NULL_MARKERS), c)


def is_marker_or_null(c) -> Column:
    c = _col(c)
    return c.isNull() | c.isin(NULL_MARKERS)


def flag_is_true(c) -> Column:
    """A flag text is true only when it lower-cases to 'true'; anything else is false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def flag_is_readable(c) -> Column:
    """True for NULL or a text that is 'true' or 'false' in some letter case."""
    c = _col(c)
    return c.isNull() | F.lower(c).isin("true", "false")


def parse_stop_date(c) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_stop_time(c) -> Column:
    """h:m:s with one or two digits each and a valid clock reading, as HH:mm:ss; else NULL."""
    c = _col(c)
    parts = F.split(c, ":")
    h, m, s = [F.get(parts, i).try_cast("int") for i in range(3)]
    valid = c.rlike(TIME_TEXT) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(
        valid,
        F.concat_ws(":", F.lpad(h.cast("string"), 2, "0"), F.lpad(m.cast("string"), 2, "0"),
                    F.lpad(s.cast("string"), 2, "0")),
    )


def age_number(c) -> Column:
    """The age text without outer spaces read as a number (double), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def round_half_up_int(c) -> Column:
    """Round a double half away from zero and make it an int; NULL when out of int range."""
    return F.round(_col(c), 0).try_cast("int")


def duration_minutes(c) -> Column:
    """Leading number of a duration label after leading spaces, 0 without one, NULL for NULL.

    '16-30 Min' gives 16 and 'unknown' gives 0. The value is an exact decimal.
    """
    c = _col(c)
    num = F.regexp_extract(F.ltrim(c), LEADING_NUMBER, 1)
    return F.when(
        c.isNotNull(),
        F.when(num != "", num.try_cast("decimal(38,10)")).otherwise(F.lit(0).cast("decimal(38,10)")),
    )


def stop_hour(c) -> Column:
    """Hour of day from the first two characters of an HH:mm:ss text."""
    return F.substring(_col(c), 1, 2).try_cast("bigint")


def age_group(c) -> Column:
    """Under 25, 25-40, 41-60, otherwise 60+ (a NULL age lands in 60+)."""
    a = _col(c)
    return (
        F.when(a < 25, "Under 25")
        .when(a.between(25, 40), "25-40")
        .when(a.between(41, 60), "41-60")
        .otherwise("60+")
    )


def day_period(hour) -> Column:
    """Night for hours 20-23 and 0-4, Day otherwise, including a NULL hour."""
    h = _col(hour)
    return F.when(h.between(20, 23) | h.between(0, 4), "Night").otherwise("Day")


def half_up_ratio(num, den, places: int) -> Column:
    """num / den rounded half away from zero to `places` decimals, as a double.

    Division is done on exact decimals with an integral quotient so that no
    binary rounding creeps in before the final rounding. NULL when den is 0
    or NULL.
    """
    scale = 10 ** places
    n = _col(num).cast("decimal(28,10)")
    d = _col(den).cast("decimal(20,0)")
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, F.signum(n) * q.cast("double") / F.lit(float(scale)))


def rate(flag, places: int = 4) -> Column:
    """Aggregate: 100 x rows with the flag true / all rows, rounded half up."""
    return half_up_ratio(F.count_if(F.coalesce(_col(flag), F.lit(False))) * F.lit(100), F.count(F.lit(1)), places)


def mean(c, places: int = 4) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up; NULL when there are none."""
    c = _col(c)
    return half_up_ratio(F.sum(c.cast("decimal(38,10)")), F.count(c), places)


def top_k(df, k: int, order: list, keys: list):
    """The first k rows by `order`, ties broken by `keys` ascending with NULL first.

    Spark plans orderBy + limit as a per-partition top-k followed by a merge,
    so no full sort or single-partition shuffle of the input happens.
    """
    return df.orderBy(*order, *[F.col(k_).asc_nulls_first() for k_ in keys]).limit(k)


def fixed_decimals(value, places: int) -> Column:
    """A number written with exactly `places` decimals, no grouping commas."""
    return _col(value).cast(f"decimal(38,{places})").cast("string")
