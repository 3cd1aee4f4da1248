"""Column expressions shared by the queries. All are built-in Spark expressions,
so they stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medreg.schemas import NA_TOKENS

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Leading part of a number the lenient way: optional white space, sign, digits
# with at most one point (or point then digits), optional exponent.
LENIENT_NUMBER_PATTERN = r"^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# Exact decimal type used for prices; wide enough for sums over billions of packs.
PRICE_DECIMAL = "decimal(38,12)"

# Larger prices are summed as doubles; sums of smaller ones stay exact for
# hundreds of millions of packs.
EXACT_BELOW = 1e15


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """Neither NULL nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def ascii_upper(c: str | Column) -> Column:
    """Upper-case A-Z only; accented letters stay as they are."""
    return F.translate(col(c), _LOWER, _UPPER)


def ascii_upper_text(s: str) -> str:
    return s.translate(str.maketrans(_LOWER, _UPPER))


def like_contains(c: str | Column, needle: str) -> Column:
    """``c`` contains ``needle``, ignoring case for A-Z only.

    In ``needle``, ``%`` matches any run and ``_`` any one character; a backslash
    is an ordinary character. NULL ``c`` never matches."""
    pattern = "%" + ascii_upper_text(needle).replace("\\", "\\\\") + "%"
    return ascii_upper(c).like(pattern)


def year_text(c: str | Column) -> Column:
    """Last four characters of a date text, or all of it when shorter."""
    return F.substring(col(c), -4, 4)


def four_digit_year_at_least(c: str | Column, first_year: int) -> Column:
    """The year text is exactly four ASCII digits and at least ``first_year``."""
    y = year_text(c)
    return y.rlike(r"\A[0-9]{4}\z") & (y.try_cast("int") >= F.lit(first_year))


def _number_prefix(text: Column) -> Column:
    return F.regexp_extract(text, LENIENT_NUMBER_PATTERN, 1)


def lenient_double(c: str | Column) -> Column:
    """``lenient_number`` as a double, for numbers of any size."""
    text = F.translate(col(c), ",", ".")
    return F.when(text.isNotNull(), F.coalesce(_number_prefix(text).try_cast("double"), F.lit(0.0)))


def lenient_number(c: str | Column) -> Column:
    """Price text to an exact decimal: commas become points, the longest numeric
    prefix is read, and text with no such prefix gives 0. NULL stays NULL. Only
    for numbers below ``EXACT_BELOW``; ``lenient_double`` tells which those are."""
    text = F.translate(col(c), ",", ".")
    value = _number_prefix(text).try_cast(PRICE_DECIMAL)
    return F.when(text.isNull(), F.lit(None).cast(PRICE_DECIMAL)).otherwise(
        F.coalesce(value, F.lit(0).cast(PRICE_DECIMAL)))


# Two or more groups of digits joined by commas, the last of two digits: the last comma is
# the decimal mark, others separate thousands.
PRICE_FORM = r"^[0-9]+(,[0-9]+)*,[0-9]{2}\z"


def strict_price(c: str | Column) -> Column:
    """Price text to an exact decimal; NULL unless the text has the form of a price."""
    c = col(c)
    digits = F.replace(c, F.lit(","), F.lit(""))
    whole = F.substr(digits, F.lit(1), F.length(digits) - 2)
    return F.when(c.rlike(PRICE_FORM), F.concat(whole, F.lit("."), F.right(digits, F.lit(2))).try_cast("decimal(16,2)"))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round an exact decimal half-up and return a double."""
    return F.round(col(c), digits).cast("double")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integral columns (long or decimal(p,0))."""
    return (a - F.pmod(a, b)) / b


def mean_half_up(total: str | Column, count: str | Column, digits: int) -> Column:
    """``total / count`` rounded half-up to ``digits`` decimals, as a double.

    ``total`` is an exact sum in ``PRICE_DECIMAL``; the rounding is done with exact
    integer division, so no intermediate rounding can push a value across a half.
    Sums must stay below 5e23 (ANSI mode raises on overflow)."""
    scale = 10 ** 12
    t = (col(total) * F.lit(scale)).cast("decimal(38,0)")
    n = col(count).cast("decimal(38,0)")
    num = F.abs(t) * F.lit(2 * 10 ** digits) + n * F.lit(scale)
    den = n * F.lit(2 * scale)
    sign = F.when(t < 0, -1.0).otherwise(1.0)  # halves go away from zero on both sides
    return F.when(n > 0, sign * floor_div(num, den).cast("double") / F.lit(float(10 ** digits)))


def price_sums(price: str, value: str) -> list[Column]:
    """Aggregates that ``price_summary`` needs: ``price`` as from ``lenient_number``,
    ``value`` as from ``lenient_double``."""
    exact = F.when(F.abs(F.col(value)) < EXACT_BELOW, F.col(price))
    return [F.sum(exact).alias("total"), F.min(exact).alias("lo"), F.max(exact).alias("hi"), F.count(value).alias("priced"),
            F.sum(value).alias("total_value"), F.min(value).alias("lo_value"), F.max(value).alias("hi_value")]


def price_summary(digits: int = 2) -> tuple[Column, Column, Column]:
    """Mean, minimum and maximum of the grouped prices, rounded half-up: exact, or
    computed in doubles where a price is too large for that."""
    def end(exact: str, value: str) -> Column:
        return F.when(F.abs(F.col(value)) < EXACT_BELOW, round_half_up(exact, digits)).otherwise(F.col(value))

    small = F.greatest(F.abs("lo_value"), F.abs("hi_value")) < EXACT_BELOW
    mean = F.when(small, mean_half_up("total", "priced", digits)).otherwise(
        F.round(F.col("total_value") / F.col("priced"), digits))
    return mean, end("lo", "lo_value"), end("hi", "hi_value")


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half-up to one decimal, exactly, as a double."""
    p = col(part).cast("long")
    w = col(whole).cast("long")
    return F.when(w > 0, floor_div(p * F.lit(2000) + w, w * F.lit(2)).cast("double")
                  / F.lit(10.0))


def normalize_na(c: str | Column) -> Column:
    """'' and the feed's NA tokens become NULL; anything else is kept as is."""
    c = col(c)
    return F.when((c == F.lit("")) | c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_na(c: str | Column) -> Column:
    c = col(c)
    return (c == F.lit("")) | c.isin(NA_TOKENS)


def holder_key(c: str | Column) -> Column:
    """Normal form of a holder name: outer spaces removed, inner runs of spaces
    collapsed, upper-cased with Unicode case mapping."""
    return F.upper(F.regexp_replace(F.btrim(col(c), F.lit(" ")), " +", " "))
