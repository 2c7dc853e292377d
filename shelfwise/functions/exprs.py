"""Money arithmetic, rounding and banding as Spark column expressions.

Sales and markdowns are amounts in whole cents. Summing them as doubles would make a
total depend on the order in which partitions are combined, so totals are summed as
exact integer cents (a decimal, which cannot overflow the way a long can on a very large
table) and turned into dollars once, at the end. Means divide that exact total by the
count. This keeps every total and mean identical from run to run, whatever the layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.sources.schemas import MARKDOWNS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: str | Column) -> Column:
    """Round half-up to 2 places."""
    return F.round(_col(c), 2)


def r4(c: str | Column) -> Column:
    """Round half-up to 4 places."""
    return F.round(_col(c), 4)


def cents(c: str | Column) -> Column:
    """An amount in dollars as whole cents (a long)."""
    return F.rint(_col(c) * 100).cast("long")


def money_sum_cents(c: str | Column) -> Column:
    """Aggregate: exact sum of an amount, in cents, as a decimal; null when all are null."""
    return F.sum(cents(c).cast("decimal(20,0)"))


def money(total_cents: str | Column) -> Column:
    """Exact cents (a decimal or long) as a double amount in dollars."""
    return _col(total_cents).cast("double") / 100


def money_mean(total_cents: str | Column, n: str | Column) -> Column:
    """Mean amount from an exact cent total and a count; null when the count is 0."""
    return F.try_divide(money(total_cents), _col(n))


def money_stddev(n: str | Column, total_cents: str | Column, square_cents: str | Column) -> Column:
    """Sample standard deviation, in dollars, from exact moments of cent amounts.

    ``n`` is the count of values, ``total_cents`` their exact sum and ``square_cents`` the
    exact sum of their squares. Null for fewer than two values. The difference of the moments
    is worked out in whole numbers, so equal values have a deviation of exactly 0; only where
    it needs more than 38 digits are they taken as doubles.
    """
    n, s, q = _col(n), _col(total_cents), _col(square_cents)
    whole = F.try_subtract(F.try_multiply(q, n.cast("decimal(20,0)")), F.try_multiply(s, s)).cast("double")
    rough = q.cast("double") * n - s.cast("double") * s.cast("double")
    return F.when(n >= 2, F.sqrt(F.greatest(F.coalesce(whole, rough), F.lit(0.0)) / (n * (n - 1))) / 100)


def money_square_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of squared cent amounts, as a decimal."""
    k = cents(c).cast("decimal(20,0)")
    return F.sum(k * k)


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(_col(a), _col(b))


def pct(a: str | Column, b: str | Column) -> Column:
    """Relative gap of a over b in percent, rounded half-up to 2 places."""
    a, b = _col(a), _col(b)
    return r2(F.try_divide(a - b, b) * 100)


def band(c: str | Column, lo: float, hi: float, labels: tuple[str, str, str]) -> Column:
    """Below ``lo`` is the first label, ``lo``..``hi`` inclusive the second, anything else
    (null too) the third."""
    c = _col(c)
    low, mid, high = labels
    return F.when(c < lo, low).when(c.between(lo, hi), mid).otherwise(high)


# Band edges and labels of the business questions: input, low edge, high edge, labels.
SIZE_BANDS = (100000, 180000, ("Small Store", "Medium Store", "Large Store"))
FUEL_BANDS = (3, 3.7, ("Low Fuel Price", "Medium Fuel Price", "High Fuel Price"))
CPI_BANDS = (150, 220, ("Low CPI", "Medium CPI", "High CPI"))
UNEMPLOYMENT_BANDS = (6, 9, ("Low Unemployment", "Medium Unemployment", "High Unemployment"))


def size_group(c: str | Column = "store_size") -> Column:
    return band(c, *SIZE_BANDS)


def fuel_group(c: str | Column = "fuel_price") -> Column:
    return band(c, *FUEL_BANDS)


def cpi_group(c: str | Column = "cpi") -> Column:
    return band(c, *CPI_BANDS)


def unemployment_group(c: str | Column = "unemployment") -> Column:
    return band(c, *UNEMPLOYMENT_BANDS)


def recode_flag(c: str | Column, yes: object, no: object) -> Column:
    """A boolean as one of two labels; null counts as false."""
    return F.when(_col(c), F.lit(yes)).otherwise(F.lit(no))


def flag_number(c: str | Column) -> Column:
    """A boolean as 1.0 or 0.0; null counts as false."""
    return recode_flag(c, 1.0, 0.0)


def markdown_total(cols: list[str] = MARKDOWNS) -> Column:
    """Sum of the five markdowns, a missing one counting as 0."""
    total = F.coalesce(F.col(cols[0]), F.lit(0.0))
    for c in cols[1:]:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total
