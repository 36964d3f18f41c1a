"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation; none of it runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when it is false or unknown (NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def yes_no(condition: Column) -> Column:
    """'Y' when the condition is true, 'N' when it is false or unknown."""
    return F.when(condition, F.lit("Y")).otherwise(F.lit("N"))


def first_true(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the value of the first true condition, else ``default``."""
    if not cases:
        return F.lit(default)
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr if default is None else expr.otherwise(F.lit(default))


def isin_or_false(c: str | Column, values: Iterable[object]) -> Column:
    """Membership where a NULL value is simply not a member."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def dec(value: object, precision: int = 18, scale: int = 2) -> Column:
    """A decimal literal, so money comparisons never go through doubles."""
    return F.lit(Decimal(str(value))).cast(T.DecimalType(precision, scale))


def round_money(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and keep it as decimal(18, scale)."""
    return F.round(c, scale).cast(T.DecimalType(18, scale))


def ceil_to_step(c: Column, step: int) -> Column:
    """Smallest multiple of ``step`` that is >= c, computed in decimal."""
    return (F.ceil(c / F.lit(step)) * F.lit(step)).cast(MONEY)


def exact_floor_share(fraction: float | str | Decimal, n: Column) -> Column:
    """floor(fraction * n) with the fraction held as a decimal, not a double."""
    frac = F.lit(Decimal(str(fraction))).cast(T.DecimalType(12, 6))
    return F.floor(frac * n.cast(T.DecimalType(20, 0))).cast("long")


def key_text(*keys: str | Column) -> Column:
    """A text form of a (possibly composite) key, NULL parts as empty text."""
    parts = [F.coalesce(col(k).cast("string"), F.lit("")) for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def salted_hash(salt: str, *keys: str | Column) -> Column:
    """A 60-bit non-negative draw from md5(salt ':' key), stable across runs.

    Pure function of salt and key: it does not depend on partitioning, task
    order or other salts, which is what makes the random draws reproducible.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key_text(*keys)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


HASH_BITS = 60


def hash_bucket_100(c: str | Column) -> Column:
    """Bucket 0-99 of a fixed hash of the text key; never negative."""
    digest = F.md5(col(c).cast("string"))
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(100))


def token(c: str | Column, n: int) -> Column:
    """n-th '_'-separated token (1-based, -1 for the last); '' past the end."""
    return F.split_part(col(c), F.lit("_"), F.lit(n))


def thousands(c: str | Column) -> Column:
    """Whole number with comma thousands separators, e.g. '12,345'."""
    return F.format_number(col(c), 0)
