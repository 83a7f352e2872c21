"""Column expressions on flux values: flare classes, logs and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GOES flare classes by their inclusive lower bound of long-band flux (W/m^2),
# highest first; anything below the last bound is class A.
CLASS_BOUNDS = (("X", 1e-4), ("M", 1e-5), ("C", 1e-6), ("B", 1e-7))
# Class letters from quietest to strongest; the index is the class ordinal.
CLASS_ORDER = ("A", "B", "C", "M", "X")
# Smallest flux taken before a log, so zero and negative readings map to -12.
LOG_FLOOR = 1e-12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def flare_class(c: Column | str, missing: str | None = "A") -> Column:
    """Flare class of a flux value.

    Bounds are inclusive (1e-4 is X, 9.99e-5 is M). NULL and NaN give
    ``missing`` (class A by default, as a quiet reading); negatives fall below
    every bound and are class A. NaN is tested first because NaN compares
    greater than any number in Spark.
    """
    c = _col(c)
    out = F.when(c.isNull() | F.isnan(c), F.lit(missing))
    for name, bound in CLASS_BOUNDS:
        out = out.when(c >= F.lit(bound), F.lit(name))
    return out.otherwise(F.lit("A"))


def class_index(cls: Column | str) -> Column:
    """Ordinal of a class letter, 0 for A to 4 for X."""
    return (F.array_position(F.array(*[F.lit(x) for x in CLASS_ORDER]), _col(cls)) - 1).cast("int")


def log_flux(c: Column | str) -> Column:
    """``log10(max(x, 1e-12))``; NULL and NaN stay NULL, zero and negatives give -12."""
    c = _col(c)
    return F.when(c.isNotNull() & ~F.isnan(c), F.log10(F.greatest(c, F.lit(LOG_FLOOR))))


def linear_flux(c: Column | str) -> Column:
    """Inverse of the log: ``10 ** y``."""
    return F.pow(F.lit(10.0), _col(c))


def is_finite(c: Column | str) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
