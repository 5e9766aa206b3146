"""Vector expressions over ``array<float>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def l2_norm(values: Column | str) -> Column:
    """Euclidean norm, accumulated in double."""
    v = _col(values)
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def scaled_by_norm(values: Column | str, norm: Column) -> Column:
    """Each element divided by ``norm`` as a float; all zeros when the norm is 0.

    The norm is bound once per row through a one-element array lambda, so it is
    not re-evaluated for every element of the inner ``transform``.
    """
    v = _col(values)
    return F.transform(F.array(norm), lambda n: F.transform(
        v, lambda x: F.when(n > 0, x.cast("double") / n).otherwise(F.lit(0.0)).cast("float")))[0]


def l2_normalize(values: Column | str) -> Column:
    """Scale to unit length as floats; a zero vector stays all zeros."""
    return scaled_by_norm(values, l2_norm(values))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product accumulated in double; NULL when either side is NULL."""
    return F.aggregate(F.zip_with(_col(a), _col(b),
                                  lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)
