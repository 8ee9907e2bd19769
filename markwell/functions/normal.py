"""The standard normal distribution as JVM-side column expressions.

Spark has no ``erf``; the complementary error function of Apache Commons Math (on
Spark's classpath) is reached through ``java_method``, so no Python worker is
involved.  Far tails use the asymptotic series of the log tail instead of taking the
log of an underflowed value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERFC = "org.apache.commons.math3.special.Erf"
_SQRT2 = math.sqrt(2.0)
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
_TAIL_SWITCH = 30.0


def erfc(x: Column) -> Column:
    return F.call_function("java_method", F.lit(_ERFC), F.lit("erfc"), x.cast("double"))


def cdf(z: Column) -> Column:
    """Phi(z) = erfc(-z / sqrt 2) / 2."""
    return F.lit(0.5) * erfc(-z / F.lit(_SQRT2))


def log_upper_tail(z: Column) -> Column:
    """ln(1 - Phi(z)), accurate for large ``z`` as well."""
    direct = F.log(F.lit(0.5) * erfc(z / F.lit(_SQRT2)))
    z2 = z * z
    asymptotic = (-z2 / 2 - F.log(z) - F.lit(_HALF_LOG_2PI)
                  + F.log(F.lit(1.0) - F.lit(1.0) / z2 + F.lit(3.0) / (z2 * z2)))
    return F.when(z < F.lit(_TAIL_SWITCH), direct).otherwise(asymptotic)


def log_cdf(z: Column) -> Column:
    """ln Phi(z) = ln(1 - Phi(-z))."""
    return log_upper_tail(-z)
