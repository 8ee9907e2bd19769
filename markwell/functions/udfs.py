"""The extension point for user logic: vectorised and registered Python functions.

The library's own operators use built-ins; these helpers are how a user plugs in a
function the built-ins cannot express, on the Arrow-batched path rather than per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def udf_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str], dtype: T.DataType,
               out: str) -> DataFrame:
    """Add ``out = fn(*cols)`` computed by a pandas UDF (one Arrow batch of Series per call)."""
    vectorised = F.pandas_udf(fn, returnType=dtype)
    return df.withColumn(out, vectorised(*[F.col(c) for c in cols]))


def udf_nested(df: DataFrame, fn: Callable, cols: Sequence[str], dtype: T.DataType, out: str) -> DataFrame:
    """Add ``out = fn(*cols)`` for struct arguments and nested results (e.g. a map), with
    Arrow-optimised Python UDF transfer."""
    wrapped = F.udf(fn, returnType=dtype, useArrow=True)
    return df.withColumn(out, wrapped(*[F.col(c) for c in cols]))


def udf_registered(spark: SparkSession, name: str, fn: Callable, dtype: T.DataType = T.StringType()) -> Callable[..., Column]:
    """Register ``fn`` under ``name`` for SQL and return it for DataFrame use; the result
    type defaults to text."""
    return spark.udf.register(name, fn, dtype)
