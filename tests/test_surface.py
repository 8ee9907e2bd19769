"""User-function surface, table generators and the notebook file reader."""

import base64
import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markwell.functions import udfs
from markwell.operators import series as SER
from markwell.sources import notebooks as NB


def test_scalar_nested_and_registered_udfs(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3.0, 4.0), (1.0, 1.0, 1.0, 1.0), (None, 0.0, 1.0, 1.0)],
                               "x1 double, y1 double, x2 double, y2 double")

    def dist(x1: pd.Series, y1: pd.Series, x2: pd.Series, y2: pd.Series) -> pd.Series:
        return ((x2 - x1) ** 2 + (y2 - y1) ** 2) ** 0.5
    got = [r.d for r in udfs.udf_scalar(df, dist, ["x1", "y1", "x2", "y2"], T.DoubleType(), "d").collect()]
    assert got[0] == 5.0 and got[1] == 0.0 and (got[2] is None or got[2] != got[2])

    pts = df.select(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")).alias("p"),
                    F.struct(F.col("x2").alias("x"), F.col("y2").alias("y")).alias("q"))

    def named(p, q):
        return {"dx": float(q["x"] - p["x"]) if p["x"] is not None else None, "dy": float(q["y"] - p["y"])}
    m = udfs.udf_nested(pts, named, ["p", "q"], T.MapType(T.StringType(), T.DoubleType()), "m").collect()
    assert m[0].m == {"dx": 3.0, "dy": 4.0}

    udfs.udf_registered(spark, "shout", lambda s: None if s is None else s.upper() + "!")
    assert spark.sql("SELECT shout('zip') AS s").first().s == "ZIP!"


def test_generators(spark):
    asc = [r.value for r in SER.sequence_table(spark, 5, 1, 2).orderBy("row_no").collect()]
    assert asc == [1, 3, 5, 7, 9]
    desc = [r.value for r in SER.sequence_table(spark, 5, 1, 2, mode="descending").orderBy("row_no").collect()]
    assert desc == [9, 7, 5, 3, 1]
    shuffled = SER.sequence_table(spark, 50, mode="shuffled")
    assert sorted(r.value for r in shuffled.collect()) == list(range(50))
    assert [r.value for r in shuffled.orderBy("row_no").collect()] == \
        [r.value for r in shuffled.repartition(3).orderBy("row_no").collect()]
    assert [r.value for r in SER.cyclic_values(spark, 7, 0, 5, 5).orderBy("row_no").collect()] == [0, 5, 10, 15, 20, 0, 5]
    keys = [r.group for r in SER.grouped_table(spark, 60, 60).collect()]
    assert keys[:3] == ["a", "b", "c"] and keys[26] == "a0" and keys[52] == "a1"
    assert [r.group for r in SER.grouped_table(spark, 3, 1).collect()] == ["a", "a", "a"]


def test_read_notebook_files_from_storage(spark, tmp_path):
    # made-up notebook files written by the test
    folder = tmp_path / "exams" / "sql" / "c1"
    folder.mkdir(parents=True)
    nb = '{"nbformat": 4, "cells": [{"cell_type": "code", "source": ["SELECT 1;"]}]}'
    (folder / "a.ipynb").write_text(nb)
    (folder / "b.ipynb").write_text(base64.b64encode(nb.encode()).decode())
    (folder / "c.sql").write_text("-- notebook source\nSELECT 2;\n")
    files = NB.read_notebook_files(spark, str(tmp_path / "exams" / "*" / "*" / "*"))
    rows = {os.path.basename(r.path): r for r in files.collect()}
    assert rows["b.ipynb"].encoding == "base64" and rows["a.ipynb"].encoding is None
    parsed = {os.path.basename(r.path): r.cells for r in NB.parse_files(files).collect()}
    assert parsed["a.ipynb"][0].source == "SELECT 1;" and parsed["b.ipynb"][0].source == "SELECT 1;"
    assert parsed["c.sql"][0].source == "SELECT 2;"
