"""Planar geometry on point structs ``struct<x: double, y: double>``, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def distance(p: Column, q: Column) -> Column:
    """sqrt((qx - px)^2 + (qy - py)^2); NULL when a coordinate is NULL."""
    dx = q["x"] - p["x"]
    dy = q["y"] - p["y"]
    return F.sqrt(dx * dx + dy * dy)


def midpoint(p: Column, q: Column) -> Column:
    """The midpoint struct ``struct<mid_x, mid_y>``."""
    return F.struct(((p["x"] + q["x"]) / 2).alias("mid_x"), ((p["y"] + q["y"]) / 2).alias("mid_y"))


def as_point(mid: Column) -> Column:
    return F.struct(mid["mid_x"].alias("x"), mid["mid_y"].alias("y"))
