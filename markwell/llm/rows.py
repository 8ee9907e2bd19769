"""Picking rows of a table of documents by id and text, for tables whose ids may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_ID = -(1 << 63)


def row_key(text_key: Column) -> list[Column]:
    """``_id_key`` and ``_text_key``: equal for rows with equal ids (NULL too) and text keys."""
    return [F.coalesce(F.col("doc_id"), F.lit(_NO_ID)).alias("_id_key"), text_key.alias("_text_key")]


def pick_rows(docs: DataFrame, picked: DataFrame, text_key: Column) -> DataFrame:
    """One row of ``docs`` for each row of ``picked``, which has the columns of ``row_key``.

    Adds the other columns of ``picked``.  Of equal rows of ``docs`` any one is taken.  Texts
    are shuffled once.
    """
    keyed = docs.select("*", *row_key(text_key)).dropDuplicates(["_id_key", "_text_key"])
    return keyed.join(picked, ["_id_key", "_text_key"]).drop("_id_key", "_text_key")
