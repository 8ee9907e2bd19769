"""Declared schemas of the tables the jobs read, and a reader that uses them.

Reading with a declared schema skips footer-driven inference on every file and pins
types (ids stay text, postal codes keep their leading zeros).  Timestamps are
``timestamp_ntz``: the files carry wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from markwell.session import table_path

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USAGE_METADATA = _struct(
    ("clusterMetadata", _struct(("containerIsSpot", B), ("nodeType", S))),
    ("runtimeMetadata", _struct(("sparkVersion", S))),
    ("workloadMetadata", _struct(("workspaceId", S), ("clusterId", S), ("shardName", S))),
)

SCHEMAS: dict[str, T.StructType] = {
    "workload_usage": _struct(
        ("date", S), ("nodeHours", D), ("workloadType", S), ("metadata", USAGE_METADATA), ("received_at", TS)
    ),
    "notebook_files": _struct(
        ("path", S), ("content", S), ("encoding", S), ("size_bytes", L), ("modified_at", TS)
    ),
    "roster": _struct(
        ("submission_id", L), ("candidate", S), ("section", S), ("path", S), ("cohort", S), ("submitted_at", TS)
    ),
    "rubric_items": _struct(
        ("item_id", S), ("section", S), ("item_no", I), ("question", S),
        ("levels", T.ArrayType(_struct(("score", D), ("criterion", S)))), ("scored", B),
    ),
    "judgements": _struct(
        ("judgement_id", L), ("submission_id", L), ("item_id", S), ("model", S), ("iteration", I),
        ("score_text", S), ("code_snippet", S), ("explanation", S), ("reasoning", S), ("error", S),
        ("elapsed_s", D), ("judged_at", TS),
    ),
    "human_scores": _struct(
        ("submission_id", L), ("item_id", S), ("human_score", D), ("grader", S), ("graded_at", TS)
    ),
    "city_dim": _struct(("city_id", L), ("city", S), ("state_abv", S), ("population", L)),
    "postal_responses": _struct(("request_path", S), ("status_code", I), ("body", S)),
    "trx_facts": _struct(
        ("trx_id", L), ("city_id", L), ("trx_ts", TS), ("product_code", S), ("quantity", I),
        ("unit_price", D), ("channel", S),
    ),
    "rental_listings": _struct(
        ("listing_id", L), ("neighbourhood_cleansed", S), ("property_type", S), ("room_type", S),
        ("bed_type", S), ("cancellation_policy", S), ("host_is_superhost", S), ("accommodates", D),
        ("bathrooms", D), ("bedrooms", D), ("beds", D), ("minimum_nights", D), ("number_of_reviews", D),
        ("review_scores_rating", D), ("review_scores_accuracy", D), ("review_scores_rating_na", D),
        ("latitude", D), ("longitude", D), ("price", D),
    ),
    "series_points": _struct(
        ("point_id", L), ("grp", S), ("value1", D), ("value2", D), ("x1", D), ("y1", D), ("x2", D), ("y2", D)
    ),
    "lineitem": _struct(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", D),
        ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S), ("l_linestatus", S),
        ("l_shipdate", TS),
    ),
    "documents": _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "labels": _struct(("doc_id", L), ("quality", I), ("toxic", I)),
}


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; with ``declared`` the schema above is imposed."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def double_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the double columns of ``df`` in table order (select-by-type)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the string columns of ``df`` in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]
