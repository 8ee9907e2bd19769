"""Dimension enrichment: size-checked broadcast joins and a costly per-city lookup.

The pattern: filter the small dimension first, run the expensive lookup once per
distinct request on what is left, then join the facts to the enriched dimension with
a broadcast so the facts are never shuffled.  The broadcast is only requested after
checking the dimension's size in bytes; beyond it the join falls back to a
regular shuffle join (which adaptive execution may still turn into a broadcast).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 256 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the rows of ``df``, written as text, take at most ``max_bytes``.

    Sizes are added up where the rows are; only partial sums are shuffled.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes


def join_small(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its size check passes."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_bytes) else dim
    return fact.join(side, on, how)


def request_path(state: Column, city: Column) -> Column:
    """``/us/<state>/<city>`` with every space of the city written ``%20`` (nothing else changes)."""
    return F.concat(F.lit("/us/"), state, F.lit("/"), F.replace(city, F.lit(" "), F.lit("%20")))


def lookup_requests(cities: DataFrame) -> DataFrame:
    """One request path per city that has a state."""
    return (cities.where(F.col("state_abv").isNotNull())
            .select("city_id", request_path(F.col("state_abv"), F.col("city")).alias("request_path")))


def first_postal_code(body: Column) -> Column:
    """Postal code (text, leading zeros kept) of the first place in a lookup response body."""
    return F.get_json_object(body, "$.places[0].postal_code")


def place_count(body: Column) -> Column:
    """Number of places in a response body; 0 when absent or the body is not JSON."""
    return F.coalesce(F.json_array_length(F.get_json_object(body, "$.places")), F.lit(0))


def extract_postal_codes(responses: DataFrame) -> DataFrame:
    """First postal code per recorded response (NULL unless status 200 with a place)."""
    return responses.select(
        "request_path",
        F.when(F.col("status_code") == 200, first_postal_code(F.col("body"))).alias("zip_code"),
        place_count(F.col("body")).cast("int").alias("n_places"))


def lookup_recorded(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve distinct request paths against recorded responses (a stand-in for the
    live service): one answer per request, however many cities share it."""
    answers = extract_postal_codes(responses).select("request_path", "zip_code")
    return join_small(requests.select("request_path").distinct(), answers, "request_path", "left")


def lookup_with_client(requests: DataFrame, client_factory: Callable[[], Callable[[str], str | None]]) -> DataFrame:
    """Resolve distinct request paths through a live client built once per partition.

    ``client_factory`` is called once in each task and must return a callable mapping a
    request path to a postal code (or None).  Requests are de-duplicated first so every
    path is looked up once per run.  A request whose call raises gets a NULL postal code
    and the error text in ``lookup_error``; the other requests are unaffected.
    """
    distinct = requests.select("request_path").distinct()

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            codes, errors = [], []
            for path in pdf["request_path"]:
                try:
                    codes.append(client(path))
                    errors.append(None)
                except Exception as exc:
                    codes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_path": pdf["request_path"], "zip_code": codes, "lookup_error": errors})

    schema = T.StructType([T.StructField("request_path", T.StringType()), T.StructField("zip_code", T.StringType()),
                           T.StructField("lookup_error", T.StringType())])
    return distinct.mapInPandas(resolve, schema)


def kept_cities(cities: DataFrame) -> DataFrame:
    """Cities with a state, with their request path: the only rows worth a lookup."""
    return (cities.where(F.col("state_abv").isNotNull())
            .withColumn("request_path", request_path(F.col("state_abv"), F.col("city"))))


def enrich_cities_with_zip(kept: DataFrame, resolve: Callable[[DataFrame], DataFrame],
                           small: bool) -> DataFrame:
    """Kept cities enriched with the postal code of their request path.

    ``resolve`` maps a DataFrame of distinct ``request_path`` to ``(request_path,
    zip_code)`` and runs once per distinct path.  ``small`` is the outcome of a size check
    on ``kept``; the lookup result has at most one row per kept city, so the same bound
    lets it be broadcast without counting (and so re-running) the lookup.
    """
    zips = resolve(kept.select("request_path").distinct()).select("request_path", "zip_code")
    side = F.broadcast(zips) if small else zips
    return kept.join(side, "request_path", "left").drop("request_path")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``, from their listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], input_bytes: int, bytes_per_task: int = 4 << 30) -> None:
    """Overwrite a Parquet folder with one sub-folder per value of ``by``, without a shuffle.

    Each task writes its own rows, sorted locally by the partition columns, so it leaves a
    file for every value it meets.  Tasks read ``bytes_per_task`` of the ``input_bytes``
    each, or less where that would leave cores idle.  So the number of files follows from
    the size of the data and not from how many files it came in.
    """
    conf, cost = df.sparkSession.conf, "spark.sql.files.openCostInBytes"
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-input_bytes // bytes_per_task))
    before = conf.get(cost)
    conf.set(cost, "0")  # else small input files are dealt out by their number, not by their size
    try:
        df.coalesce(tasks).write.mode("overwrite").partitionBy(*by).parquet(path)
    finally:
        conf.set(cost, before)
