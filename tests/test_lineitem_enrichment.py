"""Top-k per part, the delimited line-item scan, and the enrichment jobs."""

import os

import pytest
from pyspark.sql import functions as F

from markwell.sources.tables import read_table


def _write_lines(tmp_path, lines):
    path = os.path.join(str(tmp_path), "lines.txt")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_live_lookup_runs_once_per_distinct_request(spark, sf_dir):
    from markwell.operators import enrich as E
    from markwell.sources.tables import read_table
    calls = spark.sparkContext.accumulator(0)

    def factory():
        def client(path):
            calls.add(1)
            return "0" + str(abs(hash(path)) % 10000).zfill(4)  # made-up postal code for the test
        return client

    kept = E.kept_cities(read_table(spark, sf_dir, "city_dim"))
    small = E.fits_broadcast(kept)
    enriched = E.enrich_cities_with_zip(kept, lambda req: E.lookup_with_client(req, factory), small)
    facts = read_table(spark, sf_dir, "trx_facts")
    out = facts.join(F.broadcast(enriched), "city_id").select("trx_id", "zip_code")
    rows = out.collect()
    assert rows and any(r.zip_code for r in rows)
    distinct_paths = kept.select("request_path").distinct().count()
    assert calls.value == distinct_paths


def test_live_lookup_failures_are_recorded(spark):
    from markwell.operators import enrich as E
    requests = spark.createDataFrame([("/us/AA/x",), ("/us/BB/y",), ("/us/AA/x",)], "request_path string")

    def factory():
        def client(path):
            if "BB" in path:
                raise ConnectionError("service unavailable")  # made-up failure for the test
            return "01234"
        return client
    got = {r.request_path: (r.zip_code, r.lookup_error) for r in E.lookup_with_client(requests, factory).collect()}
    assert got["/us/AA/x"] == ("01234", None)
    assert got["/us/BB/y"][0] is None and "service unavailable" in got["/us/BB/y"][1]
    assert len(got) == 2


def test_more_input_files_give_no_more_output_files(spark, tmp_path):
    from markwell.operators import enrich as E
    rows = spark.range(4000).selectExpr("id", "CAST(id % 5 AS STRING) AS zip_code")
    written = []
    for files in (20, 80):
        source, out = str(tmp_path / f"in{files}"), str(tmp_path / f"out{files}")
        rows.repartition(files).write.parquet(source)
        df = spark.read.parquet(source)
        size = E.stored_bytes(spark, source)
        E.write_partitioned(df, out, ["zip_code"], size, bytes_per_task=size // 10)
        written.append(sum(f.endswith(".parquet") for _, _, names in os.walk(out) for f in names))
        assert spark.read.parquet(out).count() == 4000
    assert written[1] <= written[0] <= 5 * 11
