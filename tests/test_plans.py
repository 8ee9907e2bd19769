"""Physical-plan properties the jobs rely on at scale, and results that do not depend on
the number of shuffle partitions."""

from pyspark.sql import functions as F

from markwell.operators import enrich as E
from markwell.plans import grading as PG
from markwell.plans import judging as PJ
from markwell.plans import series as S
from markwell.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_means_shuffle_once(spark, sf_dir):
    plan = _plan(S.group_mean_difference(spark, sf_dir))
    assert plan.count("Exchange") == 1 and "partial_avg" in plan


def test_one_row_per_task_is_a_partial_aggregate_not_a_window(spark, sf_dir):
    plan = _plan(PJ.clean_judgements(spark, sf_dir))
    assert "Window" not in plan and "partial_max_by" in plan
    assert "explanation" not in plan.split("FileScan parquet")[1].split("]")[0]


def test_enrichment_never_shuffles_facts(spark, sf_dir):
    facts = read_table(spark, sf_dir, "trx_facts")
    cities = read_table(spark, sf_dir, "city_dim").select("city_id", "city", "state_abv")
    responses = read_table(spark, sf_dir, "postal_responses")
    kept = E.kept_cities(cities)
    small = E.fits_broadcast(kept)
    enriched = E.enrich_cities_with_zip(kept, lambda r: E.lookup_recorded(r, responses), small)
    plan = _plan(facts.join(F.broadcast(enriched), "city_id"))
    fact_side = [line for line in plan.splitlines() if "trx_facts" in line]
    assert fact_side
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(city_id" not in plan


def test_section_totals_read_and_parse_the_corpus_once(spark, sf_dir):
    plan = _plan(PG.section_totals(spark, sf_dir))
    assert sum("FileScan" in line and "notebook_files" in line for line in plan.splitlines()) == 1


def test_scale_by_stddev_uses_scalar_subqueries_not_cross_joins(spark, sf_dir):
    plan = _plan(S.scale_by_stddev(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Subquery" in plan
