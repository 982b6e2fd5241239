import pytest

from growthlens.plans import jobs
from tests import plain
from tests.compare import assert_rows_match


def test_refresh_writes_every_report_from_the_clean_table(spark, small_dir):
    manifest = {r.table_name: r for r in jobs.growth_report_refresh(spark, small_dir).collect()}
    assert {"events", "funnel_metrics", "cohort_retention", "experiment_results", "top_products"} <= set(manifest)
    assert all(r.rows > 0 for r in manifest.values())
    written = spark.read.parquet(manifest["funnel_metrics"].path)
    assert_rows_match(written.orderBy("stage_order"), small_dir, plain.funnel_metrics)
