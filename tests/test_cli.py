import tempfile

from growthlens.__main__ import available_jobs, main


def test_every_job_is_runnable_by_name():
    names = set(available_jobs())
    assert {"funnel_metrics", "evaluate_experiments", "growth_report_refresh", "purchase_latency"} <= names
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_a_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/funnel"
    assert main(["funnel_metrics", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
