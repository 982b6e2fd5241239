import pytest

from growthlens.operators import experiments, quality
from growthlens.plans import jobs
from tests.compare import assert_rows_match

CASES = [
    (jobs.event_constraint_check, quality.EVENT_CONSTRAINT_CHECK_SQL),
    (jobs.ab_constraint_check, quality.AB_CONSTRAINT_CHECK_SQL),
    (jobs.load_verification, quality.LOAD_VERIFICATION_SQL),
    (jobs.duplicate_event_report, quality.DUPLICATE_EVENT_REPORT_SQL),
    (jobs.assignment_conflicts, quality.ASSIGNMENT_CONFLICTS_SQL),
    (jobs.assignment_window_check, quality.ASSIGNMENT_WINDOW_CHECK_SQL),
    (jobs.unknown_value_report, quality.UNKNOWN_VALUE_REPORT_SQL),
    (jobs.ab_arm_stats, experiments.AB_ARM_STATS_SQL),
    (jobs.ab_cohens_h, experiments.AB_COHENS_H_SQL),
    (jobs.ab_uplift, experiments.AB_UPLIFT_SQL),
    (jobs.ab_cohens_d, experiments.AB_COHENS_D_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_rows_match(job(spark, data_dir), data_dir, sql, rel=1e-7)
