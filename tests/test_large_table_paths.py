"""Check that job results are unchanged when groups are sliced and lookups use shuffle joins."""

import pytest

from tests.support import assert_same_rows, run_sql
from txnrisk.plans import distributions, distributions_sql, evaluation, evaluation_sql

EXPECTED = {
    evaluation.compare_metrics: evaluation_sql.RANKED_METRICS,
    evaluation.gain_lift_ks: evaluation_sql.GAIN_LIFT_KS,
    distributions.class_distribution: distributions_sql.CLASS_DISTRIBUTION,
    distributions.class_density: distributions_sql.CLASS_DENSITY,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, odd_dir, as_if_huge, job):
    assert_same_rows(job(spark, odd_dir), run_sql(EXPECTED[job], odd_dir))
