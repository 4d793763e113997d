"""Spark fits of small models against their closed forms, and metrics against SQL."""

import pytest

from tabreg.plans import claims_checks, claims_checks_sql, claims_models

from compare import assert_same, duck

PAIRS = [
    (claims_checks.linear_one_feature, claims_checks_sql.LINEAR_ONE_FEATURE_SQL, 6),
    (claims_checks.ridge_two_features, claims_checks_sql.RIDGE_TWO_FEATURES_SQL, 6),
    (claims_checks.gbt_two_stumps, claims_checks_sql.GBT_TWO_STUMPS_SQL, 9),
    (claims_models.regression_metrics_query, claims_checks_sql.REGRESSION_METRICS_SQL, 9),
    (claims_models.regression_metrics_swapped, claims_checks_sql.REGRESSION_METRICS_SWAPPED_SQL, 9),
]


@pytest.mark.parametrize("job,query,digits", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_closed_form(spark, data_root, job, query, digits, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), query, digits=digits)
