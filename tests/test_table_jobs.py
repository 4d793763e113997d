"""The table jobs against their reference SQL on the shared test tables."""

import pytest

from tabreg.plans import claims_tables as jobs
from tabreg.plans import claims_tables_sql as sql

from compare import assert_same, duck

PAIRS = [
    ("dominant_value_share", sql.DOMINANT_VALUE_SHARE_SQL),
    ("unseen_category_report", sql.UNSEEN_CATEGORY_REPORT_SQL),
    ("high_cardinality_check", sql.HIGH_CARDINALITY_CHECK_SQL),
    ("continuous_profile", sql.CONTINUOUS_PROFILE_SQL),
    ("label_profile", sql.LABEL_PROFILE_SQL),
    ("duplicate_rows_report", sql.DUPLICATE_ROWS_REPORT_SQL),
    ("duplicate_id_report", sql.DUPLICATE_ID_REPORT_SQL),
    ("dedupe_claims", sql.DEDUPE_CLAIMS_SQL),
    ("overlap_ids", sql.OVERLAP_IDS_SQL),
    ("category_frequencies", sql.CATEGORY_FREQUENCIES_SQL),
    ("text_variant_report", sql.TEXT_VARIANT_REPORT_SQL),
    ("string_profile", sql.STRING_PROFILE_SQL),
    ("claims_profile_report", sql.CLAIMS_PROFILE_REPORT_SQL),
    ("category_union", sql.CATEGORY_UNION_SQL),
    ("category_dictionary", sql.CATEGORY_DICTIONARY_SQL),
    ("category_dictionary_labeled_only", sql.CATEGORY_DICTIONARY_LABELED_ONLY_SQL),
    ("claims_dictionary_build", sql.CATEGORY_DICTIONARY_SQL),
    ("category_encode", sql.CATEGORY_ENCODE_SQL),
    ("encode_scoring_keep", sql.ENCODE_SCORING_KEEP_SQL),
    ("rename_label", sql.RENAME_LABEL_SQL),
    ("drop_null_rows", sql.DROP_NULL_ROWS_SQL),
    ("select_features", sql.SELECT_FEATURES_SQL),
    ("csv_sink", sql.CSV_SINK_SQL),
    ("csv_scan", sql.CSV_SCAN_SQL),
    ("scoring_quarantine", sql.SCORING_QUARANTINE_SQL),
    ("schema_compare", sql.SCHEMA_COMPARE_SQL),
    ("claims_ingest", sql.CLAIMS_INGEST_SQL),
]


@pytest.mark.parametrize("name,query", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, query, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, base), duck(base), query)
