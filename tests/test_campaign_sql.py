import pytest

from tests.oracle import assert_matches
from verba.ml import encoding
from verba.operators import metrics, sampling
from verba.plans import campaign_jobs as q

CASES = [
    (q.category_index, encoding.CATEGORY_INDEX_SQL),
    (q.class_balance, sampling.CLASS_BALANCE_SQL),
    (q.oversample_minority, sampling.OVERSAMPLE_MINORITY_SQL),
    (q.split_hashed, sampling.SPLIT_HASHED_SQL),
    (q.split_class_counts, sampling.SPLIT_CLASS_COUNTS_SQL),
    (q.majority_baseline_f1, metrics.MAJORITY_BASELINE_F1_SQL),
    (q.apply_thresholds, metrics.APPLY_THRESHOLDS_SQL),
    (q.confusion_matrix, metrics.CONFUSION_MATRIX_SQL),
    (q.weighted_f1, metrics.WEIGHTED_F1_SQL),
    (q.threshold_sweep, metrics.THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_matches(query(spark, tables), sql, tables)


ENCODING_CASES = [
    (q.index_categories, encoding.INDEX_CATEGORIES_SQL),
    (q.feature_layout, encoding.FEATURE_LAYOUT_SQL),
    (q.prepare_features_query, encoding.PREPARE_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", ENCODING_CASES, ids=[c[0].__name__ for c in ENCODING_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_encoding_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_matches(query(spark, tables), sql, tables)


FILE_CASES = [
    (q.prepare_features_from_files_query, q.PREPARE_FEATURES_FROM_FILES_SQL),
    (q.encode_new_contacts_query, q.ENCODE_NEW_CONTACTS_SQL),
]


@pytest.mark.parametrize("query,sql", FILE_CASES, ids=[c[0].__name__ for c in FILE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_file_encoding_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_matches(query(spark, tables), sql, tables)
