import pytest

from tests.oracle import assert_matches
from verba.operators import audit, quality, versions
from verba.plans import audit_queries as q

CASES = [
    (q.overrun_by_id, audit.OVERRUN_BY_ID_SQL),
    (q.overrun_by_entity, audit.OVERRUN_BY_ENTITY_SQL),
    (q.overrun_by_entity_whole_units, audit.OVERRUN_BY_ENTITY_WHOLE_UNITS_SQL),
    (q.overrun_by_id_double, audit.OVERRUN_BY_ID_DOUBLE_SQL),
    (q.net_by_institution, audit.NET_BY_INSTITUTION_SQL),
    (q.overrun_preview, audit.OVERRUN_PREVIEW_SQL),
    (q.report_lines, audit.REPORT_LINES_SQL),
    (q.overrun_grain_differences, audit.OVERRUN_GRAIN_DIFFERENCES_SQL),
    (q.whole_unit_rounding_effect, audit.WHOLE_UNIT_ROUNDING_EFFECT_SQL),
    (q.audit_dropped_rows, quality.AUDIT_DROPPED_ROWS_SQL),
    (q.unmatched_institution_ids, quality.UNMATCHED_INSTITUTION_IDS_SQL),
    (q.duplicate_institution_ids, quality.DUPLICATE_INSTITUTION_IDS_SQL),
    (q.shared_entity_ids, quality.SHARED_ENTITY_IDS_SQL),
    (q.execution_revisions, quality.EXECUTION_REVISIONS_SQL),
    (q.execution_anomalies, quality.EXECUTION_ANOMALIES_SQL),
    (q.audit_by_type, audit.AUDIT_BY_TYPE_SQL),
    (q.overrun_by_signing_year, audit.OVERRUN_BY_SIGNING_YEAR_SQL),
    (q.late_exports, audit.LATE_EXPORTS_SQL),
    (q.overrun_by_id_current, versions.OVERRUN_BY_ID_CURRENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_matches(query(spark, tables), sql, tables)
