import pytest

from tests.oracle import assert_matches
from verba.plans import line_queries as q
from verba.sources import lines as L

CASES = [
    (q.scan_execution_lines, L.SCAN_EXECUTION_LINES_SQL),
    (q.scan_institution_lines, L.SCAN_INSTITUTION_LINES_SQL),
    (q.scan_campaign_lines, L.SCAN_CAMPAIGN_LINES_SQL),
    (q.parse_institution_pairs, L.PARSE_INSTITUTION_PAIRS_SQL),
    (q.parse_execution_deltas, L.PARSE_EXECUTION_DELTAS_SQL),
    (q.validate_execution_lines, L.VALIDATE_EXECUTION_LINES_SQL),
    (q.validate_institution_lines, L.VALIDATE_INSTITUTION_LINES_SQL),
    (q.validate_campaign_lines, L.VALIDATE_CAMPAIGN_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_matches(query(spark, tables), sql, tables)


REPORT_CASES = [
    (q.audit_by_id_text_report, L.AUDIT_BY_ID_REPORT_SQL),
    (q.audit_by_entity_csv_report, L.AUDIT_BY_ENTITY_REPORT_SQL),
    (q.audit_by_entity_sql_report, L.AUDIT_BY_ENTITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_matches(query(spark, tables), sql, tables)
