"""Physical plans: pushdown, pruning, aggregation strategy and no Python in the hot path."""

import pytest

from verba.plans import audit_queries, campaign_jobs, line_queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


AUDITS = [
    audit_queries.overrun_by_id,
    audit_queries.overrun_by_entity,
    audit_queries.overrun_by_entity_whole_units,
    audit_queries.overrun_by_id_double,
    audit_queries.whole_unit_rounding_effect,
]


@pytest.mark.parametrize("query", AUDITS, ids=[q.__name__ for q in AUDITS])
def test_sentinel_filter_and_columns_reach_the_scan(spark, sf001, query):
    df = query(spark, sf001)
    text = plan(df)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "Not(EqualTo(institution_id,-1))" in formatted
    assert "ReadSchema: struct<institution_id:bigint,contract_value:decimal(18,2),total_value:decimal(18,2)>" in formatted
    assert "Python" not in text


def test_latest_versions_is_a_hash_aggregate(spark, sf001):
    text = plan(audit_queries.overrun_by_id_current(spark, sf001))
    assert "SortAggregate" not in text
    assert "HashAggregate" in text


PYTHON_FREE = [
    audit_queries.audit_dropped_rows,
    audit_queries.execution_revisions,
    line_queries.scan_execution_lines,
    line_queries.validate_campaign_lines,
    campaign_jobs.index_categories,
    campaign_jobs.threshold_sweep,
    campaign_jobs.split_class_counts,
]


@pytest.mark.parametrize("query", PYTHON_FREE, ids=[q.__name__ for q in PYTHON_FREE])
def test_no_python_udf_in_plans(spark, sf001, query):
    text = plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize("query", [line_queries.scan_execution_lines, line_queries.validate_campaign_lines])
def test_line_parsing_compiles_as_one_codegen_stage(spark, sf001, query):
    df = query(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    text = plan(df)
    assert "WholeStageCodegen" in text or "*(" in text


@pytest.mark.parametrize("query,sql_name", [
    (audit_queries.overrun_by_entity, "OVERRUN_BY_ENTITY_SQL"),
    (audit_queries.audit_dropped_rows, "AUDIT_DROPPED_ROWS_SQL"),
])
def test_results_hold_without_broadcast_joins(spark, sf001, query, sql_name):
    from tests.oracle import assert_matches
    from verba.operators import audit, quality

    sql = getattr(audit, sql_name, None) or getattr(quality, sql_name)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = query(spark, sf001)
        assert "BroadcastHashJoin" not in plan(df)
        assert_matches(df, sql, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
