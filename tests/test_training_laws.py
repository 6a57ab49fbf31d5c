"""Laws of the training and scoring jobs, run on the smallest tables."""

import math

import pytest

from tests.oracle import normalise
from verba.plans import campaign_jobs as q
from verba.plans import stream_queries as s
from verba.session import read_table


def candidate(r):
    return (r["threshold_0"], r["threshold_1"], r["max_depth"], r["max_bins"], r["num_trees"])


@pytest.fixture(scope="module")
def tables(sf0001):
    return sf0001


def test_saved_model_scoring_laws(spark, tables):
    batch = q.predict_campaign(spark, tables)
    rows = batch.collect()
    assert len(rows) == read_table(spark, tables, "campaign").count()
    assert all(0.0 <= r.probability_1 <= 1.0 for r in rows)
    streamed = s.score_contacts_streaming(spark, tables).collect()
    assert normalise(streamed) == normalise(rows)
    again = s.score_contacts_streaming(spark, tables).collect()
    assert len(again) == len(rows)


def test_saved_model_confusion_counts_add_up(spark, tables):
    counts = q.evaluate_saved_model(spark, tables).collect()
    baseline = q.majority_baseline_f1(spark, tables).first()
    assert sum(r["count"] for r in counts) == baseline.test_rows
    assert {r.prediction for r in counts} <= {0.0, 1.0}


def test_default_forest_scores_the_test_side(spark, tables):
    rows = q.train_forest(spark, tables).collect()
    assert len(rows) == q.majority_baseline_f1(spark, tables).first().test_rows
    assert all(r.prediction == (1.0 if r.probability_1 > 0.5 else 0.0) for r in rows)
