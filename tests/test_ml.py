"""Encoders, rebalancing, metrics and forest tuning: hand cases and laws."""

import math
import os

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tests.helpers import scratch_dir
from verba.ml import encoding as enc
from verba.operators import metrics, sampling
from verba.plans import campaign_jobs
from verba.session import read_table, spread


def test_indexing_and_one_hot_follow_frequency_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    model = StringIndexer(inputCol="x", outputCol="i", stringOrderType="frequencyDesc").fit(df)
    assert model.labels == ["c", "a", "b"]
    cats = enc.category_index(df, ["x"]).orderBy("index").collect()
    assert [(r["value"], r["rows"], r["index"]) for r in cats] == [("c", 2, 0), ("a", 1, 1), ("b", 1, 2)]
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.functions import vector_to_array

    vec = OneHotEncoder(inputCols=["i"], outputCols=["v"]).fit(model.transform(df)).transform(model.transform(df))
    got = {r.x: r.v for r in vec.select("x", vector_to_array("v").alias("v")).collect()}
    assert got == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_category_index_agrees_with_fitted_indexer(spark, sf001):
    campaign = read_table(spark, sf001, "campaign")
    indexer = enc.indexer_of(enc.fit_encoders(campaign.drop("duration")))
    table = enc.category_index(campaign)
    for col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        rows = table.where(F.col("column_name") == col).orderBy("index").collect()
        assert [r.value for r in rows] == list(labels)


def test_feature_layout_names_every_slot_and_reloaded_encoders_agree(spark, sf001):
    campaign = read_table(spark, sf001, "campaign")
    folder = scratch_dir()
    examples = campaign_jobs.prepare_features(campaign, os.path.join(folder, "enc"), os.path.join(folder, "ex"))
    width = len(examples.first().features)
    encoders = enc.load_encoders(os.path.join(folder, "enc"))
    names = enc.feature_names(encoders)
    assert len(names) == width
    assert names[:9] == ["age", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                         "cons_conf_idx", "euribor3m", "nr_employed"]
    again = enc.as_arrays(enc.encode(encoders, campaign.drop("duration"))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, examples.collect()))


def test_single_valued_category_fails(spark, sf0001):
    campaign = read_table(spark, sf0001, "campaign").withColumn("loan", F.lit("no"))
    with pytest.raises(Exception):
        enc.fit_encoders(campaign.drop("duration")).transform(campaign).collect()


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "prediction double, label double")


def test_weighted_f1_hand_cases(spark):
    rows = [(0.0, 0.0)] * 5 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 2
    r = metrics.weighted_f1(_scored(spark, rows)).first()
    assert r.rows == 10
    assert math.isclose(r.weighted_f1, 0.690110, abs_tol=1e-6)
    assert math.isclose(r.accuracy, 0.7)
    r = metrics.weighted_f1(_scored(spark, [(0.0, 0.0)] * 6 + [(0.0, 1.0)] * 4)).first()
    assert math.isclose(r.weighted_f1, 0.45)


def test_weighted_f1_matches_spark_evaluator(spark, sf001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    scored = metrics.stand_in_prediction(enc.with_label(read_table(spark, sf001, "campaign")))
    ours = metrics.weighted_f1(scored).first().weighted_f1
    theirs = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)
    assert math.isclose(ours, theirs, rel_tol=1e-12)


def test_oversampling_counts_and_empty_class(spark):
    df = spark.createDataFrame([(i, 0.0) for i in range(7)] + [(7, 1.0), (8, 1.0), (9, 2.0)], "id int, label double")
    out, balance = sampling.rebalance(df, copy="copy")
    assert (balance.positives, balance.negatives, balance.ratio) == (2, 7, 3)
    assert out.count() == 13
    assert sorted(r.copy for r in out.where("label = 1.0").collect()) == [1, 1, 2, 2, 3, 3]
    with pytest.raises(ValueError):
        sampling.rebalance(df.where("label = 0.0"))


def test_random_split_share_and_repeatability(spark, sf001):
    campaign = read_table(spark, sf001, "campaign")
    a = campaign_jobs.split_random(spark, sf001).collect()
    b = campaign_jobs.split_random(spark, sf001).collect()
    assert a == b
    n = len(a)
    share = sum(r.side == "train" for r in a) / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)
    assert n == campaign.count()


def test_hashed_split_keeps_equal_ids_together(spark, sf001):
    rows = campaign_jobs.split_hashed(spark, sf001).collect()
    sides = {}
    for r in rows:
        assert sides.setdefault(r.contact_id, r.side) == r.side


def test_leak_free_split_puts_no_contact_on_both_sides(spark, sf001):
    campaign = read_table(spark, sf001, "campaign")
    sided = campaign_jobs.hashed_examples(campaign, enc.fit_encoders(campaign.drop("duration")))
    sided = sided.withColumn("inner", sampling.keyed_side(F.col("contact_id"), 42))
    train = {r.contact_id for r in sided.where("side = 'train'").collect()}
    test = {r.contact_id for r in sided.where("side = 'test'").collect()}
    assert not train & test
    inner = sided.where("side = 'train'").groupBy("contact_id").agg(F.count_distinct("inner").alias("n"))
    assert inner.where("n > 1").count() == 0


def test_feature_importances_name_every_slot_and_sum_to_one(spark, sf0001):
    from verba.session import work_path

    campaign = read_table(spark, sf0001, "campaign")
    folder = work_path(spark, "importances-test")
    campaign_jobs.build_campaign_model(campaign, folder, parallelism=8)
    encoders, model = campaign_jobs.load_campaign_model(folder)
    importances = model.featureImportances.toArray()
    assert len(importances) == len(enc.feature_names(encoders))
    assert math.isclose(float(importances.sum()), 1.0, rel_tol=1e-9)
    assert (importances >= 0).all()


def test_small_tables_are_read_as_they_are_stored(spark, sf0001):
    contacts = read_table(spark, sf0001, "campaign")
    assert spread(contacts) is contacts
    assert spread(contacts.limit(0)).count() == 0
