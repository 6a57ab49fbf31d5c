"""Campaign classifier jobs: encoding, rebalancing, tuning, evaluation, scoring.

Library-level jobs take DataFrames and output locations; the query
functions at the bottom take (spark, tables_dir) and keep saved encoders,
examples and models below the session's shared folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.ml import encoding as enc
from verba.ml import forest
from verba.operators import metrics, sampling
from verba.schemas import CAMPAIGN_SCHEMA, CATEGORICAL_FEATURES, LABEL_SOURCE, NUMERIC_FEATURES
from verba.session import cut_lineage, path_exists, read_table, spread, table_path, tables_key, work_path
from verba.sources import lines as L

SEED = forest.DEFAULT_SEED
DEFAULT_PARALLELISM = forest.DEFAULT_PARALLELISM


# ---------------------------------------------------------------- encoding


def prepare_features(
    contacts: DataFrame, encoders_path: str, examples_path: str, keep: tuple[str, ...] = ("contact_id",)
) -> DataFrame:
    """Fit and save the encoders, write labelled examples as Parquet, return them.

    duration is dropped before encoding (it is only known after the call).
    Saved encoders and examples replace earlier ones. Examples keep the
    feature vector (with its slot metadata) in Parquet; the returned frame
    reads them back with features as array<double>.
    """
    spark = contacts.sparkSession
    contacts = contacts.drop("duration")
    enc.save_encoders(enc.fit_encoders(contacts), encoders_path)
    encoders = enc.load_encoders(encoders_path)
    enc.encode(encoders, contacts, list(keep)).write.mode("overwrite").parquet(examples_path)
    return enc.as_arrays(spark.read.parquet(examples_path))


def _typed_campaign_lines(lines: DataFrame) -> DataFrame:
    split = L.split_campaign_lines(lines)
    return split.select(*L.KEY, "value", "reason", "_fields", *L.typed_columns(CAMPAIGN_SCHEMA, empty_strings_null=False))


def prepare_features_from_files(
    lines: DataFrame, encoders_path: str, examples_path: str, quarantine_path: str
) -> DataFrame:
    """Feature preparation from raw campaign CSV lines.

    Blank and header lines are skipped; lines failing a format check go to
    the quarantine (file_name, line_no, reason, value); encoders are fitted
    on the accepted lines only.
    """
    # Parsed once and reused by the quarantine write, the encoder fit and
    # the encoding pass instead of splitting every line three times.
    typed = _typed_campaign_lines(lines).persist()
    typed.where(F.col("reason").isNotNull()).select(*L.KEY, "reason", "value").write.mode("overwrite").parquet(
        quarantine_path
    )
    accepted = typed.where(F.col("reason").isNull()).drop("reason", "value", "_fields")
    examples = prepare_features(accepted, encoders_path, examples_path, keep=tuple(L.KEY))
    typed.unpersist()
    return examples


def split_new_contacts(encoders: PipelineModel, lines: DataFrame, labelled: bool = True) -> tuple[DataFrame, DataFrame]:
    """Encode raw contact lines with saved encoders; set aside unusable lines.

    A line is usable with exactly 21 fields, nine plain-decimal numerics and
    category values all known to the encoders, and the label too if
    ``labelled``; otherwise whatever stands for the label is ignored. Returns
    (examples with feature vectors, quarantine with a reason per line).
    """
    typed = _typed_campaign_lines(lines)
    indexer = enc.indexer_of(encoders).copy()
    if not labelled:
        known_labels = indexer.labelsArray[indexer.getInputCols().index(LABEL_SOURCE)]
        typed = typed.withColumn(LABEL_SOURCE, F.lit(known_labels[0]))
    indexer.setHandleInvalid("keep")
    indexed = indexer.transform(typed)
    known = [F.col(out) < F.lit(float(len(labels))) for out, labels in zip(indexer.getOutputCols(), indexer.labelsArray)]
    all_known = known[0]
    for k in known[1:]:
        all_known = all_known & k
    numbers_ok = F.lit(True)
    for n in NUMERIC_FEATURES:
        numbers_ok = numbers_ok & F.col(n).isNotNull()
    reason = (
        F.when(F.size("_fields") != len(CAMPAIGN_SCHEMA.fields), "field_count")
        .when(~numbers_ok, "bad_number")
        .when(~all_known, "unseen_value")
    )
    flagged = indexed.withColumn("reject", reason)
    quarantine = flagged.where(F.col("reject").isNotNull()).select(*L.KEY, F.col("reject").alias("reason"), "value")
    usable = flagged.where(F.col("reject").isNull()).drop(*indexer.getOutputCols())
    return enc.encode(encoders, usable, L.KEY), quarantine


def encode_new_contacts(encoders: PipelineModel, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable raw contact lines as labelled examples with feature arrays, and the quarantine."""
    examples, quarantine = split_new_contacts(encoders, lines)
    return enc.as_arrays(examples), quarantine


# ---------------------------------------------------------------- training


@dataclass
class TrainingResult:
    """Outcome of a training job: the winner, its test score and saved paths."""

    summary: DataFrame
    scores: DataFrame
    confusion: DataFrame
    model: RandomForestClassificationModel
    model_path: str
    encoders_path: str | None = None


def hashed_examples(contacts: DataFrame, encoders: PipelineModel) -> DataFrame:
    """Encoded examples with the MD5 bucket side of their contact id."""
    return sampling.with_hashed_split(enc.encode(encoders, contacts.drop("duration"), ["contact_id"]))


def _winner_summary(
    spark: SparkSession, best: dict, test_scored: DataFrame, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Summary row of the winner and its test-side confusion counts, written beside the model."""
    path = os.path.join(work_dir, "confusion")
    metrics.confusion_counts(test_scored).write.mode("overwrite").parquet(path)
    confusion = spark.read.parquet(path)
    score = metrics.scores_from_counts(confusion).first()
    summary = spark.createDataFrame(
        [(float(score["weighted_f1"]), best["threshold_0"], best["threshold_1"], best["max_depth"], best["max_bins"],
          best["num_trees"], int(score["rows"]))],
        "weighted_f1 double, " + forest.GRID_COLUMNS + ", test_rows bigint",
    )
    return summary, confusion


def refit_best(train: DataFrame, best: dict, seed: int) -> RandomForestClassificationModel:
    settings = forest.ForestSettings(best["max_depth"], best["max_bins"], best["num_trees"])
    return forest.set_thresholds(forest.fit_forest(train, settings, seed), best["threshold_0"], best["threshold_1"])


def tune_on_hashed_train(contacts: DataFrame, encoders: PipelineModel, seed: int = SEED, parallelism: int = DEFAULT_PARALLELISM):
    """Grid search on the rebalanced hashed train side with a seeded 80/20 row hold-out.

    Returns (scores of all 162 candidates, rebalanced train rows, test rows).
    """
    examples = hashed_examples(contacts, encoders)
    train = examples.where(F.col("side") == "train")
    test = examples.where(F.col("side") == "test")
    rebalanced, _ = sampling.rebalance(train)
    held = cut_lineage(rebalanced.withColumn("inner", sampling.random_side(seed)))
    scores = forest.grid_search(
        held.where(F.col("inner") == "train"), held.where(F.col("inner") == "test"), seed, parallelism=parallelism
    )
    return scores, held, test


def build_campaign_model(contacts: DataFrame, model_dir: str, seed: int = SEED, parallelism: int = DEFAULT_PARALLELISM) -> dict:
    """Fit encoders, tune the forest grid, refit the winner and save everything.

    Encoders go to ``model_dir/encoders``, the tuned forest (with its winning
    thresholds) to ``model_dir/forest`` and the tuning record to
    ``model_dir/tuning``, replacing earlier ones.
    """
    encoders = enc.fit_encoders(contacts.drop("duration"))
    enc.save_encoders(encoders, os.path.join(model_dir, "encoders"))
    scores, held, test = tune_on_hashed_train(contacts, encoders, seed, parallelism)
    scores = forest.save_tuning(scores, os.path.join(model_dir, "tuning"))
    best = forest.best_candidate(scores)
    model = refit_best(held, best, seed)
    forest.save_model(model, os.path.join(model_dir, "forest"))
    test_f1 = metrics.weighted_f1(forest.score(model, test)).first()["weighted_f1"]
    return {"scores": scores, "best": best, "test_f1": float(test_f1), "model": model, "encoders": encoders}


def _model_saved(spark: SparkSession, model_dir: str) -> bool:
    """True when all saved parts exist."""
    return all(path_exists(spark, os.path.join(model_dir, part)) for part in ("encoders/metadata", "tuning", "forest/metadata"))


def load_campaign_model(model_dir: str) -> tuple[PipelineModel, RandomForestClassificationModel]:
    return enc.load_encoders(os.path.join(model_dir, "encoders")), forest.load_model(os.path.join(model_dir, "forest"))


def saved_campaign_model(contacts: DataFrame, model_dir: str, seed: int = SEED):
    """Load the saved encoders and tuned forest, building and saving them first if absent."""
    if not _model_saved(contacts.sparkSession, model_dir):
        build_campaign_model(contacts, model_dir, seed)
    return load_campaign_model(model_dir)


def score_contacts(encoders: PipelineModel, model: RandomForestClassificationModel, contacts: DataFrame) -> DataFrame:
    """contact_id, probability_1 and prediction under the model's thresholds."""
    examples = enc.encode(encoders, contacts.drop("duration"), ["contact_id"])
    return forest.score(model, examples).select("contact_id", "probability_1", "prediction")


def train_oversample_first(
    contacts: DataFrame, work_dir: str, seed: int = SEED, parallelism: int = DEFAULT_PARALLELISM
) -> TrainingResult:
    """Training in the project's order: encode, oversample, split at random, tune, evaluate.

    Positives are copied before the split, so copies of one contact can sit
    on both sides and inflate the score, as the project's job does.
    """
    spark = contacts.sparkSession
    encoders_path = os.path.join(work_dir, "encoders")
    examples_path = os.path.join(work_dir, "examples")
    prepare_features(contacts, encoders_path, examples_path)
    examples = spark.read.parquet(examples_path)
    rebalanced, _ = sampling.rebalance(examples)
    # Both splits are drawn at once, so the repeated rows are stored once.
    sides = {"side": sampling.random_side(seed), "inner": sampling.random_side(seed + 1)}
    split = cut_lineage(rebalanced.withColumns(sides))
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    scores = forest.grid_search(
        train.where(F.col("inner") == "train"), train.where(F.col("inner") == "test"), seed, parallelism=parallelism
    )
    scores = forest.save_tuning(scores, os.path.join(work_dir, "tuning"))
    best = forest.best_candidate(scores)
    model = refit_best(train, best, seed)
    model_path = os.path.join(work_dir, "forest")
    forest.save_model(model, model_path)
    summary, confusion = _winner_summary(spark, best, forest.score(model, test), work_dir)
    return TrainingResult(summary, scores, confusion, model, model_path, encoders_path)


def train_leak_free(contacts: DataFrame, work_dir: str, seed: int = SEED, parallelism: int = DEFAULT_PARALLELISM) -> TrainingResult:
    """Training that splits by contact before any copying.

    Train and test sides come from the MD5 bucket of contact_id; tuning
    holds out a seeded 20% of train contacts and rebalances only the part
    it fits on, so no copy of a validated or tested contact is trained on.
    """
    spark = contacts.sparkSession
    encoders = enc.fit_encoders(contacts.drop("duration"))
    encoders_path = os.path.join(work_dir, "encoders")
    enc.save_encoders(encoders, encoders_path)
    examples = hashed_examples(contacts, encoders)
    sided = cut_lineage(examples.withColumn("inner", sampling.keyed_side(F.col("contact_id"), seed)))
    train = sided.where(F.col("side") == "train")
    test = sided.where(F.col("side") == "test")
    fit_part, _ = sampling.rebalance(train.where(F.col("inner") == "train"))
    validation = train.where(F.col("inner") == "test")
    scores = forest.grid_search(cut_lineage(fit_part), validation, seed, parallelism=parallelism)
    scores = forest.save_tuning(scores, os.path.join(work_dir, "tuning"))
    best = forest.best_candidate(scores)
    train_rebalanced, _ = sampling.rebalance(train)
    model = refit_best(train_rebalanced, best, seed)
    model_path = os.path.join(work_dir, "forest")
    forest.save_model(model, model_path)
    summary, confusion = _winner_summary(spark, best, forest.score(model, test), work_dir)
    return TrainingResult(summary, scores, confusion, model, model_path, encoders_path)


def train_default_forest(contacts: DataFrame, seed: int = SEED) -> DataFrame:
    """Default forest on the rebalanced hashed train side, scored on the test side."""
    encoders = enc.fit_encoders(contacts.drop("duration"))
    examples = hashed_examples(contacts, encoders)
    rebalanced, _ = sampling.rebalance(examples.where(F.col("side") == "train"))
    model = forest.fit_forest(rebalanced, forest.ForestSettings(), seed)
    scored = forest.score(model, examples.where(F.col("side") == "test"))
    return scored.select("contact_id", "label", "probability_1", "prediction")


# ------------------------------------------------- query functions (spark, tables_dir)


def _campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign")


def spread_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign table for training and scoring, which take long for each row."""
    return spread(_campaign(spark, tables_dir))


def tables_work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    key = tables_key(tables_dir)
    return work_path(spark, "campaign", key, *parts)


def model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the saved encoders and tuned forest for a set of tables are kept."""
    return tables_work_dir(spark, tables_dir, "model")


def prepare_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the campaign table, saving encoders and Parquet examples; returns the examples."""
    return prepare_features(
        _campaign(spark, tables_dir),
        tables_work_dir(spark, tables_dir, "prepared", "encoders"),
        tables_work_dir(spark, tables_dir, "prepared", "examples"),
    )


def prepare_features_from_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature preparation from raw campaign CSV lines, with quarantine; returns the examples."""
    return prepare_features_from_files(
        L.read_lines(spark, table_path(tables_dir, "campaign_lines")),
        tables_work_dir(spark, tables_dir, "from_files", "encoders"),
        tables_work_dir(spark, tables_dir, "from_files", "examples"),
        tables_work_dir(spark, tables_dir, "from_files", "rejected"),
    )


def encode_new_contacts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode raw contact lines with saved encoders, setting unusable lines aside."""
    path = tables_work_dir(spark, tables_dir, "new_contacts", "encoders")
    enc.save_encoders(enc.fit_encoders(_campaign(spark, tables_dir).drop("duration")), path)
    examples, quarantine = encode_new_contacts(
        enc.load_encoders(path), L.read_lines(spark, table_path(tables_dir, "campaign_lines"))
    )
    quarantine.write.mode("overwrite").parquet(tables_work_dir(spark, tables_dir, "new_contacts", "rejected"))
    return examples


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted vocabularies: each category value with its count and index."""
    return enc.category_index(_campaign(spark, tables_dir))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's category and label frequency indices."""
    contacts = _campaign(spark, tables_dir)
    indexer = enc.fit_indexer(contacts)
    return indexer.transform(contacts).select(
        "contact_id", *[enc.index_column(c) for c in CATEGORICAL_FEATURES], enc.LABEL
    )


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of every slot of the feature vector."""
    return enc.feature_layout(spark, enc.fit_encoders(_campaign(spark, tables_dir).drop("duration")))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enc.with_label(_campaign(spark, tables_dir), LABEL_SOURCE)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative counts and the whole-number oversampling ratio."""
    return sampling.class_balance_table(_labelled(spark, tables_dir))


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives once and positives repeated ratio times, with their copy number."""
    rebalanced, _ = sampling.rebalance(_labelled(spark, tables_dir), copy="copy")
    return rebalanced.select("contact_id", "copy", "label")


def split_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test side of each contact from an MD5 bucket of its id."""
    return sampling.with_hashed_split(_campaign(spark, tables_dir).select("contact_id"))


def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 80/20 train/test side of each contact row."""
    return _campaign(spark, tables_dir).select("contact_id", sampling.random_side(SEED).alias("side"))


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts and shares on each side of the hashed split."""
    return sampling.split_class_counts(sampling.with_hashed_split(_labelled(spark, tables_dir)))


def majority_baseline_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of always predicting the most frequent answer on the test side."""
    test = sampling.with_hashed_split(_labelled(spark, tables_dir)).where(F.col("side") == "test")
    scores = metrics.weighted_f1(test.withColumn("prediction", F.lit(0.0)))
    return scores.select(F.col("rows").alias("test_rows"), "weighted_f1", "accuracy")


def apply_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in probabilities turned into predictions under each threshold pair."""
    scored = metrics.stand_in_probability(_campaign(spark, tables_dir))
    return metrics.apply_thresholds(scored).select(
        "contact_id", "threshold_0", "threshold_1", "probability_1", "prediction"
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form confusion counts of stand-in predictions against labels."""
    return metrics.confusion_counts(metrics.stand_in_prediction(_labelled(spark, tables_dir)))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 and accuracy of stand-in predictions."""
    return metrics.weighted_f1(metrics.stand_in_prediction(_labelled(spark, tables_dir)))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1, accuracy and predicted positives under each threshold pair."""
    return metrics.sweep_scores(metrics.apply_thresholds(metrics.stand_in_probability(_labelled(spark, tables_dir))))


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A default forest trained on the rebalanced hashed train side, scoring the test side."""
    return train_default_forest(spread_campaign(spark, tables_dir))


def tune_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation F1 of all 162 forest and threshold candidates."""
    contacts = spread_campaign(spark, tables_dir)
    scores, _, _ = tune_on_hashed_train(contacts, enc.fit_encoders(contacts.drop("duration")))
    return scores


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning candidate refitted and saved, with its validation and test F1."""
    built = build_campaign_model(spread_campaign(spark, tables_dir), model_dir(spark, tables_dir))
    b = built["best"]
    return spark.createDataFrame(
        [(b["threshold_0"], b["threshold_1"], b["max_depth"], b["max_bins"], b["num_trees"], b["validation_f1"],
          built["test_f1"])],
        forest.GRID_COLUMNS + ", validation_f1 double, test_f1 double",
    )


def predict_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact scored by the saved encoders and tuned forest."""
    contacts = spread_campaign(spark, tables_dir)
    encoders, model = saved_campaign_model(contacts, model_dir(spark, tables_dir))
    return score_contacts(encoders, model, contacts)


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the saved tuned forest on the hashed test side."""
    contacts = spread_campaign(spark, tables_dir)
    encoders, model = saved_campaign_model(contacts, model_dir(spark, tables_dir))
    test = hashed_examples(contacts, encoders).where(F.col("side") == "test")
    return metrics.confusion_counts(forest.score(model, test))


def threshold_sweep_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of the saved tuned forest under each threshold pair on the hashed test side."""
    contacts = spread_campaign(spark, tables_dir)
    encoders, model = saved_campaign_model(contacts, model_dir(spark, tables_dir))
    test = hashed_examples(contacts, encoders).where(F.col("side") == "test")
    return metrics.threshold_sweep(forest.score(model, test))


def train_classifier_reference_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job that oversamples before a random split (copies may leak)."""
    result = train_oversample_first(spread_campaign(spark, tables_dir), tables_work_dir(spark, tables_dir, "oversample_first"))
    return result.summary


def train_classifier_leak_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job that splits by contact before oversampling."""
    result = train_leak_free(spread_campaign(spark, tables_dir), tables_work_dir(spark, tables_dir, "leak_free"))
    return result.summary


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every feature slot in the saved tuned forest, named by input column.

    Importances come from the fitted trees (normalised to sum to 1); slot
    names come from the saved encoders, so the report reads the model back
    in terms of campaign columns and values.
    """
    contacts = spread_campaign(spark, tables_dir)
    encoders, model = saved_campaign_model(contacts, model_dir(spark, tables_dir))
    importances = model.featureImportances.toArray().tolist()
    layout = enc.feature_names(encoders)
    rows = [(i, layout[i], float(v)) for i, v in enumerate(importances)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


# Reference SQL (DuckDB dialect) for the two line-based encoding jobs.
PREPARE_FEATURES_FROM_FILES_SQL = (
    L.CAMPAIGN_TYPED_SQL
    + ", accepted AS (SELECT * FROM typed WHERE reason IS NULL), "
    + enc.vocabulary_sql(enc.ALL_INDEXED, "accepted")
    + "\n"
    + enc.encoded_sql("accepted", ["file_name", "line_no"])
)

ENCODE_NEW_CONTACTS_SQL = (
    L.CAMPAIGN_TYPED_SQL
    + ", usable AS (SELECT * FROM typed WHERE n = 21 AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES)
    + "), "
    + enc.vocabulary_sql(enc.ALL_INDEXED, "campaign")
    + "\n"
    + enc.encoded_sql("usable", ["file_name", "line_no"])
)
