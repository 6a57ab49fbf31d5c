"""Campaign feature encoding with ``pyspark.ml`` stages.

Categories and the response label are indexed by falling frequency (ties
by ascending value), one-hot encoded with the last index as the all-zero
vector, and assembled after the raw numerics into one feature vector.

Scale notes: one multi-column ``StringIndexer`` counts every category in a
single aggregation pass (partial counts per task, merged once); the
vocabularies are small and live in the fitted model. Applying the model is
a narrow, per-row projection, so encoding never shuffles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verba.schemas import CATEGORICAL_FEATURES, LABEL_SOURCE, NUMERIC_FEATURES

LABEL = "label"
FEATURES = "features"


def index_column(c: str) -> str:
    return f"{c}_index"


def vector_column(c: str) -> str:
    return f"{c}_vec"


def feature_pipeline(
    numeric: list[str] = NUMERIC_FEATURES,
    categorical: list[str] = CATEGORICAL_FEATURES,
    label_source: str = LABEL_SOURCE,
    handle_invalid: str = "error",
) -> Pipeline:
    """Indexer (categories and label), one-hot encoder and assembler as one pipeline."""
    indexer = StringIndexer(
        inputCols=[*categorical, label_source],
        outputCols=[*[index_column(c) for c in categorical], LABEL],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    encoder = OneHotEncoder(
        inputCols=[index_column(c) for c in categorical],
        outputCols=[vector_column(c) for c in categorical],
        dropLast=True,
        handleInvalid="error",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric, *[vector_column(c) for c in categorical]],
        outputCol=FEATURES,
        handleInvalid="error",
    )
    return Pipeline(stages=[indexer, encoder, assembler])


def fit_indexer(contacts: DataFrame, **kwargs) -> StringIndexerModel:
    """Fit only the frequency indexer of the feature pipeline (categories and label)."""
    return feature_pipeline(**kwargs).getStages()[0].fit(contacts)


def fit_encoders(contacts: DataFrame, **kwargs) -> PipelineModel:
    return feature_pipeline(**kwargs).fit(contacts)


def indexer_of(encoders: PipelineModel) -> StringIndexerModel:
    return encoders.stages[0]


def encode(encoders: PipelineModel, contacts: DataFrame, keep: list[str] = ("contact_id",)) -> DataFrame:
    """Labelled examples (kept columns, features vector, label)."""
    return encoders.transform(contacts).select(*keep, FEATURES, LABEL)


def as_arrays(examples: DataFrame) -> DataFrame:
    """Flatten the feature vector to array<double> at the query boundary."""
    return examples.withColumn(FEATURES, vector_to_array(FEATURES))


def feature_names(encoders: PipelineModel, numeric: list[str] = NUMERIC_FEATURES) -> list[str]:
    """Name of every slot: numerics, then ``column=value`` for indices 0..k-2 of each block."""
    indexer = indexer_of(encoders)
    names = list(numeric)
    for col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        if col == LABEL_SOURCE:
            continue
        names.extend(f"{col}={v}" for v in labels[:-1])
    return names


def feature_layout(spark: SparkSession, encoders: PipelineModel) -> DataFrame:
    """(slot, feature) for every slot of the assembled vector."""
    rows = list(enumerate(feature_names(encoders)))
    return spark.createDataFrame(rows, "slot int, feature string")


def category_index(contacts: DataFrame, columns: list[str] = (*CATEGORICAL_FEATURES, LABEL_SOURCE)) -> DataFrame:
    """Every value of each category column and the label with its count and index.

    Computed with a plain aggregation (unpivot, count per value, rank per
    column), the same ordering the fitted indexer uses: descending count,
    ties by ascending value.
    """
    long = contacts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("cv")
    ).select("cv.column_name", "cv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select("column_name", "value", "rows", (F.row_number().over(order) - 1).cast("int").alias("index"))


def label_indexer(contacts: DataFrame, label_source: str = LABEL_SOURCE) -> StringIndexerModel:
    """Fit the label's frequency index alone (most frequent answer gets 0.0)."""
    return StringIndexer(inputCol=label_source, outputCol=LABEL, stringOrderType="frequencyDesc").fit(contacts)


def with_label(contacts: DataFrame, label_source: str = LABEL_SOURCE) -> DataFrame:
    return label_indexer(contacts, label_source).transform(contacts)


def save_encoders(encoders: PipelineModel, path: str) -> None:
    encoders.write().overwrite().save(path)


def load_encoders(path: str) -> PipelineModel:
    return PipelineModel.load(path)


CATEGORY_INDEX_SQL = """
WITH long AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM campaign" for c in (*CATEGORICAL_FEATURES, LABEL_SOURCE)
) + """),
counts AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS index
FROM counts
"""


def vocabulary_sql(columns, source: str = "campaign") -> str:
    """DuckDB CTEs ``counts`` and ``vocab`` (column_name, value, i, k) over a source table."""
    long = "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM {source}" for c in columns)
    return f"""long AS (
  {long}),
counts AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value),
vocab AS (
  SELECT column_name, value,
         row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS i,
         count(*) OVER (PARTITION BY column_name) AS k
  FROM counts)"""


ALL_INDEXED = (*CATEGORICAL_FEATURES, LABEL_SOURCE)


def _joins(rows: str) -> str:
    return "\n".join(
        f"JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.value = {rows}.{c}" for c in ALL_INDEXED
    )


INDEX_CATEGORIES_SQL = f"""
WITH {vocabulary_sql(ALL_INDEXED)}
SELECT c.contact_id,
       {", ".join(f"CAST(v_{c}.i AS DOUBLE) AS {c}_index" for c in CATEGORICAL_FEATURES)},
       CAST(v_{LABEL_SOURCE}.i AS DOUBLE) AS label
FROM campaign c
{_joins("c")}
"""

_ONE_HOT = " || ".join(
    f"list_transform(range(v_{c}.k - 1), lambda x: CASE WHEN x = v_{c}.i THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"
    for c in CATEGORICAL_FEATURES
)


def encoded_sql(rows: str, keys: list[str]) -> str:
    """SELECT of keys, the feature array and the label over ``rows`` joined to ``vocab``."""
    return f"""SELECT {", ".join(f"r.{k}" for k in keys)},
       [{", ".join(f"r.{n}" for n in NUMERIC_FEATURES)}] || {_ONE_HOT} AS features,
       CAST(v_{LABEL_SOURCE}.i AS DOUBLE) AS label
FROM {rows} r
{_joins("r")}"""


PREPARE_FEATURES_SQL = f"""
WITH {vocabulary_sql(ALL_INDEXED)}
{encoded_sql("campaign", ["contact_id"])}
"""

_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL_FEATURES))
_NUMERIC_SLOTS = ", ".join(f"({i}, '{n}')" for i, n in enumerate(NUMERIC_FEATURES))

FEATURE_LAYOUT_SQL = f"""
WITH {vocabulary_sql(CATEGORICAL_FEATURES)},
block_order(column_name, pos) AS (VALUES {_ORDER}),
widths AS (
  SELECT b.column_name, b.pos, max(v.k) - 1 AS width FROM block_order b JOIN vocab v USING (column_name)
  GROUP BY b.column_name, b.pos),
offsets AS (
  SELECT column_name, {len(NUMERIC_FEATURES)} + coalesce(sum(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM widths)
SELECT CAST(slot AS INTEGER) AS slot, feature FROM (
  SELECT * FROM (VALUES {_NUMERIC_SLOTS}) n(slot, feature)
  UNION ALL
  SELECT o.start + v.i AS slot, v.column_name || '=' || v.value AS feature
  FROM vocab v JOIN offsets o USING (column_name)
  WHERE v.i < v.k - 1)
"""
