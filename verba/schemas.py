"""Declared schemas of the project's inputs, by position.

Export files carry no usable header, so every reader names fields by
their position in these schemas and never infers types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
    ]
)

INSTITUTION_SCHEMA = StructType(
    [
        StructField("institution_id", LongType()),
        StructField("type_id", LongType()),
        StructField("name", StringType()),
        StructField("tax_id", StringType()),
    ]
)


def execution_schema(money: DecimalType = DecimalType(18, 2)) -> StructType:
    """The ten execution fields; amounts in cents or, with DecimalType(10, 0), whole units."""
    return StructType(
        [
            StructField("execution_id", LongType()),
            StructField("project_id", LongType()),
            StructField("institution_id", LongType()),
            StructField("person_id", LongType()),
            StructField("tender_id", LongType()),
            StructField("contract_value", money),
            StructField("total_value", money),
            StructField("signed_date", DateType()),
            StructField("start_date", DateType()),
            StructField("end_date", DateType()),
        ]
    )


EXECUTION_SCHEMA = execution_schema()
EXECUTION_WHOLE_UNITS_SCHEMA = execution_schema(DecimalType(10, 0))

# Campaign contact fields in file order; duration is a string because it is
# only known after the call and is dropped before encoding.
CAMPAIGN_SCHEMA = StructType(
    [
        StructField("age", DoubleType()),
        StructField("job", StringType()),
        StructField("marital", StringType()),
        StructField("education", StringType()),
        StructField("in_default", StringType()),
        StructField("housing", StringType()),
        StructField("loan", StringType()),
        StructField("contact", StringType()),
        StructField("month", StringType()),
        StructField("day_of_week", StringType()),
        StructField("duration", StringType()),
        StructField("campaign", DoubleType()),
        StructField("pdays", DoubleType()),
        StructField("previous", DoubleType()),
        StructField("poutcome", StringType()),
        StructField("emp_var_rate", DoubleType()),
        StructField("cons_price_idx", DoubleType()),
        StructField("cons_conf_idx", DoubleType()),
        StructField("euribor3m", DoubleType()),
        StructField("nr_employed", DoubleType()),
        StructField("y", StringType()),
    ]
)

# Raw numeric inputs of the feature vector, in slot order.
NUMERIC_FEATURES = [
    "age",
    "campaign",
    "pdays",
    "previous",
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
]

# Categorical inputs, in the order of their one-hot blocks.
CATEGORICAL_FEATURES = [
    "job",
    "marital",
    "education",
    "in_default",
    "housing",
    "loan",
    "contact",
    "month",
    "day_of_week",
    "poutcome",
]

LABEL_SOURCE = "y"
