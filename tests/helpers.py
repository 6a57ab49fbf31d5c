"""Builders for small hand-written inputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from verba.schemas import LINES_SCHEMA


def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="verba-test-")


def lines_table(spark: SparkSession, text: str, file_name: str = "f.csv") -> DataFrame:
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def write_lines(spark: SparkSession, text: str, folder: str, name: str, file_name: str = "f.csv") -> str:
    path = os.path.join(folder, f"{name}.parquet")
    lines_table(spark, text, file_name).coalesce(1).write.parquet(path)
    return path
