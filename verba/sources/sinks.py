"""Report writers: text and headerless CSV into new timestamped folders.

Reports are never overwritten: each run writes a new folder whose name
ends with the run time (24-hour clock, milliseconds), and the write fails
if that folder exists. Spark writes the part files from the executors and
commits them from the driver, so report size never passes through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

STAMP_FORMAT = "%Y_%m_%d_%H_%M_%S"


def stamp(now: dt.datetime | None = None) -> str:
    """``yyyy_MM_dd_HH_mm_ss_SSS`` for the given (or current) time."""
    now = now or dt.datetime.now()
    return f"{now.strftime(STAMP_FORMAT)}_{now.microsecond // 1000:03d}"


def timestamped_folder(prefix: str, now: dt.datetime | None = None, separator: str = "") -> str:
    return f"{prefix}{separator}{stamp(now)}"


def write_text_report(lines: DataFrame, folder: str) -> str:
    """Write a one-string-column DataFrame as text lines to a new folder."""
    lines.write.mode("errorifexists").text(folder)
    return folder


def write_csv_report(rows: DataFrame, folder: str) -> str:
    """Write rows as comma-separated text without a header to a new folder."""
    rows.write.mode("errorifexists").option("header", "false").csv(folder)
    return folder
