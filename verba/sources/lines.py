"""Raw export lines to typed rows, key/value pairs and quarantine reports.

Raw exports arrive as line tables: one row per line with the file it came
from, its 1-based line number and its text (``file_name, line_no, value``).
Parsing is a narrow, per-line projection built from Spark column
functions: lines are never grouped, sorted or shuffled, so it scales with
the number of input splits and keeps file_name/line_no for tracing.

Two splitting rules exist, as in the project's programs:

* quote-aware CSV (``;`` separator, ``"`` quoting), used by the typed
  scans and validators;
* plain splitting at every ``;``, used by the key/value parsers of the
  per-id audit, where quotes are not special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructType

from verba.functions.parse import (
    empty_to_null,
    field,
    first_field_is,
    is_blank,
    quoted_field,
    is_digits,
    MOST_WHOLE_DIGITS,
    parse_amount,
    parse_day_first_date,
    parse_long,
    parse_number,
    split_plain,
    split_quoted_raw,
    strip_trailing_cr,
    whole_units,
)
from verba.schemas import (
    CAMPAIGN_SCHEMA,
    CATEGORICAL_FEATURES,
    EXECUTION_SCHEMA,
    INSTITUTION_SCHEMA,
    LABEL_SOURCE,
    NUMERIC_FEATURES,
)

KEY = ["file_name", "line_no"]

DEFAULT_ENCODING = "UTF-8"
# Input splits whose line counts may be broadcast: about 200 bytes each, so 100 MB at most.
BROADCAST_SPLITS = 500_000


def read_lines(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read export lines: a line table (Parquet with file_name, line_no, value) or raw text files."""
    if fmt == "text":
        return read_text_lines(spark, location)
    return spark.read.parquet(location).select(*KEY, "value")


def read_text_lines(spark: SparkSession, path: str, manifest: DataFrame | None = None) -> DataFrame:
    """Raw text files as a line table, numbering lines 1, 2, ... within each file.

    `manifest` has one row per file with its `path`, as Spark reports it, the
    `file_name` to use and the character `encoding`. Files that it does not list
    keep their own name and are UTF-8. Lines are found in the raw bytes and
    decoded afterwards, so files in any encoding that keeps ASCII as it is, such
    as ISO-8859-1, are split across tasks as well.

    Every split knows its byte offset in the file
    (``_metadata.file_block_start``) and reads its lines in order, so a line's
    number is the count of lines in the earlier splits of its file plus its
    position in its own split. Only one row per split is aggregated and joined
    back; lines are never grouped or sorted. Lines end at '\n' only, so a
    trailing carriage return stays in the value (the parsers remove it).
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    blocks = blocks.select("_path", "_block", "_first", "_before")
    # A file has one split more at most than its share of the scan's partitions.
    if len(raw.inputFiles()) + raw.rdd.getNumPartitions() <= BROADCAST_SPLITS:
        blocks = F.broadcast(blocks)
    numbered = raw.join(blocks, ["_path", "_block"])
    name, value = F.col("file_name"), F.col("value")
    if manifest is not None:
        listed = manifest.select(F.col("path").alias("_path"), F.col("file_name").alias("_name"), "encoding")
        numbered = numbered.join(listed, "_path", "left")
        name = F.coalesce("_name", name)
        decoded = F.call_function("decode", value.cast("binary"), F.col("encoding"))
        value = F.when(F.col("encoding") != DEFAULT_ENCODING, decoded).otherwise(value)
    line_no = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return numbered.select(name.alias("file_name"), line_no.cast("bigint").alias("line_no"), value.alias("value"))


def typed_field(raw: Column, data_type) -> Column:
    """Convert one raw field to its declared type; unparsable text becomes null."""
    if isinstance(data_type, LongType):
        return parse_long(raw)
    if isinstance(data_type, DecimalType):
        if data_type.scale == 0:
            # Only the rounded value is bounded, not how many zeros pad it.
            return whole_units(parse_amount(raw, MOST_WHOLE_DIGITS)).cast(data_type)
        return parse_amount(raw).cast(data_type)
    if isinstance(data_type, DateType):
        return parse_day_first_date(raw)
    if isinstance(data_type, DoubleType):
        return parse_number(raw)
    if isinstance(data_type, StringType):
        return raw
    raise TypeError(f"no parser for {data_type}")


def q(i: int) -> Column:
    """The unquoted field i of a line prepared by ``_split`` (null when missing)."""
    return F.col(f"_q{i}")


def _split(lines: DataFrame, header_field: str, n_fields: int) -> DataFrame:
    """Drop blank and header lines; add the raw split and each unquoted field as a column.

    Every field is unquoted once into its own column (``_q0``...). The
    fields come out of a one-row generator, which the optimizer cannot push
    filters beneath, so a later predicate on a validation reason refers to
    these columns instead of being re-expanded into the whole split per
    field (which would outgrow the 64 KB limit of generated code).
    """
    text = strip_trailing_cr(F.col("value"))
    kept = lines.select(*KEY, "value", text.alias("_text")).where(
        ~is_blank(F.col("_text")) & ~first_field_is(F.col("_text"), header_field)
    )
    # The split is computed once per line in its own projection; the
    # generator only reads its elements.
    split = kept.select(*KEY, "value", "_text", split_quoted_raw(F.col("_text")).alias("_split"))
    fields = F.col("_split")
    parsed = F.struct(
        fields.alias("_fields"), *[quoted_field(fields, i).alias(f"_q{i}") for i in range(n_fields)]
    )
    return split.select(*KEY, "value", "_text", F.inline(F.array(parsed)))


def typed_columns(schema: StructType, empty_strings_null: bool) -> list[Column]:
    """Typed columns by position from the unquoted fields: missing fields null, extra ignored."""
    cols = []
    for i, f in enumerate(schema.fields):
        value = typed_field(q(i), f.dataType)
        if isinstance(f.dataType, StringType) and empty_strings_null:
            value = empty_to_null(value)
        cols.append(value.cast(f.dataType).alias(f.name))
    return cols


def scan_with_schema(lines: DataFrame, schema: StructType, header_field: str, empty_strings_null: bool) -> DataFrame:
    """Typed rows by position from non-blank, non-header lines."""
    return _split(lines, header_field, len(schema.fields)).select(*KEY, *typed_columns(schema, empty_strings_null))


def scan_execution_lines(lines: DataFrame, schema: StructType = EXECUTION_SCHEMA) -> DataFrame:
    """Execution lines as typed rows (cents, day-first dates), keyed by file and line."""
    return scan_with_schema(lines, schema, "execution_id", empty_strings_null=True)


def scan_institution_lines(lines: DataFrame) -> DataFrame:
    """Registry lines as typed rows; quoted names may hold ';'; empty text is null."""
    return scan_with_schema(lines, INSTITUTION_SCHEMA, "institution_id", empty_strings_null=True)


def load_registry_files(spark: SparkSession, path: str, manifest: DataFrame) -> DataFrame:
    """Registry rows from text exports whose encoding differs from file to file.

    `manifest` tells each file's encoding as for `read_text_lines`. Names come
    out as written: case, spaces and the composition of accents are kept.
    Returns file_name, encoding and the registry's columns.
    """
    rows = scan_institution_lines(read_text_lines(spark, path, manifest))
    names = [f.name for f in INSTITUTION_SCHEMA.fields]
    encodings = manifest.select("file_name", "encoding")
    known = rows.join(encodings, "file_name", "left")
    return known.select("file_name", F.coalesce("encoding", F.lit(DEFAULT_ENCODING)).alias("encoding"), *names)


def scan_campaign_lines(lines: DataFrame) -> DataFrame:
    """Campaign CSV lines as typed contacts; header lines skipped wherever they occur."""
    return scan_with_schema(lines, CAMPAIGN_SCHEMA, "age", empty_strings_null=False)


def parse_institution_pairs(lines: DataFrame) -> DataFrame:
    """(institution_id, name) pairs by plain splitting; lines without a numeric id give nothing."""
    fields = split_plain(strip_trailing_cr(F.col("value")))
    parsed = lines.select(*KEY, fields.alias("f")).select(
        *KEY,
        F.size("f").alias("n"),
        parse_long(field(F.col("f"), 0)).alias("institution_id"),
        field(F.col("f"), 2).alias("name"),
    )
    return parsed.where((F.col("n") >= 3) & F.col("institution_id").isNotNull()).select(
        *KEY, "institution_id", "name"
    )


def execution_delta_fields(lines: DataFrame, whole_digits: int = 16) -> DataFrame:
    """Plain-split id and amounts of execution lines (null where unparsable)."""
    fields = split_plain(strip_trailing_cr(F.col("value")))
    return lines.select(*KEY, "value", fields.alias("f")).select(
        *KEY,
        "value",
        parse_long(field(F.col("f"), 2)).alias("institution_id"),
        parse_amount(field(F.col("f"), 5), whole_digits).alias("contract_value"),
        parse_amount(field(F.col("f"), 6), whole_digits).alias("total_value"),
    )


def parse_execution_deltas(lines: DataFrame, sentinel: int = -1, whole_digits: int = 16) -> DataFrame:
    """(institution_id, executed minus contracted) per parsable line, sentinel dropped.

    Amounts have at most ``whole_digits`` digits before the point; the delta
    is decimal(whole_digits + 3, 2), 38 digits at most.
    """
    parsed = execution_delta_fields(lines, whole_digits)
    ok = (
        F.col("institution_id").isNotNull()
        & F.col("contract_value").isNotNull()
        & F.col("total_value").isNotNull()
        & (F.col("institution_id") != sentinel)
    )
    delta = (F.col("total_value") - F.col("contract_value")).cast(f"decimal({min(38, whole_digits + 3)},2)")
    return parsed.where(ok).select(*KEY, "institution_id", delta.alias("delta"))


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def _bad_optional(raw: Column, parsed: Column) -> Column:
    """True when a present, non-empty field does not parse."""
    return F.coalesce((raw != "") & parsed.isNull(), F.lit(False))


def _bad_required(parsed: Column) -> Column:
    return parsed.isNull()


def _quarantine(split_lines: DataFrame, reason: Column) -> DataFrame:
    return split_lines.select(*KEY, reason.alias("reason"), "value").where(F.col("reason").isNotNull())


def validate_execution_lines(lines: DataFrame) -> DataFrame:
    """Execution lines breaking the export format, with the first failing check."""
    f = F.col("_fields")
    g = [q(i) for i in range(10)]
    bad_id = _any(
        [_bad_required(parse_long(g[i])) for i in (0, 1, 2)] + [_bad_optional(g[i], parse_long(g[i])) for i in (3, 4)]
    )
    bad_amount = _bad_required(parse_amount(g[5])) | _bad_optional(g[6], parse_amount(g[6]))
    bad_date = _any([_bad_optional(g[i], parse_day_first_date(g[i])) for i in (7, 8, 9)])
    reason = (
        F.when(F.size(f) != 10, "field_count")
        .when(bad_id, "bad_id")
        .when(bad_amount, "bad_amount")
        .when(bad_date, "bad_date")
    )
    return _quarantine(_split(lines, "execution_id", 10), reason)


def validate_institution_lines(lines: DataFrame) -> DataFrame:
    """Registry lines breaking the export format, with the first failing check."""
    f = F.col("_fields")
    g = [q(i) for i in range(4)]
    reason = (
        F.when(F.size(f) != 4, "field_count")
        .when(_bad_required(parse_long(g[0])), "bad_id")
        .when(_bad_optional(g[1], parse_long(g[1])), "bad_type")
        .when(g[2] == "", "missing_name")
        .when(g[3] == "", "missing_tax_id")
    )
    return _quarantine(_split(lines, "institution_id", 4), reason)


CAMPAIGN_POSITIONS = {f.name: i for i, f in enumerate(CAMPAIGN_SCHEMA.fields)}


def campaign_line_reason(f: Column) -> Column:
    """First check a split campaign line fails, or null when it can be encoded."""

    def g(name: str) -> Column:
        return q(CAMPAIGN_POSITIONS[name])

    bad_number = _any([parse_number(g(n)).isNull() for n in NUMERIC_FEATURES]) | ~F.coalesce(
        is_digits(g("duration")), F.lit(False)
    )
    bad_category = _any([(g(c) == "") | (g(c) != F.trim(g(c))) for c in CATEGORICAL_FEATURES])
    bad_label = ~g(LABEL_SOURCE).isin("yes", "no")
    return (
        F.when(F.size(f) != len(CAMPAIGN_SCHEMA.fields), "field_count")
        .when(bad_number, "bad_number")
        .when(bad_category, "bad_category")
        .when(bad_label, "bad_label")
    )


def validate_campaign_lines(lines: DataFrame) -> DataFrame:
    """Campaign lines that would break feature encoding, with the first failing check."""
    return _quarantine(_split(lines, "age", len(CAMPAIGN_SCHEMA.fields)), campaign_line_reason(F.col("_fields")))


def split_campaign_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header campaign lines with their fields and quarantine reason."""
    return _split(lines, "age", len(CAMPAIGN_SCHEMA.fields)).withColumn("reason", campaign_line_reason(F.col("_fields")))


# Reference SQL (DuckDB dialect) over the line tables registered under their
# own names. It splits with a different technique (extracting each field
# followed by ';') so that tests cross-check the splitting rule itself.

_SPLIT_Q = (
    "list_transform(regexp_extract_all({t} || ';', '(\"(?:[^\"]|\"\")*\"|[^;]*);', 1), "
    "lambda x: CASE WHEN regexp_full_match(x, '\"(?s:.*)\"') THEN replace(x[2:-2], '\"\"', '\"') ELSE x END)"
)
_TEXT = "regexp_replace(value, '\\r$', '')"
_LONG = "(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"
_AMOUNT = (
    "(CASE WHEN regexp_full_match(trim({x}), '-?[0-9]{{1,16}}(\\.[0-9]{{1,2}})?') "
    "THEN CAST(trim({x}) AS DECIMAL(18,2)) END)"
)
_NUMBER = "(CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END)"
_WHOLE = (
    "(CASE WHEN abs(round({a}, 0)) < 10000000000 THEN CAST(round({a}, 0) AS DECIMAL(10,0)) END)"
)
_DATE = "(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME({x}, '%d/%m/%Y') AS DATE) END)"


def _f(i: int) -> str:
    return f"f[{i + 1}]"


def split_cte(table: str, header: str, name: str = "k", with_keyword: bool = True) -> str:
    """DuckDB CTE ``name`` of non-blank, non-header lines of a table with fields ``f``."""
    split = _SPLIT_Q.format(t="t")
    return (
        ("WITH " if with_keyword else "")
        + f"{name}_s AS (SELECT file_name, line_no, value, t, {split} AS f "
        f"FROM (SELECT file_name, line_no, value, {_TEXT} AS t FROM {table})), "
        f"{name} AS (SELECT * FROM {name}_s WHERE trim(t) <> '' AND coalesce(trim(f[1]) <> '{header}', true))"
    )


_split_cte = split_cte


def _nullif_empty(x: str) -> str:
    return f"NULLIF({x}, '')"


SCAN_EXECUTION_LINES_SQL = (
    _split_cte("execution_lines", "execution_id")
    + " SELECT file_name, line_no, "
    + ", ".join(
        [_LONG.format(x=_f(i)) + f" AS {n}" for i, n in enumerate(
            ["execution_id", "project_id", "institution_id", "person_id", "tender_id"])]
        + [_AMOUNT.format(x=_f(5)) + " AS contract_value", _AMOUNT.format(x=_f(6)) + " AS total_value"]
        + [_DATE.format(x=_f(i)) + f" AS {n}" for i, n in zip((7, 8, 9), ["signed_date", "start_date", "end_date"])]
    )
    + " FROM k"
)

SCAN_INSTITUTION_LINES_SQL = (
    _split_cte("institution_lines", "institution_id")
    + " SELECT file_name, line_no, "
    + f"{_LONG.format(x=_f(0))} AS institution_id, {_LONG.format(x=_f(1))} AS type_id, "
    + f"{_nullif_empty(_f(2))} AS name, {_nullif_empty(_f(3))} AS tax_id FROM k"
)

_CAMPAIGN_COLS = ", ".join(
    (_NUMBER.format(x=_f(i)) if f.dataType == DoubleType() else _f(i)) + f" AS {f.name}"
    for i, f in enumerate(CAMPAIGN_SCHEMA.fields)
)

SCAN_CAMPAIGN_LINES_SQL = _split_cte("campaign_lines", "age") + f" SELECT file_name, line_no, {_CAMPAIGN_COLS} FROM k"

PARSE_INSTITUTION_PAIRS_SQL = f"""
SELECT file_name, line_no, id AS institution_id, f[3] AS name FROM (
  SELECT file_name, line_no, f, {_LONG.format(x="f[1]")} AS id
  FROM (SELECT file_name, line_no, string_split({_TEXT}, ';') AS f FROM institution_lines))
WHERE len(f) >= 3 AND id IS NOT NULL
"""

PARSE_EXECUTION_DELTAS_SQL = f"""
SELECT file_name, line_no, id AS institution_id, CAST(t - c AS DECIMAL(19,2)) AS delta FROM (
  SELECT file_name, line_no, {_LONG.format(x="f[3]")} AS id, {_AMOUNT.format(x="f[6]")} AS c,
         {_AMOUNT.format(x="f[7]")} AS t
  FROM (SELECT file_name, line_no, string_split({_TEXT}, ';') AS f FROM execution_lines))
WHERE id IS NOT NULL AND c IS NOT NULL AND t IS NOT NULL AND id <> -1
"""


def _bad_opt(x: str, parsed: str) -> str:
    return f"coalesce({x} <> '' AND {parsed} IS NULL, false)"


VALIDATE_EXECUTION_LINES_SQL = (
    _split_cte("execution_lines", "execution_id")
    + " SELECT file_name, line_no, reason, value FROM (SELECT file_name, line_no, value, CASE"
    + " WHEN len(f) <> 10 THEN 'field_count'"
    + " WHEN " + " OR ".join(
        [f"{_LONG.format(x=_f(i))} IS NULL" for i in (0, 1, 2)]
        + [_bad_opt(_f(i), _LONG.format(x=_f(i))) for i in (3, 4)]) + " THEN 'bad_id'"
    + f" WHEN {_AMOUNT.format(x=_f(5))} IS NULL OR {_bad_opt(_f(6), _AMOUNT.format(x=_f(6)))} THEN 'bad_amount'"
    + " WHEN " + " OR ".join(_bad_opt(_f(i), _DATE.format(x=_f(i))) for i in (7, 8, 9)) + " THEN 'bad_date'"
    + " END AS reason FROM k) WHERE reason IS NOT NULL"
)

VALIDATE_INSTITUTION_LINES_SQL = (
    _split_cte("institution_lines", "institution_id")
    + " SELECT file_name, line_no, reason, value FROM (SELECT file_name, line_no, value, CASE"
    + " WHEN len(f) <> 4 THEN 'field_count'"
    + f" WHEN {_LONG.format(x=_f(0))} IS NULL THEN 'bad_id'"
    + f" WHEN {_bad_opt(_f(1), _LONG.format(x=_f(1)))} THEN 'bad_type'"
    + f" WHEN {_f(2)} = '' THEN 'missing_name'"
    + f" WHEN {_f(3)} = '' THEN 'missing_tax_id'"
    + " END AS reason FROM k) WHERE reason IS NOT NULL"
)

_CAMPAIGN_REASON = (
    " CASE WHEN len(f) <> 21 THEN 'field_count'"
    + " WHEN " + " OR ".join(f"{_NUMBER.format(x=_f(CAMPAIGN_POSITIONS[n]))} IS NULL" for n in NUMERIC_FEATURES)
    + f" OR NOT coalesce(regexp_full_match({_f(CAMPAIGN_POSITIONS['duration'])}, '[0-9]+'), false) THEN 'bad_number'"
    + " WHEN " + " OR ".join(
        f"{_f(CAMPAIGN_POSITIONS[c])} = '' OR {_f(CAMPAIGN_POSITIONS[c])} <> trim({_f(CAMPAIGN_POSITIONS[c])})"
        for c in CATEGORICAL_FEATURES) + " THEN 'bad_category'"
    + f" WHEN {_f(CAMPAIGN_POSITIONS['y'])} NOT IN ('yes', 'no') THEN 'bad_label'"
    + " END"
)

VALIDATE_CAMPAIGN_LINES_SQL = (
    _split_cte("campaign_lines", "age")
    + f" SELECT file_name, line_no, reason, value FROM (SELECT file_name, line_no, value, {_CAMPAIGN_REASON}"
    + " AS reason FROM k) WHERE reason IS NOT NULL"
)


# The per-entity audit over lines read with the declared schemas, amounts in
# whole units; the CSV and SQL report jobs both return these rows.
AUDIT_BY_ENTITY_REPORT_SQL = (
    split_cte("institution_lines", "institution_id", "il")
    + ", "
    + split_cte("execution_lines", "execution_id", "el", with_keyword=False)
    + f", inst AS (SELECT {_LONG.format(x='f[1]')} AS institution_id, NULLIF(f[3], '') AS name, "
    + "NULLIF(f[4], '') AS tax_id FROM il)"
    + f", ex AS (SELECT {_LONG.format(x='f[3]')} AS institution_id, "
    + f"{_WHOLE.format(a=_AMOUNT.format(x='f[6]'))} AS c, {_WHOLE.format(a=_AMOUNT.format(x='f[7]'))} AS t FROM el)"
    + " SELECT i.name, i.tax_id, CAST(sum(e.t - e.c) AS DECIMAL(21,0)) AS overrun"
    + " FROM ex e JOIN inst i ON i.institution_id = e.institution_id"
    + " WHERE e.institution_id IS NOT NULL AND e.institution_id <> -1"
    + " GROUP BY i.name, i.tax_id HAVING sum(e.t - e.c) > 0"
)

_WIDE_DELTAS_SQL = (
    PARSE_EXECUTION_DELTAS_SQL.replace("{1,16}", "{1,35}")
    .replace("DECIMAL(18,2)", "DECIMAL(37,2)")
    .replace("DECIMAL(19,2)", "DECIMAL(38,2)")
)

# The per-id text report's rows: plainly split lines, netted per id; amounts
# may have up to 35 whole digits.
AUDIT_BY_ID_REPORT_SQL = f"""
WITH pairs AS ({PARSE_INSTITUTION_PAIRS_SQL}),
deltas AS ({_WIDE_DELTAS_SQL}),
per_id AS (SELECT institution_id, sum(delta) AS net FROM deltas GROUP BY institution_id HAVING sum(delta) > 0)
SELECT p.institution_id, CAST(p.net AS DECIMAL(38,2)) AS overrun, q.name
FROM per_id p JOIN pairs q ON q.institution_id = p.institution_id
"""


# Typed campaign lines (CTE ``typed``) with the first failing encoding check.
CAMPAIGN_TYPED_SQL = (
    _split_cte("campaign_lines", "age")
    + f", typed AS (SELECT file_name, line_no, len(f) AS n, {_CAMPAIGN_COLS}, {_CAMPAIGN_REASON} AS reason FROM k)"
)
