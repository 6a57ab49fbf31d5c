"""Institution names that the registry holds in several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.operators.audit import ID, SENTINEL_ID

# White space of any kind, non-breaking spaces included.
SPACES = r"(?U)\s+"
# Unicode collation that ignores letter case and how accents are composed, but neither accents nor punctuation.
ALIKE = "UNICODE_CI"


def name_key(name: Column) -> Column:
    """A value that is equal for names differing only in case, white space or the composition of accents."""
    return F.collate(F.trim(F.regexp_replace(name, SPACES, " ")), ALIKE)


def registry_name_variants(institutions: DataFrame) -> DataFrame:
    """Groups of alike names under one tax id with at least two spellings: `tax_id, name, spellings, ids`.

    `name` is the smallest spelling in binary order. Rows without a name or
    tax id and those of the sentinel id are left out. Repeated rows are
    dropped first, so that they cost no more than one row each later.
    """
    named = institutions.where((F.col(ID) != SENTINEL_ID) & F.col("name").isNotNull() & F.col("tax_id").isNotNull())
    rows = named.select("tax_id", "name", ID).distinct()
    groups = rows.groupBy("tax_id", name_key(F.col("name")).alias("alike")).agg(
        F.min("name").alias("name"), F.count_distinct("name").alias("spellings"), F.count_distinct(ID).alias("ids")
    )
    return groups.where("spellings > 1").select("tax_id", "name", "spellings", "ids")


REGISTRY_NAME_VARIANTS_SQL = r"""
SELECT tax_id, min(name) AS name, count(DISTINCT name) AS spellings, count(DISTINCT institution_id) AS ids
FROM institutions
WHERE institution_id <> -1 AND name IS NOT NULL AND tax_id IS NOT NULL
GROUP BY tax_id, lower(nfc_normalize(trim(regexp_replace(name, '[\s\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+', ' ', 'g'))))
HAVING count(DISTINCT name) > 1
"""
