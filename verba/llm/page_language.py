"""Language of web pages: text, declared language, address and host, weighed together by Bayes' rule."""

from __future__ import annotations

import html as markup
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.llm.hashing import WordHashes
from verba.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
NOT_TEXT = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
WORD_SLOTS = 1 << 15
TRAINING_ROWS = 4000
# Words of a page repeat its topic; more than these say little more about its language.
WORDS_OF_EVIDENCE = 30
PRIOR_WEIGHT = 5.0


def word_likelihoods(documents: DataFrame, max_rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages of the corpus, and the log-likelihood of each word slot in each of them.

    Counts the words of at most `max_rows` documents with a known `lang`,
    chosen by a hash of their id. Only the counts by language and slot come
    to the driver, at most `WORD_SLOTS` rows a language.
    """
    chosen = (
        documents.where("lang is not null and doc_id is not null").select("doc_id").orderBy(F.xxhash64(F.lit("words"), "doc_id"), "doc_id").limit(max_rows)
    )
    words = documents.join(F.broadcast(chosen.distinct()), "doc_id").select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    slot = (F.crc32(F.col("word").cast("binary")) % WORD_SLOTS).alias("slot")
    counts = words.where("word != '' and lang is not null").groupBy("lang", slot).count().toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((WORD_SLOTS, len(languages)), 0.1)
    table[counts["slot"].to_numpy().astype(int), [languages.index(x) for x in counts["lang"].to_pylist()]] += counts["count"].to_numpy()
    return languages, np.log(table / table.sum(axis=0))


def text_evidence(pages: DataFrame, likelihoods: np.ndarray) -> DataFrame:
    """`page_id, url, declared` and `text`, the log-likelihood of the page's whole text in each language.

    Scripts, styles, comments and tags are not text. `declared` is the
    primary part of the `lang` attribute of the html element.
    """
    sent = pages.sparkSession.sparkContext.broadcast(likelihoods)

    def score_batches(batches):
        hashes, table = WordHashes(), sent.value
        for batch in batches:
            scores = []
            for page in batch.column(3):
                words = WORD.findall(markup.unescape(NOT_TEXT.sub(" ", page.as_py() or "")).lower())
                slots = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words)) % WORD_SLOTS
                total = table[slots].sum(axis=0) * min(1, WORDS_OF_EVIDENCE / max(1, len(words)))
                scores.append((total - total.max(initial=-np.inf)).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores, pa.list_(pa.float64()))], ["page_id", "url", "declared", "text"])

    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    return pages.select(F.col("page_id").cast("long"), "url", declared.alias("declared"), "html").mapInArrow(
        score_batches, "page_id long, url string, declared string, text array<double>"
    )


def page_languages(pages: DataFrame, documents: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """The likeliest language of each page: `page_id, language, probability, text_language, declared, host`.

    Words are judged by those of `documents` (`doc_id, text, lang`). What the
    texts of all pages suggest is then summed by host, by the last part of
    the host's name, by declared language and in all. A host's prior leans on
    that of its suffix by `prior_weight` pages, and that on the whole corpus,
    so that a host with few pages is judged by its wider surroundings. What a
    declared language says about the true one is what the texts of the pages
    that declare it say. A page's own text is taken out of these sums before
    they judge it.

    One row per row of `pages`. A page without text is judged by its other
    evidence, one without a host by suffix and corpus. Without documents to
    learn from, `language` is null.
    """
    languages, likelihoods = word_likelihoods(documents)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    if not languages:
        missing = [F.lit(None).cast(kind).alias(name) for name, kind in (("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"))]
        return pages.select(F.col("page_id").cast("long"), *missing, host.alias("host"))
    places = range(len(languages))

    def normal(weights: list) -> F.Column:
        total = sum(weights[1:], weights[0])
        return F.array(*[w / total for w in weights])

    scored = cut_lineage(
        text_evidence(pages, likelihoods)
        .withColumn("host", host)
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("own", normal([F.exp(F.col("text")[i]) for i in places]))
    )

    def sums(name: str, *keys: str) -> DataFrame:
        return scored.groupBy(*keys).agg(F.array(*[F.sum(F.col("own")[i]) for i in places]).alias(name))

    everywhere = sums("by_all").first()[0]
    joined = (
        scored.join(sums("by_host", "host", "suffix"), ["host", "suffix"])
        .join(sums("by_suffix", "suffix"), "suffix")
        .join(sums("by_declared", "declared"), "declared")
        .withColumn("by_all", F.array(*[F.lit(total or 0.0) for total in everywhere]))
    )

    def others(name: str, i: int):
        return F.greatest(F.col(name)[i] - F.col("own")[i], F.lit(0.0))

    def leaning(name: str, prior: str):
        return normal([others(name, i) + prior_weight * F.col(prior)[i] for i in places])

    joined = (
        joined.withColumn("corpus", normal([others("by_all", i) + 1 for i in places]))
        .withColumn("near", leaning("by_suffix", "corpus"))
        .withColumn("prior", leaning("by_host", "near"))
        .withColumn("says", F.when(F.col("declared") == "", F.col("corpus")).otherwise(leaning("by_declared", "corpus")))
        .withColumn("odds", F.array(*[F.exp(F.col("text")[i]) * F.col("prior")[i] * F.col("says")[i] / F.col("corpus")[i] for i in places]))
        .withColumn("belief", normal([F.col("odds")[i] for i in places]))
    )
    names = F.array(*[F.lit(name) for name in languages])
    top = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return joined.select(
        "page_id",
        top(F.col("belief")).alias("language"),
        F.array_max("belief").alias("probability"),
        F.when(F.array_max("text") > F.array_min("text"), top(F.col("text"))).alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared"),
        F.nullif("host", F.lit("")).alias("host"),
    )
