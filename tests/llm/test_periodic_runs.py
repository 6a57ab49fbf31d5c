"""Periodic runs against a search that tries every period at every word."""

import random

from verba.llm import periodic_runs


def plain_runs(words, periods=4, least=6):
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            long_enough = end > start and length >= max(least, periods * period)
            if long_enough and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(70))]
    for _ in range(rng.randrange(3)):
        if words:
            at, period = rng.randrange(len(words)), rng.randrange(1, 10)
            unit = words[at : at + period]
            words[at:] = [unit[i % len(unit)] for i in range(rng.randrange(60))] + words[at:][: rng.randrange(9)]
    return words


def test_runs_and_collapsed_texts_match_plain_search(spark):
    rng = random.Random(5)
    texts = [looping_words(rng) for _ in range(600)]
    rows = [(i, rng.choice(["", " \n"]) + rng.choice([" ", "\t  "]).join(words) + rng.choice(["", "\r"]), 7) for i, words in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs int")).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs, words
        dropped = {word for start, length, period in runs for word in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_long_texts_nulls_and_repeated_rows(spark):
    unit = " ".join(f"w{i * 31 % 1009}" for i in range(1000))
    long = "start " + " ".join([unit] * 9) + " w0 w31 end"
    rows = [(1, long), (1, long), (None, None), (2, ""), (3, " \n "), (4, "a b " * 3), (5, "no break " * 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect())
    whole = (1, [(1, 9002, 1000)], "start " + unit + " end")
    assert got == [(0, [], ""), whole, whole, (2, [], ""), (3, [], ""), (4, [], "a b a b a b"), (5, [(0, 6, 1)], "no break")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
