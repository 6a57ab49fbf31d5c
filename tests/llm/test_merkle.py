"""The manifest against a tree that the test builds node by node."""

import hashlib
import random

import pytest

from verba.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, size int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves):
    """The last digest, and for each leaf those before and after its way up, level by level."""
    paths, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for i in below[node]:
                    paths[i].append(("".join(nodes[run.start : node]), "".join(nodes[node + 1 : run.stop])))
        below = [[i for node in run for i in below[node]] for run in runs]
        nodes = [digest("".join(nodes[run.start : run.stop])) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sizes = {None: 3, "a": 1, "b": 257, "é": 17, "Z": 16} | {f"s{i}": 2 for i in range(14)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = [*rng.sample(range(-(10**12), 10**12), 120), *range(5000, 5000 + len(sources) - 120)]
    rng.shuffle(ids)
    return [(i, rng.choice([None, "", "Text É", "x" * 5000]), rng.choice(["en", None]), s, rng.choice([None, 3]), "t", 9) for i, s in zip(ids, sources)]


def test_proofs_match_plain_tree_and_find_changed_texts(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = merkle.build_manifest(docs)
    given = [row if row[0] % 3 or row[1] is None else (row[0], row[1] + "!", *row[2:]) for row in rows]
    got = {r.doc_id: r for r in merkle.check_documents(spark.createDataFrame(given, SCHEMA), manifest).collect()}
    assert len(got) == len(rows)

    by_source = {}
    for row in sorted(rows, key=lambda row: row[0]):
        by_source.setdefault(row[3], []).append(row)
    ordered = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: plain_tree([leaf(row) for row in by_source[source]]) for source in ordered}
    root, tops = plain_tree([trees[source][0] for source in ordered])
    given = {row[0]: row for row in given}
    for source, top in zip(ordered, tops):
        for row, path in zip(by_source[source], trees[source][1]):
            up = leaf(given[row[0]])
            for left, right in path + top:
                up = digest(left + up + right)
            proof = digest("".join(left + right for left, right in path + top))
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (leaf(row), trees[source][0], root)
            assert (r.proof_sha256, r.folded_root, r.verified) == (proof, up, up == root)
            assert r.verified == (given[row[0]] == row)


def test_rows_without_ids_of_their_own_and_unknown_rows(spark):
    rows = [(1, "a", "en", "s", 1), (1, "b", "en", "s", 1), (None, "c", None, None, None), (None, "c", None, None, None), (2, "d", "en", "s", 1)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    manifest = merkle.build_manifest(spark.createDataFrame(rows, schema))
    given = [*rows, (None, "changed", None, None, None), (77, "new", "en", "s", 1)]
    got = sorted((r.doc_id or 0, r.verified) for r in merkle.check_documents(spark.createDataFrame(given, schema), manifest).collect())
    assert got == [(0, False), (0, True), (0, True), (1, True), (1, True), (2, True), (77, False)]


def test_one_document_and_none(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    [r] = merkle.check_documents(one, merkle.build_manifest(one)).collect()
    assert r.leaf == r.subroot == r.root == r.folded_root == leaf(rows[0]) and r.proof_sha256 == digest("")
    none = one.limit(0)
    assert merkle.check_documents(none, merkle.build_manifest(none)).count() == 0
    assert [r.verified for r in merkle.check_documents(one, merkle.build_manifest(none)).collect()] == [False]
