"""The Merkle manifest against a plain Python version, on rows built here."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from avialytics.llm.manifest import folded, merkle_manifest, proof_digest, row_digest as spark_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, size int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(values):
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def tree(nodes):
    """The root of a list of digests, and each one's siblings from the lowest level up."""
    paths, level = [[] for _ in nodes], list(nodes)
    while len(level) > 1:
        for number, path in enumerate(paths):
            at = number // 16 ** len(path)
            run = level[at // 16 * 16:at // 16 * 16 + 16]
            path.append((run[:at % 16], run[at % 16 + 1:]))
        level = [digest(*level[at:at + 16]) for at in range(0, len(level), 16)]
    return level[0], paths


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        groups[source].append((doc_id, row_digest([doc_id, source, lang, n_chars, text]), lang, n_chars, text))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: row[:2])
        trees[name] = tree([row[1] for row in groups[name]])
    root, upper = tree([trees[name][0] for name in names])
    result = []
    for name, above in zip(names, upper):
        for (doc_id, leaf, lang, n_chars, text), path in zip(groups[name], trees[name][1]):
            path = path + above
            own = row_digest([doc_id, name, lang, n_chars, text and text.replace("T", "t")])
            for before, after in path:
                own = digest(*before, own, *after)
            proof = digest(*[node for before, after in path for node in before + after])
            result.append((doc_id, leaf, trees[name][0], root, proof, own, own == root))
    return sorted(result, key=repr)


def compare(spark, rows):
    """Every row's place and proof, and where a copy leads whose text has another case."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({
        "leaf": spark_digest([*columns, "text"]), "received": spark_digest([*columns, F.replace("text", F.lit("T"), F.lit("t"))])})
    proven = merkle_manifest(table.drop("text"), "source", ["doc_id"])
    assert proven.columns == [*[name for name in table.columns if name not in ("text", "path")], "subroot", "root", "path"]
    got = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(), folded("received"), folded("received") == F.col("root"))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_manifest_of_groups_of_every_size(spark):
    # Groups of 1, 16, 17 and 300 rows and one of nulls, repeated rows, texts of other scripts, a long text.
    rows = [(i, f"{'Text' if i % 3 else 'text'} {i} Ünï", "en", name, i, "x", 1) for name, first, last in
            (("one", 0, 1), ("Run", 1, 17), ("é", 17, 34), ("hot", 100, 400)) for i in range(first, last)]
    rows += [(i, None, None, None, None, None, None) for i in (50, 51)] + [(60, "", "de", "", 0, None, 2)]
    rows += [(70, "Twice", "en", "hot", 5, "x", 1)] * 2 + [(71, "Long " * 50_000, "en", "hot", 5, "x", 1)]
    compare(spark, rows)


def test_manifest_of_one_row_and_of_none(spark):
    compare(spark, [(5, "Alone", "en", "a", 5, None, None)])
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle_manifest(empty, "source", ["doc_id"]).count() == 0
