"""The Merkle manifest against a plain version that holds whole trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cafebook.llm import manifest
from cafebook.llm.manifest import folded, proof_digest, prove_rows, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grown(nodes):
    """Root and, for each node, the siblings on its way there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            path += nodes[at ^ 1:(at ^ 1) + 1]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [at // 2 for at in places]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[2], []).append(leaf_of(row))
    trees = [grown(leaves) for leaves in groups.values()]
    root, above = grown([top for top, _ in trees])
    return sorted((leaf, top, root, sha(*path, *end)) for leaves, (top, paths), end in zip(groups.values(), trees, above)
                  for leaf, path in zip(leaves, paths))


@pytest.mark.parametrize("step", [2, 10])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, step):
    monkeypatch.setattr(manifest, "STEP", step)
    rows = [(i, "web", ["fr", "en", None, "éo", "=", ""][min(i % 23, 5)], i, f"text {i}" * (i % 4), "x", 1) for i in range(97)]
    rows += [(1000, None, "lone", None, None, "x", 1), (5, "web", "fr", 5, "other", "x", 1), rows[7], rows[7],
             (None, "web", "fr", 1, "😀", "x", 1), (1001, "", "long", 7, "é" * 300000, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest()).repartition(5)
    proven = prove_rows(docs, carry=["tree"]).withColumn("sha", proof_digest(F.col("proof")))
    got = [(r["leaf"], r["subroot"], r["root"], r["sha"]) for r in proven.collect()]
    assert sorted(got) == expected(rows)


def test_only_unchanged_rows_lead_to_the_root(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "'s' as source", "cast(id % 3 as string) as lang", "id as n_chars",
                                      "repeat('a', int(id)) as text")
    docs = docs.withColumn("leaf", row_digest()).withColumn("shown", F.when(
        F.col("doc_id") % 5 == 0, row_digest(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"])).otherwise(F.col("leaf")))
    proven = prove_rows(docs, carry=["shown"]).withColumn("end", folded(F.col("shown"), F.col("proof")))
    assert {r["doc_id"] for r in proven.where("end != root").collect()} == set(range(0, 40, 5))
    assert proven.where(folded(F.lit(None).cast("string"), F.col("proof")).isNotNull()).count() == 0


def test_empty_and_single(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "t", "x", 1)], SCHEMA).withColumn("leaf", row_digest())
    only = prove_rows(docs).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == ""
    assert prove_rows(docs.limit(0)).count() == 0
