"""The manifest against trees built node by node in plain Python."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from geoassign.llm.manifest import fold_proof, merkle_proofs, proof_digests, record_digest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, rank string, digest string, kept int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def grown(nodes):
    """(root, proof of each node) of one tree."""
    proofs, members, level = [[] for _ in nodes], [[n] for n in range(len(nodes))], list(nodes)
    while len(level) > 1:
        runs = [range(a, min(a + 8, len(level))) for a in range(0, len(level), 8)]
        for run in runs:
            for at in run:
                siblings = ("".join(level[i] for i in run if i < at), "".join(level[i] for i in run if i > at))
                for n in members[at]:
                    proofs[n].append(siblings)
        members = [[n for at in run for n in members[at]] for run in runs]
        level = [digest(*[level[i] for i in run]) for run in runs]
    return level[0], proofs


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    leaves = {n: [leaf(r) for r in sorted(trees[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
              for n in names}
    roots = {n: grown(leaves[n]) for n in names}
    root, above = grown([roots[n][0] for n in names])
    return sorted((leaves[n][i], roots[n][0], root, own + above[t])
                  for t, n in enumerate(names) for i, own in enumerate(roots[n][1]))


def found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = merkle_proofs(docs, COLUMNS, "lang", keep=("text",)).cache()
    assert proofs.where(fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert proofs.where(record_digest(F.col("doc_id"), F.lit("x"), F.col("text")) == F.col("leaf")).count() \
        == sum(r[1] == "x" for r in rows)
    joined = {r.leaf: r.digests for r in proofs.select("leaf", proof_digests(F.col("proof")).alias("digests")).collect()}
    rows = sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in proofs.collect())
    if len(joined) == len(rows):
        assert all(joined[r[0]] == "".join(a + b for a, b in r[3]) for r in rows)
    return rows


def test_manifest_equals_plain_trees(spark):
    # Made up for the test: null and repeated ids, null and odd groups, trees of one to 1,300 leaves.
    draw = random.Random(2)
    sizes = {"en": 1300, "x": 513, "de": 64, "fr": 9, "é": 8, "": 1, None: 65}
    rows = [(draw.choice([None, 5, draw.randrange(10 ** 6)]), lang, draw.choice([None, "", "Ä b", f"t{n}"]), "r", "d", 1)
            for lang, size in sizes.items() for n in range(size)]
    assert found(spark, rows) == expected(rows)


def test_small_manifests(spark):
    one = [(1, "en", "long " * 50_000, None, None, None)]
    assert found(spark, one) == expected(one) == [(leaf(one[0]), leaf(one[0]), leaf(one[0]), [])]
    assert found(spark, []) == []
    copies = one * 20
    assert found(spark, copies) == expected(copies)
