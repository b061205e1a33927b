"""Merkle manifest of a dataset: one root digest, and a proof of membership for every row.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a
last tree, whose root stands for the whole dataset.  Eight consecutive nodes
share a parent, so a node's rank, written in base eight, names its ancestors.
Trees grow in blocks of three digits: within a block, the digit columns are
grouped away one after the other, each time nesting the children in their
parent.  A block therefore holds up to 512 nodes however large the dataset is,
and its nested rows hold all that the proofs of its leaves need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .ranking import ranked

FANOUT = 8
DIGITS = 3


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: ``-`` for each null, else byte count, ``:`` and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def _ascending(field: str):
    return lambda a, b: a[field] - b[field]


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes (tree, rank, digest, kept) into blocks (tree, rank, digest, alone, children)."""
    digits = [f"digit{n}" for n in range(DIGITS)]
    nested = nodes.select(
        "tree", F.floor(F.col("rank") / FANOUT ** DIGITS).alias("block"), "digest", "kept",
        *[(F.floor(F.col("rank") / FANOUT ** n) % FANOUT).cast("int").alias(digit)
          for n, digit in enumerate(digits)],
    ).repartition("tree", "block")
    for n, digit in enumerate(digits):
        child = F.struct(digit, "digest", *(["alone", "children"] if n else ["kept"]))
        above = digits[n + 1:]
        nested = nested.groupBy("tree", "block", *above).agg(
            F.array_sort(F.collect_list(child), _ascending(digit)).alias("children"))
        # A single node at the start of its tree is the whole tree and gets no parent.
        start = F.greatest("block", *above, F.lit(0)) == 0
        nested = nested.withColumn("alone", start & (F.size("children") == 1)).withColumn(
            "digest", F.when(F.col("alone"), F.col("children")[0]["digest"]).otherwise(
                F.sha2(F.array_join("children.digest", ""), 256)))
    return nested.withColumnRenamed("block", "rank")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of those blocks and so on, until every tree is one block."""
    levels = [written(_blocks(nodes), "manifest")]
    while not levels[-1].where("rank > 0").isEmpty():
        nodes = levels[-1].select("tree", "rank", "digest", F.lit(0).alias("kept"))
        levels.append(written(_blocks(nodes), "manifest"))
    return levels


def _leaves(node, rank: Column, above: Column, depth: int = DIGITS) -> Column:
    """Array of (rank, digest, kept, proof) for all leaves of a nested node."""
    digests = node["children"]["digest"]

    def visit(child: Column, n: Column) -> Column:
        siblings = F.struct(
            F.array_join(F.slice(digests, F.lit(1), n), "").alias("left"),
            F.array_join(F.slice(digests, n + 2, F.lit(FANOUT)), "").alias("right"))
        proof = F.when(node["alone"], above).otherwise(F.concat(F.array(siblings), above))
        place = rank * FANOUT + n
        if depth > 1:
            return _leaves(child, place, proof, depth - 1)
        return F.array(F.struct(place.alias("rank"), child["digest"].alias("digest"),
                                child["kept"].alias("kept"), proof.alias("proof")))

    return F.flatten(F.transform(node["children"], visit))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves of all trees with their proofs; ``above`` has what leads on from each tree's root.

    Blocks and what lies above them meet by rank, one row per block; within a
    block, proofs come out of the nested rows.
    """
    further = [c for c in above.columns if c not in ("tree", "rank", "proof")]
    for blocks in reversed(levels):
        met = blocks.join(above.drop("digest", "kept"), ["tree", "rank"])
        leaves = _leaves(met, F.col("rank"), F.col("proof"))
        above = met.select("tree", *further, F.explode(leaves).alias("leaf")).select(
            "tree", *further, "leaf.*")
    return above


def merkle_proofs(docs: DataFrame, columns: list[str], tree_col: str, id_col: str = "doc_id",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's id, ``leaf`` digest, ``subroot``, ``root`` and ``proof``, and the columns to keep.

    A leaf is the digest of the row's ``columns``.  Leaves ascend by ``id_col``
    within the tree of their ``tree_col`` value (nulls first in both; rows with
    equal ids by digest, so repeated rows are leaves of their own); trees ascend
    by that value, byte by byte.  ``proof`` lists, level by level up to the
    root, the digests to the left and to the right of the path.  An empty table
    gives no rows; other columns of ``docs`` don't matter.
    """
    leaves = written(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), record_digest(*map(F.col, columns)).alias("digest"),
        F.struct(id_col, *keep).alias("kept")), "manifest")
    trees = _grow(ranked(leaves, "tree", ["id", "digest"], "rank"))
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("kept"), "digest")
    last = _grow(ranked(roots, "tree", ["kept"], "rank"))
    proof = F.array().cast("array<struct<left:string,right:string>>").alias("proof")
    named = _proofs(last, last[-1].select("tree", "rank", proof, F.col("digest").alias("root")))
    rows = _proofs(trees, named.select(F.col("kept").alias("tree"), F.lit(0).alias("rank"), "proof",
                                       "root", F.col("digest").alias("subroot")))
    return rows.select(f"kept.{id_col}", F.col("digest").alias("leaf"), "subroot", "root", "proof",
                       *[f"kept.{c}" for c in keep])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(
        F.concat(step["left"], digest, step["right"]), 256))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof joined, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")
