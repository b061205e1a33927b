"""Exact search for the vectors with the largest inner products.

The vectors are dealt out over groups that fit in a task, and every query visits
each group once; vectors never travel for a query.  Within a group, candidates
lie in buckets of similar length, longest first.  The longest bucket gives every
query a first threshold.  In each other bucket the threshold, divided by the
query's and the bucket's length, is the least cosine that still matters: above 1
the bucket is skipped; if it is high, only candidates whose value at the query's
strongest coordinate can reach it are verified; else candidates long enough are,
for many queries at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_ROWS = 8192
QUERY_BLOCK = 256
GROUP_VALUES = 16_000_000  # numbers in the vectors of a group: 128 MB
HIGH_COSINE = 0.8
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of rows with an id and a vector of finite numbers only."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & finite)


def _matrix(rows: pa.ListArray, width: int = 0) -> np.ndarray:
    """The vectors as rows of equal width, ``width`` at least, shorter ones filled up with zeros."""
    lengths = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), max(width, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def survivors(query: np.ndarray, least: float, bucket: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions in the bucket whose product with the query may reach ``least``."""
    size = np.sqrt(query @ query)
    if least <= 0 or size == 0:
        return np.arange(len(bucket)) if least <= 0 else np.zeros(0, np.int64)
    slack = 1 - 1e-9
    cosine = least / (size * lengths.max()) * slack if lengths.max() else 2.0
    if cosine > 1:
        return np.zeros(0, np.int64)
    if cosine < HIGH_COSINE:
        return np.flatnonzero(lengths * size >= least * slack)
    # With q = strongest coordinate of the unit query, a unit vector of that cosine
    # has at least q * cosine - sqrt((1 - q^2) (1 - cosine^2)) along its sign.
    at = int(np.argmax(np.abs(query)))
    q = abs(query[at]) / size
    low = q * cosine - np.sqrt(max(0.0, (1 - q * q) * (1 - cosine * cosine))) - 1e-9
    return np.flatnonzero(bucket[:, at] * np.sign(query[at]) >= low * lengths)


def _largest(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of scores of ``least`` or more; of many in a row, the ``k`` best, ties from the left."""
    good = scores >= least[:, None]
    many = np.flatnonzero(np.count_nonzero(good, axis=1) > 4 * k)
    if len(many):
        rows = scores[many]
        bound = np.partition(rows, rows.shape[1] - k, axis=1)[:, rows.shape[1] - k, None]
        ties = rows == bound
        good[many] = (rows > bound) | (ties & (np.cumsum(ties, axis=1) <= k))
    return np.nonzero(good)


def search_bucket(ids: np.ndarray, bucket: np.ndarray, lengths: np.ndarray, queries: np.ndarray,
                  least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position of the query, id, score): the ``k`` best candidates of each query, and some others.

    Candidates below a query's ``least`` score may be left out.  Ids ascend.
    """
    sizes = np.sqrt((queries * queries).sum(axis=1))
    slack = 1 - 1e-9
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(least > 0, least / sizes * slack, 0.0)  # length of a candidate
        cosine = np.where(least > 0, needed / lengths.max(), 0.0)
    found = []
    for n in np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1)):
        rest = survivors(queries[n], least[n], bucket, lengths)
        _, at = _largest((bucket[rest] @ queries[n])[None], least[n:n + 1], k)
        rest = rest[at]
        found.append((np.full(len(rest), n), ids[rest], bucket[rest] @ queries[n]))
    others = np.flatnonzero(cosine < HIGH_COSINE)
    if len(others):
        long = lengths >= needed[others].min()
        if not long.all():
            ids, bucket = ids[long], bucket[long]
        scores = queries[others] @ bucket.T
        row, at = _largest(scores, least[others], k)
        found.append((others[row], ids[at], scores[row, at]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else _NOTHING


_NOTHING = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


class _Group:
    """The vectors of a task in buckets of similar length, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        order = np.argsort(-lengths, kind="stable")
        self.width, self.buckets = vectors.shape[1], []
        for start in range(0, len(ids), BUCKET_ROWS):
            rows = order[start:start + BUCKET_ROWS]
            rows = rows[np.argsort(ids[rows])]
            self.buckets.append((ids[rows], vectors[rows], lengths[rows]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """The up to ``k`` best vectors of the group for each query, the query's own id left out."""
        least, best = np.full(len(queries), -np.inf), _NOTHING
        for ids, bucket, lengths in self.buckets:
            found = search_bucket(ids, bucket, lengths, queries, least, k + 1)
            other = found[1] != query_ids[found[0]]
            n, vec, score = (np.concatenate([b, f[other]]) for b, f in zip(best, found))
            order = np.lexsort((vec, -score, n))
            n = n[order]
            place = np.arange(len(n)) - np.searchsorted(n, n)
            best = n[place < k], vec[order][place < k], score[order][place < k]
            full = place == k - 1
            least[n[full]] = score[order][full]
        return pa.RecordBatch.from_arrays([pa.array(query_ids[best[0]]), *map(pa.array, best[1:])],
                                          ["query_id", "vec_id", "score"])


def _search(rows: DataFrame, k: int) -> DataFrame:
    """Search partitions that hold a group's vectors and then the queries."""
    def search(batches):
        ids, vectors, group = [], [], None
        for batch in batches:
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            first = int(np.count_nonzero(~asked))
            if first:
                ids.append(batch.column("id")[:first].to_numpy())
                vectors.append(_matrix(batch.column("v")[:first]))
            if first == batch.num_rows or not ids and group is None:
                continue
            if group is None:
                width = max(v.shape[1] for v in vectors)
                group = _Group(np.concatenate(ids), np.concatenate(
                    [np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors]))
                ids = vectors = None
            for start in range(first, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(start, QUERY_BLOCK)
                yield group.search(part.column("id").to_numpy(),
                                   _matrix(part.column("v"), group.width)[:, :group.width], k)

    return rows.mapInArrow(search, FOUND)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest products, per query.

    Ties go to the smaller id; a query's own id is no candidate.  Vectors that are
    null or hold null or non-finite numbers take no part; shorter ones count as
    filled up with zeros.  Of rows with the same id, one with the longest vector counts.
    """
    def distinct(rows):
        length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda t, x: t + x * x))
        return usable(rows, id_col, vector_col).groupBy("id").agg(
            F.max(F.struct(length.alias("length"), "v")).alias("m")).select("id", "m.v")

    values = vectors.agg(F.sum(F.greatest(F.size(vector_col), F.lit(0)))).first()[0] or 0
    groups = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-values // GROUP_VALUES))
    dealt = distinct(vectors).select(
        F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("asked"), "id", "v")
    everywhere = distinct(queries).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asked"), "id", "v")
    found = _search(dealt.unionByName(everywhere).repartitionById(groups, "group")
                    .sortWithinPartitions("asked"), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
