"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into three segments.  Two fingerprints that differ in at
most four bits agree in one segment up to one bit, so each segment is indexed
once per bit with that bit left out, and near fingerprints meet by equality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import materialize
from .components import connected_components
from .words import split_words, starts_of, text_slices

SEED = 42


def shingle_hashes(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every word shingle of each text (A-Z lower-cased), and the number per text.

    A text with fewer words than a shingle has one, its whole word sequence;
    a text without words has none.
    """
    # Lower-cased before any cast: ascii_lower garbles large strings cast from a slice.
    words, counts = split_words(pc.ascii_lower(texts))
    lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
    joined = b" ".join(words.cast(pa.large_binary()).to_pylist())
    begins = starts_of(lengths)
    ends = begins + lengths - 1
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.repeat(starts_of(counts) - starts_of(shingles), shingles) + np.arange(shingles.sum())
    last = first + np.repeat(np.minimum(counts, shingle_words) - 1, shingles)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED)
              for a, b in zip(begins[first].tolist(), ends[last].tolist())]
    return np.array(hashes, np.uint64), shingles


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per run of hashes, the 64-bit number whose bits are set in over half of them."""
    prints = np.zeros(len(counts), np.uint64)
    some = counts > 0
    if some.any():
        starts = starts_of(counts)[some]
        for bit in range(64):
            on = ((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32)
            more = 2 * np.add.reduceat(on, starts) > counts[some]
            prints[some] |= more.astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs`` with ``fingerprint``, the SimHash of ``text`` as a long.

    Null texts count as empty; texts without words have fingerprint 0.  An
    existing column of that name is replaced.
    """
    docs = docs.drop("fingerprint")
    schema = StructType([*docs.schema.fields, StructField("fingerprint", LongType())])

    def add(batches):
        for batch in batches:
            for part in text_slices(batch):
                prints = majority_bits(*shingle_hashes(part.column("text"), shingle_words))
                yield part.append_column("fingerprint", pa.array(prints.view(np.int64)))

    return docs.mapInArrow(add, schema)


# Three segments: of at most four differing bits, one segment holds at most one.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 4
PAIRWISE_RUN = 8


def wildcard_variants(prints: DataFrame) -> DataFrame:
    """(variant, fingerprint): each segment of each fingerprint with one of its bits left out.

    Two segments that differ in at most one bit have a variant in common.
    """
    bit, value = F.col("bit"), F.col("fingerprint")
    first, width = F.lit(0), F.lit(0)
    for start, length in SEGMENTS:
        first = F.when(bit >= start, start).otherwise(first)
        width = F.when(bit >= start, length).otherwise(width)
    return (
        prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
        .select("fingerprint", "bit", first.alias("first"), width.alias("width"))
        .select(
            F.expr(
                "cast(bit << 22 | (shiftrightunsigned(fingerprint, first)"
                " & ((1L << width) - 1) & ~(1L << (bit - first))) as int)"
            ).alias("variant"),
            "fingerprint",
        )
    )


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of bits in which 64-bit numbers differ, the sign bit included."""
    return np.bitwise_count((a ^ b).view(np.uint64))   # of signed numbers it counts the absolute value


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one run which near ones connect; fewer than its rows.

    A fingerprint once reached is not compared again, so a dense group of m
    costs far fewer than m * m comparisons and never emits its pairs.
    """
    links, rest, reached = [], prints, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        centre = reached.pop()
        near = differing_bits(rest, centre) <= max_distance
        if near.any():
            found, rest = rest[near], rest[~near]
            links.append((np.full(len(found), centre), found))
            reached.extend(found)
    return links


def links_in_runs(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Distinct (a, b) links between fingerprints of equal key; keys are sorted."""
    new = np.flatnonzero(np.diff(keys)) + 1
    starts = np.concatenate([[0], new])
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    found = []
    small = np.repeat(sizes <= PAIRWISE_RUN, sizes)
    for step in range(1, PAIRWISE_RUN):
        same = (keys[step:] == keys[:-step]) & small[step:]
        a, b = prints[:-step][same], prints[step:][same]
        near = differing_bits(a, b) <= max_distance
        found.append((a[near], b[near]))
    for start, size in zip(starts[sizes > PAIRWISE_RUN], sizes[sizes > PAIRWISE_RUN]):
        found += spanning_links(prints[start:start + size], max_distance)
    pairs = np.stack([np.concatenate(side) for side in zip(*found)], axis=1)
    return np.unique(np.sort(pairs, axis=1), axis=0)


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits (4 at most).

    Fingerprints meet where they share a wildcard variant and are then compared
    in full.  Not every near pair is returned, but every near pair is connected.
    """
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"three segments find at most {MAX_DISTANCE} differing bits")

    def link(batches):
        keys, values = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("variant").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:
                yield _pairs(links_in_runs(keys[:done], values[:done], max_distance))
                keys, values = keys[done:], values[done:]
        if len(keys):
            yield _pairs(links_in_runs(keys, values, max_distance))

    return (
        wildcard_variants(prints)
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(link, "a long, b long")
    )


def _pairs(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = 4,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) per row of ``docs``.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Repeated rows
    stay repeated; rows with a null id keep their place in a group, and a group
    without any id has a null ``component_id``.
    """
    rows = materialize(fingerprints(docs.select(id_col, "text"), shingle_words)
                       .select(id_col, "fingerprint"))
    lowest = rows.groupBy("fingerprint").agg(F.min(id_col).alias("lowest"))
    groups = connected_components(near_links(lowest.select("fingerprint"), max_distance))
    named = lowest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = named.where(F.col("component").isNotNull())
    smallest = linked.groupBy("component").agg(F.min("lowest").alias("smallest"))
    classes = named.join(smallest, "component", "left").select(
        "fingerprint", F.coalesce("smallest", "lowest").alias("component_id")
    )
    return rows.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
