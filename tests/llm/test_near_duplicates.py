"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from geoassign.llm.components import connected_components
from geoassign.llm.simhash import near_duplicate_groups, near_links


def groups_of(prints, distance=4):
    """By print, the smallest print reachable over pairs within the distance."""
    left, found = set(prints), {}
    while left:
        todo, group = [left.pop()], []
        while todo:
            at = todo.pop()
            group.append(at)
            near = {p for p in left if bin((p ^ at) & (1 << 64) - 1).count("1") <= distance}
            left -= near
            todo += near
        found |= dict.fromkeys(group, min(group))
    return found


def simhash_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_links_connect_all_near_fingerprints(spark):
    draw = random.Random(5)
    prints = set()
    for size in (1, 1, 2, 3, 40, 300):
        at = draw.getrandbits(64)
        for _ in range(size):
            prints.add(at)
            at ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
    base = draw.getrandbits(64)
    prints |= {base ^ (1 << 63), base, base ^ (1 << 63 | 0b1111 << 20)}   # the sign bit differs
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == groups_of(prints)


@pytest.mark.parametrize("filler", [0, 2_500_000])
def test_groups_of_texts(spark, filler):
    """Also with a text so long that the batch is handled in slices."""
    draw = random.Random(1)
    words = [f"Word{n}" for n in range(500)]
    texts = [None, "", " \n", "one two", "ONE two", "É É É É É"]
    for _ in range(20):
        text = draw.choices(words, k=300)
        texts += [" ".join(text), " ".join(text).upper(), " ".join([*text[:150], "new", *text[151:]])]
    texts.insert(3, "long " * (filler // 5))
    rows = [(n, t) for n, t in enumerate(texts, 10)] + [(12, texts[-1]), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    prints = [(n, simhash_of(t)) for n, t in rows]
    group = groups_of({p for _, p in prints})
    lowest = {}
    for n, p in prints:
        if n is not None:
            lowest[group[p]] = min(n, lowest.get(group[p], n))
    found = near_duplicate_groups(docs).collect()
    want = [(n, p, lowest[group[p]]) for n, p in prints]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, fingerprint string")
    assert near_duplicate_groups(docs).collect() == []
