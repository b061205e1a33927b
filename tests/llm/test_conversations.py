"""Repairs against a search that tries every sequence of edits.  All turns are made up for the test."""

import heapq
import random
import re
from hashlib import sha256

from geoassign.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, part int, segment int"


def cheapest(rows):
    """(cost, edits, repaired turns) by best-first search over whole edit sequences."""
    seen, heap = set(), [(0, "", 0, "", ())]
    while heap:
        cost, edits, at, roles, kept = heapq.heappop(heap)
        state = (at, re.sub("^(s?)(ua)+", r"\1ua", roles))
        if state in seen:
            continue
        seen.add(state)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, kept
        ways = [("I", 3, at, r, (r, "")) for r in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            ways.append(("D", 4, at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                ways.append(("K", extra, at + 1, role, (role, text)))
                ways += [("R", 3 + extra, at + 1, r, (r, text)) for r in ("user", "assistant")]
        for edit, price, row, role, turn in ways:
            now = roles + (role[:1] or "?" if role is not None else "")
            if re.fullmatch("(s?(ua)*u?)?", now):
                heapq.heappush(heap, (cost + price, edits + edit, row, now, kept + ((turn,) if turn else ())))


def expected(turns):
    conversations = {}
    for conv, turn, role, text in turns:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    result = {}
    for conv, rows in conversations.items():
        seen, judged = set(), []
        for _, _, role, text in sorted(rows):
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = ("blank" if not end else "duplicate" if (role, text) in seen
                     else "" if end in ".!?" else "truncated")
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = {t for known, t, *_ in rows if known}
        cost, edits, kept = cheapest(judged)
        result[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == fault for *_, f in judged) for fault in ("blank", "duplicate", "truncated")],
            sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            cost, edits, sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest() if kept else None)
    return result


def found(spark, turns):
    rows = spark.createDataFrame([(*t, "x", 1, 2) for t in turns], SCHEMA).repartition(4)
    report, repaired = repair_conversations(rows)
    digests = {r.conv_id: r.digest for r in conversation_digests(repaired).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in report.collect()}


def test_repairs_are_cheapest(spark):
    draw = random.Random(4)
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "A 1.", "B 2.", "C 3. \n", "cut", "cut off", "", " \t\n", None, "Ä "]
    turns = [(conv if conv else None, draw.choice([None, n, n, n, n + 1]),
              draw.choice(roles) if draw.random() < 0.5 else ("user", "assistant")[n % 2],
              draw.choice(texts) if draw.random() < 0.5 else f"Text {n}.")
             for conv in range(150) for n in range(draw.choice([1, 2, 3, 5, 8, 15, 16, 17, 32, 40]))]
    assert found(spark, turns) == expected(turns)


def test_long_conversation_and_empty_table(spark):
    turns = [(1, n, ("user", "assistant")[n % 2], f"Text {n}. " * (500 if n == 7 else 1))
             for n in range(3000) if n % 50]
    assert found(spark, turns) == expected(turns)
    assert found(spark, []) == {}
