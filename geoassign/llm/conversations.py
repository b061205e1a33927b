"""Repair of conversations: the cheapest edits that leave well-formed turns.

A well-formed conversation has an optional system turn and then pairs of user
and assistant turns, or no turn at all.  Turns are kept, deleted, given another
role or inserted, at a cost each.  Iterative-deepening A* finds the edits: a
depth-first search in ASCII order of the edits under a growing bound on cost, so
the first complete path is the cheapest, and the least in ASCII order among
equals.  States that failed are remembered with what they need at least.

Searches run over segments of a few turns.  Where a conversation has several,
each is searched for every state that it can begin and end in, and neighbours
are chained; so no search and no task grows with the length of a conversation.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from ..session import written
from .ranking import ranked

SEGMENT = 16
CHAIN = 64
BLANKS = " \t\n\v\f\r"

# What the last turn was, as the state between turns.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT_AFTER = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER,
              ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
COMPLETE = (START, ASSISTANT)


def _least_cost(role: str, fault: str) -> int:
    """What a turn costs at least, whatever its neighbours are."""
    if fault in "bd":
        return 4
    return min(4, 3 * (fault == "t") + 3 * (role not in "sua"))


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, enter: int, leave: tuple[int, ...]) -> tuple | None:
    """(cost, last state, edits of each turn) from state ``enter`` to one of ``leave``, if any.

    ``turns`` has two letters for each turn: its role (s, u, a, or another) and
    its fault (b blank, d duplicate, t truncated, or a space).  An edit is
    written as D, I, K or R and the role that it gives; insertions stand before
    the turn that follows them, or after the last.
    """
    size = len(turns) // 2
    rows = [(turns[2 * n], turns[2 * n + 1]) for n in range(size)]
    ahead = [0] * (size + 1)
    for n in range(size - 1, -1, -1):
        ahead[n] = ahead[n + 1] + _least_cost(*rows[n])
    needed: dict[tuple[int, int], int] = {}  # failed states

    def steps(row: int, state: int):
        following = ("a", ASSISTANT) if state == USER else ("u", USER)
        if row < size:
            yield "D-", 4, row + 1, state
        yield "I" + following[0], 3, row, following[1]
        if row < size and rows[row][1] not in "bd":
            role, extra = rows[row][0], 3 * (rows[row][1] == "t")
            if (role, state) in KEPT_AFTER:
                yield "K" + role, extra, row + 1, KEPT_AFTER[role, state]
            yield "R" + following[0], 3 + extra, row + 1, following[1]

    def search(row: int, state: int, left: int) -> tuple | int:
        """The path on from here within ``left``, or else what it needs at least."""
        if row == size and state in leave:
            return state, None
        if (least := needed.get((row, state), ahead[row])) > left:
            return least
        least = 1 << 30
        for edit, cost, next_row, next_state in steps(row, state):
            found = search(next_row, next_state, left - cost) if cost <= left else ahead[next_row]
            if isinstance(found, tuple):
                return found[0], (edit, next_row > row, found[1])
            least = min(least, cost + found)
        needed[row, state] = least
        return least

    bound = ahead[0]
    while not isinstance(found := search(0, enter, bound), tuple):
        if found > 4 * size + 6:  # deleting all turns and adding two costs no more
            return None
        bound = found
    state, path = found
    edits, piece = [], ""
    while path:
        piece += path[0]
        if path[1]:
            edits.append(piece)
            piece = ""
        path = path[2]
    if piece:
        edits[-1:] = [(edits or [""])[-1] + piece]
    return bound, state, edits


def _segment(turns: str, first: bool) -> dict:
    """Fault counts of one segment and its cheapest edits between all states at its ends."""
    roles, faults = turns[::2], turns[1::2]
    last = len(roles) < SEGMENT
    leaves = [COMPLETE] if last else [(s,) for s in range(4)]
    ways = []
    for enter in [START] if first else range(4):
        for leave in leaves:
            if found := cheapest_edits(turns, enter, leave):
                ways.append({"enter": enter, "leave": found[1], "cost": found[0], "edits": found[2]})
    return {"ends": roles[0] + roles[-1], "ways": ways,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "blank": faults.count("b"), "duplicate": faults.count("d"),
            "truncated": faults.count("t")}


def _chained(a: dict, b: dict) -> dict:
    """Two neighbouring segments as one."""
    best = {}
    for x in a["ways"]:
        for y in b["ways"]:
            if x["leave"] == y["enter"]:
                key, cost = (x["enter"], y["leave"]), x["cost"] + y["cost"]
                if key in best and best[key]["cost"] < cost:
                    continue
                way = {"enter": key[0], "leave": key[1], "cost": cost, "edits": x["edits"] + y["edits"]}
                if key not in best or (cost, "".join(way["edits"])) < (
                        best[key]["cost"], "".join(best[key]["edits"])):
                    best[key] = way
    joint = a["ends"][1] + b["ends"][0]
    return {"ends": a["ends"][0] + b["ends"][1], "ways": list(best.values()),
            "illegal": a["illegal"] + b["illegal"] + (joint not in ("su", "ua", "au"))} | {
                k: a[k] + b[k] for k in ("blank", "duplicate", "truncated")}


def _halved(parts: list[dict]) -> dict:
    """All parts as one, chaining neighbours of like length."""
    while len(parts) > 1:
        parts = [_chained(*parts[n:n + 2]) if n + 1 < len(parts) else parts[n]
                 for n in range(0, len(parts), 2)]
    return parts[0]


WAY = "struct<enter:int,leave:int,cost:long,edits:array<string>>"
PART = (f"struct<ends:string,ways:array<{WAY}>,illegal:long,blank:long,duplicate:long,"
        "truncated:long>")


def _with_part(rows: DataFrame, column: str, make) -> DataFrame:
    """Replace ``column`` by ``part``, made from each row's value and segment number."""
    kept = rows.drop(column)
    kind = StructType.fromDDL(f"part {PART}").fields[0]

    def convert(batches):
        for batch in batches:
            parts = [make(value, segment) for value, segment in zip(
                batch.column(column).to_pylist(), batch.column("segment").to_pylist())]
            yield batch.drop_columns([column]).append_column(
                "part", pa.array(parts, to_arrow_type(kind.dataType)))

    return rows.select(*kept.columns, column).mapInArrow(convert, StructType([*kept.schema.fields, kind]))


def _grouped(rows: DataFrame, number: str, size: int, value: str) -> DataFrame:
    """Runs of ``size`` consecutive values of a conversation as arrays in their order."""
    return rows.groupBy("conv_id", F.floor(F.col(number) / size).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(number).alias("number"), value)))[value]
        .alias("values"))


def _same_turn(a: DataFrame, b: DataFrame):
    return a.conv_id.eqNullSafe(b.conv_id) & (a.position == b.position)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired turns.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in the order of
    ``turn`` (nulls first), then role and text.  A null role or text counts as
    empty.  A turn's fault is the first of: ``blank``, no visible character;
    ``duplicate``, role and text as in an earlier turn; ``truncated``, no ``.``,
    ``!`` or ``?`` at the end.  Blank and duplicate turns must go.  To delete
    costs 4, to insert an empty turn 3, to change a role 3, to leave a turn
    truncated 3.

    The report counts faults, turn numbers left out (``gaps``) and neighbours
    whose roles don't follow each other (``illegal``), and has the ``cost`` and
    the edits (``audit``: one of D, I, K and R each).  Repaired turns are ordered
    by ``position`` and ``step``; conversations without any have no row there.
    Other columns of ``turns`` don't matter; an empty table gives empty tables.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
                        F.substring("text", 1, 50).alias("beginning"))
    placed = ranked(rows, "conv_id", ["turn", "role", "beginning"], "position", ties=("text",))

    visible = F.rtrim("text", F.lit(BLANKS))
    firsts = placed.where(visible != "").groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("is_first"))
    judged = placed.select("conv_id", "position", "role", F.right(visible, F.lit(1)).alias("end"))
    initial = F.substring("role", 1, 1)
    code = F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?"),
        F.when(F.col("end") == "", "b").when(F.col("is_first").isNull(), "d")
        .when(F.col("end").isin(".", "!", "?"), " ").otherwise("t"))
    coded = judged.join(firsts, _same_turn(judged, firsts), "left").select(
        judged.conv_id, judged.position, code.alias("code"))

    parts = written(_with_part(_grouped(coded, "position", SEGMENT, "code"), "values",
                               lambda codes, segment: _segment("".join(codes), segment == 0)), "repair")
    while not parts.where("segment > 0").isEmpty():
        parts = written(_with_part(_grouped(parts, "segment", CHAIN, "part"), "values",
                                   lambda parts, _: _halved(parts)), "repair")

    whole = F.filter("part.ways", lambda w: (w["enter"] == START) & w["leave"].isin(*COMPLETE))
    best = F.array_min(F.transform(whole, lambda w: F.struct(
        w["cost"].alias("cost"), F.array_join(w["edits"], "").alias("audit"), w["edits"].alias("edits"))))
    chosen = parts.select("conv_id", "part.*", best.alias("best"))
    numbers = placed.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = chosen.join(numbers, chosen.conv_id.eqNullSafe(numbers.conv_id)).select(
        chosen.conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost",
        F.regexp_replace("best.audit", "(.).", "$1").alias("audit"))

    edits = chosen.select("conv_id", F.posexplode("best.edits").alias("position", "edits"))
    pairs = F.posexplode(F.regexp_extract_all("edits", F.lit(".."), F.lit(0))).alias("step", "edit")
    edited = placed.join(edits, _same_turn(placed, edits)).select(
        placed.conv_id, placed.position, "role", "text", pairs).where("edit != 'D-'")
    kept, inserted = F.col("edit").startswith("K"), F.col("edit").startswith("I")
    given = F.when(F.col("edit").endswith("u"), "user").otherwise("assistant")
    repaired = edited.select("conv_id", "position", "step", F.when(kept, F.col("role")).otherwise(given).alias("role"),
                             F.when(inserted, "").otherwise(F.col("text")).alias("text"))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read one after the other.

    A digest needs its conversation's lines in order, so one task reads them
    all, but it holds one batch of them at a time.
    """
    lines = turns.select("conv_id", "position", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")

    def digest(batches):
        before, running = None, None
        for batch in batches:
            ids, done, digests = batch.column("conv_id"), [], []
            for n, (conversation, line) in enumerate(zip(ids.to_pylist(), batch.column("line").to_pylist())):
                if running and conversation == before[0].as_py():
                    running.update(b"\n" + line.encode())
                    continue
                if running:
                    done.append(before)
                    digests.append(running.hexdigest())
                before, running = ids.slice(n, 1), sha256(line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(done), pa.array(digests)],
                                                 names=["conv_id", "digest"])
        if running:
            yield pa.RecordBatch.from_arrays([before, pa.array([running.hexdigest()])],
                                             names=["conv_id", "digest"])

    schema = StructType([turns.schema["conv_id"], StructField("digest", StringType())])
    return ordered.mapInArrow(digest, schema)
