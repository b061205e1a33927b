"""Regex matches with their positions, as plain column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What stands between the items of a list: no words but one like "or".
_LIST_GAP = (r"^[^\p{L}\p{N}]*+(?:(?i:and|or|und|oder|et|ou|y|e|o)(?![\p{L}\p{N}])"
             r"[^\p{L}\p{N}]*+)?$")
_PLACEHOLDER = " # "

BLOCK = 256
MATCH = "struct<start:int,end:int,value:string,before:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once per row however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def gather(items: Column, carry: dict[str, Column], found_type: str,
           step: Callable[[Column, Column], tuple[dict[str, Column], Column, Column]]) -> Column:
    """The array of what ``step`` yields on its way through the array ``items``.

    ``step`` gets the carried values and an item, and returns the next carried values, what to
    yield, and whether to yield it.  Arrays grow by copying, so the items are taken in blocks:
    a long array then costs little more per item than a short one.
    """
    nothing = F.array().cast(f"array<{found_type}>")

    def state_of(values: dict[str, Column], found: Column) -> Column:
        return F.struct(*[v.alias(name) for name, v in values.items()], found.alias("found"))

    def one(state, item):
        values, result, wanted = step(state, item)
        return state_of(values, F.when(wanted, F.concat(state.found, F.array(result)))
                        .otherwise(state.found))

    def one_block(done, block):
        last = F.element_at(done, -1)
        fresh = state_of({name: last[name] for name in carry}, nothing)
        return F.concat(done, F.array(F.aggregate(block, fresh, one)))

    blocks = let(items, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(x), F.lit(1)) - 1) / BLOCK).cast("int")),
        lambda n: F.slice(x, n * BLOCK + 1, BLOCK)))
    done = F.aggregate(blocks, F.array(state_of(carry, nothing)), one_block)
    return F.flatten(done["found"])


def matches(text: Column, pattern: str, keep: Callable[[Column], Column],
            context_chars: int = 80) -> Column:
    """The matches of ``pattern`` that pass ``keep``: array of (start, end, value, before).

    Positions count code points, the end is exclusive.  ``before`` is the
    text up to the match, its last ``context_chars`` characters, with earlier matches
    replaced by ``#``; all items of a list have what stands before its first one.
    A match that fails ``keep`` is dropped, and the search goes on behind it.
    """
    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(state, x):
        start = state.at + F.length(x.gap)
        end = start + F.coalesce(F.length(x.value), F.lit(0))
        first = state.at == 0
        before = F.when(~first & x.gap.rlike(_LIST_GAP), state.before).otherwise(F.substring(
            F.concat(state.before, F.when(first, "").otherwise(_PLACEHOLDER), x.gap),
            -context_chars, context_chars))
        item = F.struct(start.alias("start"), end.alias("end"), x.value.alias("value"),
                        before.alias("before"))
        return {"at": end, "before": before}, item, x.value.isNotNull() & keep(x.value)

    return gather(steps, {"at": F.lit(0), "before": F.lit("")}, MATCH, step)


def apart_from(found: Column, taken: Column) -> Column:
    """The matches in ``found``, which don't overlap each other, that overlap no span of ``taken``."""
    def event(m, value, before, is_taken):
        return F.struct(m.start.alias("start"), m.end.alias("end"), value.alias("value"),
                        before.alias("before"), F.lit(is_taken).alias("taken"))

    none = F.lit(None).cast("string")
    last = F.struct(F.lit(2 ** 31 - 1).alias("start"), F.lit(2 ** 31 - 1).alias("end"))
    events = F.sort_array(F.concat(
        F.transform(found, lambda m: event(m, m.value, m.before, False)),
        F.transform(F.concat(F.transform(taken, lambda t: F.struct(t.start.alias("start"), t.end.alias("end"))),
                             F.array(last)), lambda t: event(t, none, none, True))))

    def step(state, e):
        # A match waits for the next event, which may be a span that begins within it.
        waiting = state.waiting
        free = waiting.isNotNull() & ~(e.taken & (e.start < waiting.end))
        match = F.struct(e.start.alias("start"), e.end.alias("end"), e.value.alias("value"),
                         e.before.alias("before"))
        return {"until": F.when(e.taken, F.greatest(state.until, e.end)).otherwise(state.until),
                "waiting": F.when(~e.taken & (state.until <= e.start), match)}, waiting, free

    return gather(events, {"until": F.lit(0), "waiting": F.lit(None).cast(MATCH)}, MATCH, step)
