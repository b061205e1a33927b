"""Structure of the nested block dimension: parents, coverage, ranges, compaction.

CIDR blocks are either nested or disjoint, so the dimension is a forest.
Parents come from the prefix match itself; ranges come from cutting the
address space at every block edge and locating each piece once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.ipv4 import block_size, dotted, last_address
from .ordered import with_next
from .prefix import longest_prefix_match, prefix_matches

OCTET_SIZE = 1 << 24
FULL_RANGE_END = (1 << 32) - 1


def nested_parents(dim: DataFrame) -> DataFrame:
    """Each block with its most specific enclosing block (NULL if none).

    Every block's network is matched against the dimension; the containing
    blocks shorter than the block itself are its ancestors, and the longest
    of them is the parent.  Each block has at most 31 ancestors.
    """
    blocks = dim.select("network", "prefix_len")
    starts = blocks.select(F.col("network").alias("ip_long"))
    ancestors = prefix_matches(starts, dim, block_cols=()).select(
        F.col("ip_long").alias("_start"),
        F.col("network").alias("_pnet"),
        F.col("prefix_len").alias("_plen"),
    )
    pairs = blocks.join(
        ancestors,
        (blocks["network"] == ancestors["_start"]) & (ancestors["_plen"] < blocks["prefix_len"]),
        "left",
    )
    return pairs.groupBy("network", "prefix_len").agg(
        F.max_by("_pnet", "_plen").alias("parent_network"),
        F.max("_plen").alias("parent_prefix_len"),
    )


def parent_distance_outliers(dim: DataFrame, min_km: float = 1000.0) -> DataFrame:
    """Blocks more than ``min_km`` from their parent block's position."""
    parents = nested_parents(dim).where(F.col("parent_network").isNotNull())
    own = dim.select("network", "prefix_len", "lat", "lon")
    par = dim.select(
        F.col("network").alias("parent_network"),
        F.col("prefix_len").alias("parent_prefix_len"),
        F.col("lat").alias("_plat"),
        F.col("lon").alias("_plon"),
    )
    joined = parents.join(own, ["network", "prefix_len"]).join(par, ["parent_network", "parent_prefix_len"])
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("_plat"), F.col("_plon"))
    return joined.select(
        "network", "prefix_len", "parent_network", "parent_prefix_len", dist.alias("distance_km")
    ).where(F.col("distance_km") > min_km)


def coverage_by_octet(dim: DataFrame) -> DataFrame:
    """Per first octet: blocks starting there and distinct addresses covered.

    Blocks without a parent are disjoint and cover everything the dimension
    covers, so their sizes add up without double counting.  A block shorter
    than /8 covers whole octets and is spread over them (at most 128).
    """
    roots = nested_parents(dim).where(F.col("parent_network").isNull())
    first = F.shiftright(F.col("network"), 24)
    n_octets = F.when(
        F.col("prefix_len") < 8, F.call_function("shiftleft", F.lit(1), F.lit(8) - F.col("prefix_len"))
    ).otherwise(F.lit(1))
    per_octet = roots.select(
        F.explode(F.sequence(first, first + n_octets - 1)).alias("first_octet"),
        F.least(block_size(F.col("prefix_len")), F.lit(OCTET_SIZE)).alias("_covered"),
    ).groupBy("first_octet").agg(F.sum("_covered").alias("n_covered"))
    starts = dim.groupBy(first.alias("first_octet")).agg(F.count(F.lit(1)).alias("n_blocks"))
    joined = per_octet.join(starts, "first_octet", "left")
    return joined.select(
        F.col("first_octet").cast("int").alias("first_octet"),
        F.coalesce("n_blocks", F.lit(0)).alias("n_blocks"),
        F.col("n_covered").cast("bigint").alias("n_covered"),
        (F.col("n_covered") / OCTET_SIZE).alias("covered_share"),
    )


def _elementary_pieces(dim: DataFrame) -> DataFrame:
    """The address space cut at every block edge: where each piece starts, and its position.

    A piece ends where the next one starts; the last one ends with the address space.
    """
    edges = dim.select(F.col("network").alias("first_address")).unionByName(
        dim.select((last_address(F.col("network"), F.col("prefix_len")) + 1).alias("first_address"))
    ).where(F.col("first_address") <= FULL_RANGE_END).distinct()
    located = longest_prefix_match(edges.select(F.col("first_address").alias("ip_long")), dim)
    return edges.join(
        located.select(F.col("ip_long").alias("first_address"), "lat", "lon"), "first_address", "left"
    )


def flatten_ranges(dim: DataFrame) -> DataFrame:
    """Disjoint maximal address ranges that share one longest-prefix position.

    Only pieces whose position differs from the piece before start a range, and
    it ends where the next such piece starts.  Those in no block are dropped last,
    since they end the range before them.
    """
    bucket = F.shiftright(F.col("first_address"), 16)
    pieces = with_next(_elementary_pieces(dim), "first_address", bucket, ["lat", "lon"], "prev")
    same = F.col("lat").eqNullSafe(F.col("prev_lat")) & F.col("lon").eqNullSafe(F.col("prev_lon"))
    starts = with_next(pieces.where(~same), "first_address", bucket, ["first_address"])
    return starts.where(F.col("lat").isNotNull()).select(
        "first_address",
        F.coalesce(F.col("next_first_address") - 1, F.lit(FULL_RANGE_END)).alias("last_address"),
        "lat", "lon",
    )


def _cidr_cover(first: F.Column, last: F.Column) -> F.Column:
    """Array of (network, prefix_len) of the fewest aligned blocks tiling [first, last]."""

    def step(state, _):
        pos = state["pos"]
        remaining = last - pos + 1
        # The binary digits give exact powers of two; no block is larger than a /1.
        low_bits = F.when(pos == 0, 32).otherwise(F.length(F.bin(pos.bitwiseAND(-pos))))
        bits = F.least(low_bits, F.length(F.bin(remaining)), F.lit(32))
        size = F.element_at(F.array(*[F.lit(1 << n) for n in range(32)]), F.greatest(bits, F.lit(1)))
        plen = F.lit(33) - bits
        block = F.struct(pos.alias("network"), plen.alias("prefix_len"))
        active = pos <= last
        return F.struct(
            F.when(active, pos + size).otherwise(pos).alias("pos"),
            F.when(active, F.concat(state["out"], F.array(block))).otherwise(state["out"]).alias("out"),
        )

    empty = F.array().cast("array<struct<network:bigint,prefix_len:int>>")
    init = F.struct(first.cast("bigint").alias("pos"), empty.alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), init, step)["out"]


def disjoint_blocks(dim: DataFrame) -> DataFrame:
    """Non-overlapping blocks giving every address its longest-prefix position.

    Each flattened range is re-cut into aligned CIDR blocks (at most 62 per
    range), each as large as its neighbours' positions allow.  Since no two
    blocks overlap, an address matches at most one.
    """
    ranges = flatten_ranges(dim)
    blocks = ranges.select(
        F.explode(_cidr_cover(F.col("first_address"), F.col("last_address"))).alias("_b"), "lat", "lon"
    )
    return blocks.select(
        F.col("_b.network").alias("network"), F.col("_b.prefix_len").alias("prefix_len"), "lat", "lon"
    )


def drop_redundant(dim: DataFrame) -> DataFrame:
    """Blocks whose position differs from their parent's; the rest locate nothing new.

    An address of a dropped block falls to its parent, or to the first
    ancestor kept, which holds the same position.
    """
    parents = nested_parents(dim)
    par = dim.select(
        F.col("network").alias("parent_network"), F.col("prefix_len").alias("parent_prefix_len"),
        F.col("lat").alias("_plat"), F.col("lon").alias("_plon"),
    )
    joined = dim.join(parents, ["network", "prefix_len"]).join(
        par, ["parent_network", "parent_prefix_len"], "left"
    )
    same = (F.col("_plat") == F.col("lat")) & (F.col("_plon") == F.col("lon"))
    return joined.where(F.col("_plat").isNull() | ~same).select("network", "prefix_len", "lat", "lon")


def _merge_level(dim: DataFrame, plen: int) -> DataFrame:
    """Replace pairs of sibling /plen blocks with equal positions by their parent.

    Both halves present means the parent locates no address of its own, so
    giving it the halves' position keeps every location.
    """
    level = dim.where(F.col("prefix_len") == plen)
    parent_net = F.col("network").bitwiseAND(
        F.lit(((1 << 32) - 1) ^ ((1 << (33 - plen)) - 1))
    )
    pairs = level.groupBy(parent_net.alias("_pnet")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("lat", "lon").alias("_np"),
        F.first("lat").alias("_lat"),
        F.first("lon").alias("_lon"),
    ).where((F.col("_n") == 2) & (F.col("_np") == 1))
    merged = pairs.select(
        F.col("_pnet").alias("network"), F.lit(plen - 1).alias("prefix_len"),
        F.col("_lat").alias("lat"), F.col("_lon").alias("lon"),
    )
    gone = level.join(pairs, parent_net == pairs["_pnet"], "left_semi").select("network", "prefix_len")
    replaced = merged.select("network", "prefix_len")
    kept = dim.join(gone, ["network", "prefix_len"], "left_anti").join(
        replaced, ["network", "prefix_len"], "left_anti"
    )
    return kept.unionByName(merged)


def collapse_siblings(dim: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """A smaller block table that locates every address exactly as ``dim`` does.

    Blocks repeating their parent's position are dropped; then, from /32 up
    to /2, sibling pairs with equal positions merge into their parent, which
    may merge again one level up.  A last pass drops what became redundant.
    The loop has a fixed 31 levels; each level reads the table three times,
    so the table is checkpointed after every level to keep plans small.
    """
    from ..session import materialize

    current = materialize(drop_redundant(dim.select("network", "prefix_len", "lat", "lon")))
    for i, plen in enumerate(range(32, 1, -1)):
        current = _merge_level(current, plen)
        if (i + 1) % checkpoint_every == 0:
            current = materialize(current)
    return drop_redundant(current)


def plain_decimal(value: F.Column) -> F.Column:
    """A double as plain decimal text that reads back to exactly the same double.

    The shortest round-trip text is used; scientific forms (only small
    magnitudes occur for coordinates) are rewritten without an exponent.
    """
    text = value.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    negative = F.startswith(mantissa, F.lit("-"))
    digits = F.regexp_replace(F.regexp_replace(mantissa, "^-", ""), r"\.", "")
    digits = F.regexp_replace(digits, "0+$", "")
    small = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.lit("0."),
        F.repeat(F.lit("0"), -exponent - 1),
        digits,
    )
    return F.when(F.instr(text, "E") > 0, small).otherwise(text)


def export_lines(dim: DataFrame) -> DataFrame:
    """Each block as a clean feed line 'a.b.c.d/n,lat,lon'."""
    line = F.concat(
        dotted(F.col("network")), F.lit("/"), F.col("prefix_len").cast("string"), F.lit(","),
        plain_decimal(F.col("lat")), F.lit(","), plain_decimal(F.col("lon")),
    )
    return dim.select("network", "prefix_len", line.alias("line"))


def impute_positions(addresses: DataFrame, dim: DataFrame) -> DataFrame:
    """A position for each distinct address lying in no block.

    The prediction is the position of the nearest located range in address
    space, before or after the address (the closer one; the one before on a
    tie).  gap is the number of addresses between them.
    """
    from .ordered import fill_from_sources

    ranges = flatten_ranges(dim)
    located = longest_prefix_match(addresses, dim, block_cols=()).select("ip_long")
    lost = addresses.select("ip_long").distinct().join(located, "ip_long", "left_anti")
    events = lost.select(
        F.col("ip_long").alias("pos"), F.lit(False).alias("_is_range"),
        F.lit(None).cast("bigint").alias("first_address"), F.lit(None).cast("bigint").alias("last_address"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
    ).unionByName(ranges.select(
        F.col("first_address").alias("pos"), F.lit(True).alias("_is_range"),
        "first_address", "last_address", "lat", "lon",
    ))
    bucket = F.shiftright(F.col("pos"), 16)
    info = F.struct("first_address", "last_address", "lat", "lon")
    events = fill_from_sources(events, "pos", bucket, F.col("_is_range"), info, "_before", "prev")
    events = fill_from_sources(events, "pos", bucket, F.col("_is_range"), info, "_after", "next")
    lost_rows = events.where(~F.col("_is_range"))
    gap_before = F.col("pos") - F.col("_before.last_address")
    gap_after = F.col("_after.first_address") - F.col("pos")
    use_before = F.col("_after").isNull() | (F.col("_before").isNotNull() & (gap_before <= gap_after))
    chosen = F.when(use_before, F.col("_before")).otherwise(F.col("_after"))
    return lost_rows.select(
        F.col("pos").alias("ip_long"),
        chosen["lat"].alias("lat"),
        chosen["lon"].alias("lon"),
        F.when(use_before, F.lit("before")).otherwise(F.lit("after")).alias("side"),
        F.when(use_before, gap_before).otherwise(gap_after).alias("gap"),
    )
