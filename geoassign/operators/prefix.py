"""Longest-prefix matching of IPv4 addresses against nested CIDR blocks.

Containment is rewritten as equality: an address lies in a block of length L
exactly when the address masked to L bits equals the block's network.  Each
distinct address is therefore expanded to its candidate networks and
equi-joined with the block table; the longest match wins.

Two block classes are joined differently:

* Blocks of length <= 16 number at most 2^17 - 2 = 131,070 whatever the feed
  size, so they are broadcast.  This also removes the hot keys that short
  blocks would otherwise create (every address of a /8 shares its key).
* Longer blocks lie inside one /16 each.  Addresses and long blocks are both
  hash-partitioned by their /16 (``hi16``), so candidate rows are generated
  and matched inside a partition and never cross the network.  A /16 holds
  at most 65,536 distinct addresses and 131,070 longer blocks, which bounds
  every partition key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ipv4 import mask_address

SHORT_MAX_LEN = 16


def expand_prefixes(addresses: DataFrame, first_len: int = 1, last_len: int = 32,
                    address_col: str = "ip_long") -> DataFrame:
    """One row per (address, prefix_len) with the network of that length."""
    return addresses.withColumn(
        "prefix_len", F.explode(F.sequence(F.lit(last_len), F.lit(first_len), F.lit(-1)))
    ).withColumn("network", mask_address(F.col(address_col), F.col("prefix_len")))


def _hi16(c):
    return F.shiftright(c, 16)


def _partitioned_addresses(addresses: DataFrame, address_col: str) -> DataFrame:
    distinct = addresses.select(F.col(address_col).alias("ip_long")).where(
        F.col("ip_long").isNotNull()
    ).distinct()
    return distinct.withColumn("hi16", _hi16(F.col("ip_long"))).repartition("hi16")


def prefix_matches(addresses: DataFrame, blocks: DataFrame, address_col: str = "ip_long",
                   block_cols=("lat", "lon")) -> DataFrame:
    """Every block containing each distinct address: (ip_long, network, prefix_len, ...).

    ``blocks`` must be unique on (network, prefix_len).
    """
    keep = ["network", "prefix_len", *block_cols]
    addr = _partitioned_addresses(addresses, address_col)
    short_blocks = blocks.where(F.col("prefix_len") <= SHORT_MAX_LEN).select(*keep)
    long_blocks = (
        blocks.where(F.col("prefix_len") > SHORT_MAX_LEN)
        .select(*keep)
        .withColumn("hi16", _hi16(F.col("network")))
        .repartition("hi16")
    )
    short_hits = expand_prefixes(addr, 1, SHORT_MAX_LEN).join(
        F.broadcast(short_blocks), ["network", "prefix_len"]
    )
    long_hits = expand_prefixes(addr, SHORT_MAX_LEN + 1, 32).join(
        long_blocks.hint("shuffle_hash"), ["hi16", "network", "prefix_len"]
    )
    cols = ["hi16", "ip_long", *keep]
    return short_hits.select(*cols).unionByName(long_hits.select(*cols))


def longest_prefix_match(addresses: DataFrame, blocks: DataFrame, address_col: str = "ip_long",
                         block_cols=("lat", "lon")) -> DataFrame:
    """Per distinct address, the containing block with the greatest prefix_len.

    Returns ip_long, network, prefix_len and ``block_cols``; addresses in no
    block are absent.  Since (network, prefix_len) is unique, ``max_by`` on the
    length picks one block's values, and numeric columns keep the
    aggregation hash-based.
    """
    hits = prefix_matches(addresses, blocks, address_col, block_cols)
    carried = ["network", *block_cols]
    return hits.groupBy("hi16", "ip_long").agg(
        F.max("prefix_len").alias("prefix_len"),
        *[F.max_by(c, "prefix_len").alias(c) for c in carried],
    ).select("ip_long", "network", "prefix_len", *block_cols)


def locate(rows: DataFrame, blocks: DataFrame, address_col: str = "ip_long",
           block_cols=("lat", "lon"), how: str = "inner") -> DataFrame:
    """Attach the longest containing block to every row (a bag; rows never grouped).

    The match runs on distinct addresses and is joined back by address, so a
    heavily shared address is matched once.
    """
    located = longest_prefix_match(rows, blocks, address_col, block_cols).withColumnRenamed(
        "ip_long", "_addr"
    )
    return rows.join(located, rows[address_col] == located["_addr"], how).drop("_addr")
