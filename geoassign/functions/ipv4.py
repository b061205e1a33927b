"""IPv4 addresses and CIDR blocks as BIGINT columns.

An address is four dot-separated groups (trailing empty groups dropped) of
ASCII digits, each at most 255, leading zeros allowed.  White space, signs,
exponents and any other character make it invalid.  Valid addresses map to
``a*2^24 + b*2^16 + c*2^8 + d`` in 0 .. 4294967295.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fields import strip_trailing

# Four dot-separated groups of ASCII digits, leading zeros allowed, trailing
# empty groups dropped; the captures are the significant digits of each.
_OCTET = r"0*([0-9]{1,3})"
_ADDRESS = r"\.".join([_OCTET] * 4) + r"\.*"
_ADDRESS_ONLY = r"\A" + _ADDRESS + r"\z"
# An address, one '/', then a length of one or two ASCII digits.
_CIDR = r"\A(" + _ADDRESS + r")/([0-9]{1,2})\z"
FULL_MASK = (1 << 32) - 1


def _octets_value(text: Column) -> tuple:
    """(value, all octets <= 255) of a text already known to be four digit groups."""
    octets = [
        F.substring_index(F.substring_index(text, ".", i + 1), ".", -1).try_cast("bigint")
        for i in range(4)
    ]
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    in_range = (octets[0] <= 255) & (octets[1] <= 255) & (octets[2] <= 255) & (octets[3] <= 255)
    return value, in_range


def ipv4_to_long(text: Column) -> Column:
    """Numeric value of a dotted IPv4 text, NULL when the text is invalid.

    One anchored regex checks the shape (at most three significant digits per
    group); the groups are then cut out with plain string functions.
    """
    value, in_range = _octets_value(text)
    return F.when(text.rlike(_ADDRESS_ONLY) & in_range, value)


def block_size(prefix_len: Column) -> Column:
    """Number of addresses in a block of ``prefix_len`` (2^(32 - prefix_len))."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - prefix_len)


def prefix_mask(prefix_len: Column) -> Column:
    """BIGINT netmask of a prefix length 0..32 (high ``prefix_len`` bits set)."""
    return F.lit(FULL_MASK) - (block_size(prefix_len) - 1)


def mask_address(address: Column, prefix_len: Column) -> Column:
    """``address`` with its lowest ``32 - prefix_len`` bits cleared."""
    return address.bitwiseAND(prefix_mask(prefix_len))


def last_address(network: Column, prefix_len: Column) -> Column:
    """Highest address of a block."""
    return network + (block_size(prefix_len) - 1)


def parse_cidr(text: Column) -> Column:
    """Struct ``(address, prefix_len, network)`` of a CIDR text, or NULL.

    The text, trailing '/' dropped, must be an address, one '/' and a length
    of one or two ASCII digits between 1 and 32.  Host bits in the address
    are allowed and cleared in ``network``.
    """
    stripped = strip_trailing(text, "/")
    address_text = F.substring_index(stripped, "/", 1)
    value, in_range = _octets_value(address_text)
    address = F.when(in_range, value)
    plen = F.substring_index(stripped, "/", -1).try_cast("int")
    return F.when(
        stripped.rlike(_CIDR) & in_range & plen.between(1, 32),
        F.struct(
            address.alias("address"),
            plen.alias("prefix_len"),
            mask_address(address, plen).alias("network"),
        ),
    )


def bits32(value: Column) -> Column:
    """A BIGINT 0..2^32-1 as 32 binary digits, NULL for NULL."""
    return F.lpad(F.bin(value), 32, "0")


def dotted(value: Column) -> Column:
    """Dotted-decimal text of an address, without leading zeros."""
    return F.concat_ws(
        ".",
        *[
            F.shiftright(value, s).bitwiseAND(F.lit(255)).cast("string")
            for s in (24, 16, 8, 0)
        ],
    )
