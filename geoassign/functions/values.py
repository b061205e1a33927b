"""Validation of coordinate, airport-code and user-id texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LAT_LIMIT = 85.05
LON_LIMIT = 180.0

# Characters U+0000 to U+0020, which the feeds' trimming rule removes.
_PAD = r"[\x00-\x20]"
_IATA = r"\A" + _PAD + r"*([A-Z]{3})" + _PAD + r"*\z"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _bounded(text: Column, limit: float) -> Column:
    # NaN and infinities fall outside every finite range.
    value = text.try_cast("double")
    return F.when(value.between(-limit, limit), value)


def latitude(text: Column) -> Column:
    return _bounded(text, LAT_LIMIT)


def longitude(text: Column) -> Column:
    return _bounded(text, LON_LIMIT)


def iata_code(text: Column) -> Column:
    """Three capital letters after trimming padding, else NULL; never upper-cased."""
    return F.nullif(F.regexp_extract(text, _IATA, 1), F.lit(""))


def strip_padding(text: Column) -> Column:
    return F.regexp_replace(text, r"\A" + _PAD + "+|" + _PAD + r"+\z", "")


def fold_user_id(text: Column) -> Column:
    """Padding removed and ASCII letters upper-cased; other characters kept."""
    return F.translate(strip_padding(text), _LOWER, _UPPER)
