"""Splitting of comma-separated feed lines.

A feed line is cut at every comma; trailing empty fields are dropped while
leading and inner empty fields stay.  Quotes and white space are ordinary
characters.  A line without a comma is its own single field, even when empty,
and a line made only of commas has no field at all.

The parsers do not build arrays or run regexes to cut lines: a line with
trailing delimiters stripped has exactly ``n`` fields when it holds ``n - 1``
delimiters, and its fields are then cut out with ``substring_index``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing(text: Column, delimiter: str) -> Column:
    return F.rtrim(text, F.lit(delimiter))


def part_count(text: Column, delimiter: str) -> Column:
    """Number of parts of ``text`` cut at ``delimiter``; 0 for NULL."""
    stripped = strip_trailing(text, delimiter)
    n_delims = F.length(stripped) - F.length(F.replace(stripped, F.lit(delimiter), F.lit("")))
    only_delims = (stripped == F.lit("")) & (F.instr(text, delimiter) > 0)
    return F.when(text.isNull() | only_delims, F.lit(0)).otherwise(n_delims + 1)


def parts(text: Column, n: int, delimiter: str = ",") -> list:
    """The ``n`` parts of ``text``, meaningful only where ``part_count == n``."""
    stripped = strip_trailing(text, delimiter)
    out = [F.substring_index(stripped, delimiter, 1)]
    for i in range(1, n):
        out.append(F.substring_index(F.substring_index(stripped, delimiter, i + 1), delimiter, -1))
    return out


def split_fields(line: Column) -> Column:
    """All fields of a feed line as an array; a NULL line gives an empty list."""
    stripped = strip_trailing(line, ",")
    only_commas = (stripped == F.lit("")) & (F.instr(line, ",") > 0)
    empty = F.array().cast("array<string>")
    return F.when(line.isNull() | only_commas, empty).otherwise(F.split(stripped, ",", -1))
