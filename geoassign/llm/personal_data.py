"""Personal data in texts: fixed patterns, and identifiers found by their context.

Matches of the fixed patterns are seeds.  The two words before a seed form a
lexical pattern.  Patterns and the number-like strings that follow them form a
graph; a pattern is trusted by the share of personal data among those of its
strings that are known or judged to be personal data or something else, and a
string by the trust in the patterns it follows.  Strings that trusted patterns
introduce are personal data too, and may make further patterns trusted: rounds go
on until one finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .spans import apart_from, gather, let, matches

_LOCAL = "A-Za-z0-9._%+-"
# Runs are matched possessively and from their beginning only: time stays linear in the text.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Strings that may be identifiers: groups of letters and digits, each with a digit.
NUMBER_LIKE = (r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
               r"(?:[\x20./_-](?=[A-Za-z]{0,4}[0-9])[A-Za-z0-9]++)*+")
LEAST_DIGITS = 5

_ORDER_MARK = bytearray(b"\0\0\xfe\xff")    # opens UTF-32 text and is no part of it

LEAST_SUPPORT = 3      # different known strings that a trusted pattern introduces
LEAST_TRUST = 0.8

# A string of this form that is neither a card nor an address is taken for something else.
_REFUSED = rf"^(?:{IP}|[0-9](?:[\x20-]?[0-9]){{15,}}+)$"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit of a digit string is the right check digit."""
    def weigh(digit, place):
        number = digit.cast("int")
        return F.when(place % 2 == 0, number).otherwise(
            number * 2 - F.when(number > 4, 9).otherwise(0))

    weighed = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(weighed, F.lit(0), lambda total, n: total + n) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)


def base_matches(text: Column) -> dict[str, Column]:
    """By kind, the matches of the fixed patterns with start, end, value and text before."""
    return {
        "email": matches(text, EMAIL, lambda v: F.lit(True)),
        "ip": matches(text, IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": matches(text, CARD, _is_card),
        "phone": matches(text, PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    }


def _last_words(before: Column) -> Column:
    """The last two words in lower case, addresses as ``#``; empty if there are fewer.

    An opening ``+`` or bracket belongs to the string behind it.
    """
    before = F.regexp_replace(F.lower(before), r"(?<![\s\p{Z}+(])[\s\p{Z}+(]+$", "")
    words = F.filter(F.split(before, r"[\s\p{Z}]+"), lambda w: w != "")
    words = F.transform(words, lambda w: F.when(w.contains("@"), "#").otherwise(w))
    return let(words, lambda w: F.when(
        F.size(w) >= 2, F.concat_ws(" ", F.slice(w, -2, 2))).otherwise(""))


def _spans_of(kind: str) -> Column:
    return F.transform(kind, lambda m: F.struct(
        F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end")))


def _seeds_of(kind: str) -> Column:
    return F.transform(kind, lambda m: F.struct(
        _last_words(m.before).alias("pattern"), m.value.alias("value"), F.lit(kind).alias("kind")))


def _only(kind: str, spans: Column) -> Column:
    """The spans of one kind by their start."""
    return F.sort_array(F.filter(spans, lambda s: s.kind == kind))


def _trusted_strings(edges: DataFrame) -> DataFrame:
    """(value, kind) of strings that trusted patterns introduce; ``edges`` has distinct rows.

    A string is judged once it follows a pattern with enough known strings.  Until
    then it is undecided and doesn't count for or against its patterns.
    """
    judged = edges.where("false").select(
        "value", F.lit("").alias("found_kind"), F.lit(0.0).alias("trust"))
    n_found, n_before = 0, -1
    while n_found > n_before:
        believed = edges.join(judged, "value", "left").select(
            "pattern", F.coalesce("kind", "found_kind").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0)
            .otherwise(F.coalesce("trust", F.when(F.col("value").rlike(_REFUSED), 0.0)))
            .alias("trust"))
        counts = [F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
        patterns = believed.groupBy("pattern").agg(
            F.avg("trust").alias("pattern_trust"), *counts
        ).where(F.greatest(*KINDS) >= LEAST_SUPPORT)
        commonest = F.array_max(F.array(*[
            F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS])).kind
        trusted = F.col("pattern_trust") >= LEAST_TRUST
        patterns = patterns.select(
            "pattern", F.when(trusted, F.col("pattern_trust")).otherwise(0.0).alias("pattern_trust"),
            F.when(trusted, commonest).alias("pattern_kind"))
        strings = edges.where("kind is null").join(patterns, "pattern", "left").groupBy("value").agg(
            (F.sum(F.coalesce("pattern_trust", F.lit(0.0)) * F.col("n")) / F.sum("n")).alias("trust"),
            F.max("pattern_kind").alias("found_kind"),
            F.count("pattern_trust").alias("n_patterns"))
        judged = materialize(strings.where("n_patterns > 0").select(
            "value", F.when(F.col("trust") >= LEAST_TRUST, F.col("found_kind")).alias("found_kind"),
            "trust"))
        n_found, n_before = judged.where("found_kind is not null").count(), n_found
    return judged.where("found_kind is not null").select("value", "found_kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``base_spans`` and ``spans``: arrays of (kind, start, end).

    ``base_spans`` are the matches of the fixed patterns; ``spans`` adds the
    strings found by context.  Both are ordered by kind (email, ip, card,
    phone), then start, in code points with the end exclusive.  A null text
    counts as empty and has none.  Repeated rows stay; existing columns of these
    names are replaced.
    """
    docs = docs.drop("base_spans", "spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.sha2(text, 256)
    found = docs.select(
        key.alias("text_key"),
        *[column.alias(kind) for kind, column in base_matches(text).items()],
        matches(text, NUMBER_LIKE, lambda v: F.length(_digits(v)) >= LEAST_DIGITS)
        .alias("candidates"),
    ).where(" or ".join(f"size({c}) > 0" for c in (*KINDS, "candidates")))
    found = materialize(found.dropDuplicates(["text_key"]))

    base = F.concat(*[_spans_of(kind) for kind in KINDS])
    texts = found.select("text_key", base.alias("base_spans"))
    seeds = found.select(F.explode(F.concat(*[_seeds_of(kind) for kind in KINDS])).alias("m")).select("m.*")
    free = apart_from(F.col("candidates"), F.col("base_spans"))
    others = materialize(
        found.select("text_key", "candidates", base.alias("base_spans"))
        .select("text_key", F.explode(free).alias("m"))
        .select("text_key", "m.start", "m.end", "m.value", _last_words(F.col("m.before")).alias("pattern")))
    edges = materialize(
        seeds.unionByName(others.select("pattern", "value", F.lit(None).cast("string").alias("kind")))
        .where("pattern <> ''").groupBy("pattern", "value", "kind").agg(F.count("*").alias("n")))

    added = others.join(_trusted_strings(edges), "value").groupBy("text_key").agg(
        F.collect_list(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("added"))
    none = F.array().cast(_SPANS)
    both = F.concat("base_spans", F.coalesce("added", none))
    ordered = F.concat(*[_only(kind, both) for kind in KINDS])
    texts = texts.join(added, "text_key", "left").select(
        "text_key", "base_spans", ordered.alias("spans"))
    names = docs.columns
    return docs.withColumn("text_key", key).join(texts, "text_key", "left").select(
        *names, F.coalesce("base_spans", none).alias("base_spans"),
        F.coalesce("spans", none).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each piece of personal data in ``text`` replaced by ``[KIND]``.

    Overlapping pieces are replaced together under the name of the first.  Null texts stay null.
    """
    names = docs.columns
    found = find_personal_data(docs)
    length = F.length("text")
    # The end of the text is the last piece, so that what stands before it is kept.
    by_start = F.concat(
        F.sort_array(F.transform("spans", lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"), F.concat(F.lit("["), F.upper(s.kind), F.lit("]"))
            .alias("label")))),
        F.array(F.struct(length.alias("start"), length.alias("end"), F.lit("").alias("label"))))

    def masked(wide):
        """``wide`` has four bytes per character, so that any part is found at once."""
        def step(state, s):
            part = F.substring(wide, state.at * 4 + 1, (s.start - state.at) * 4)
            piece = F.concat(F.decode(F.concat(F.lit(_ORDER_MARK), part), "UTF-32"), s.label)
            return {"at": F.greatest(state.at, s.end)}, piece, s.start >= state.at

        return F.array_join(gather(by_start, {"at": F.lit(0)}, "string", step), "")

    text = F.when(F.size("spans") > 0, let(F.encode("text", "UTF-32"), masked)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*names)
