"""Quality of texts by weak supervision.

Rules look at a text's measures and vote good or bad, or abstain.  Expectation
maximisation estimates from all votes how often each rule votes good, bad or
abstains among good texts and among bad ones, and a text is kept by its
posterior probability of being good.  A vote that good texts hardly ever get so
outweighs votes that nearly every text gets.  There are at most 3 ** 7 different
sets of votes, so the estimation runs on their counts.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import let

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
ROUNDS = 50
SMOOTHING = 0.1     # texts with the usual votes that are added to each class


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in runs of ``window`` words found twice or more in the array."""
    def run_hashes(w):
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(window)]))

    def covered(hashes):
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.filter(p, lambda x, n: (
            F.coalesce(F.get(p, n - 1).h == x.h, F.lit(False))
            | F.coalesce(F.get(p, n + 1).h == x.h, F.lit(False)))))
        starts = F.array_sort(F.transform(twice, lambda x: x.i))
        state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, state, lambda s, i: F.struct(
            (i + window).alias("end"), (s.n + i + window - F.greatest(i, s.end)).alias("n")),
            lambda s: s.n)

    return let(words, lambda w: F.when(F.size(w) > window, let(
        run_hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
        .otherwise(0))).otherwise(0))


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"),
        repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return {
        "word": of_words,
        "line": of_lines,
        "word_chars": F.length(F.regexp_replace(text, BLANKS, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}]+", "")),
    }


def _vote(bad: str, good: str) -> Column:
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)


# By name, when a rule votes bad and when good; else it abstains.
RULES = {
    "length": ("n_words < 20", "n_words >= 50"),
    "repeats": ("n_repeat_words > 0.2 * n_words", "n_repeat_words <= 0.02 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 12 * n_words",
                    "word_chars between 3.5 * n_words and 9 * n_words"),
    "lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
    "letters": ("n_letters < 0.7 * word_chars", "n_letters >= 0.85 * word_chars"),
    "variety": ("n_distinct_words < 0.2 * n_words", "n_distinct_words >= 0.35 * n_words"),
}


def estimate_weights(
    counts: list[tuple[tuple[int, ...], int]]
) -> tuple[float, list[dict[int, float]]]:
    """(log odds of a good text, weight of each rule's votes) from the counts of each set of votes.

    A vote's weight is the log of how much more often good texts get it than bad
    ones.  The estimation starts from texts with a bad vote as the bad ones.  A
    bad vote never speaks for a text nor a good vote against it, and abstaining
    says nothing: else texts that are merely short could become the bad class.
    """
    total = sum(n for _, n in counts)
    usual = [{v: (sum(n for votes, n in counts if votes[j] == v) + 1) / (total + 3)
              for v in (-1, 0, 1)} for j in range(len(RULES))]

    def vote_shares(sizes):
        of_class = sum(sizes) + SMOOTHING
        shares = [{v: SMOOTHING * share / of_class for v, share in u.items()} for u in usual]
        for (votes, _), size in zip(counts, sizes):
            for share, v in zip(shares, votes):
                share[v] += size / of_class
        return of_class, shares

    chances = [0.0 if -1 in votes else 1.0 for votes, _ in counts]
    for _ in range(ROUNDS):
        n_good, good = vote_shares([n * c for (_, n), c in zip(counts, chances)])
        n_bad, bad = vote_shares([n * (1 - c) for (_, n), c in zip(counts, chances)])
        prior = log(n_good / n_bad)
        weights = [{-1: min(log(g[-1] / b[-1]), 0.0), 0: 0.0, 1: max(log(g[1] / b[1]), 0.0)}
                   for g, b in zip(good, bad)]
        odds = [prior + sum(w[v] for v, w in zip(votes, weights)) for votes, _ in counts]
        chances = [1 / (1 + exp(-x)) for x in odds]
    return prior, weights


def judge_quality(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The ``carry`` columns of every row of ``docs`` with the measures, ``quality`` and verdicts.

    ``base_failed`` is true for texts under 20 words or with over 30 % repeated
    words; these are never kept.  Others are ``kept`` if ``quality``, their
    posterior probability of being good, is at least one half; how the rules vote
    is estimated from these others alone.  A null text
    counts as empty; repeated rows stay.
    """
    from ..session import materialize

    names = {name: f"in_{n}" for n, name in enumerate(carry)}   # free of clashes with measures
    found = measures(F.col("text"))
    rows = docs.select(*[F.col(c).alias(a) for c, a in names.items()],
                       *[column.alias(n) for n, column in found.items()])
    rows = rows.select(*names.values(), "word.*", "line.*", "word_chars", "n_symbols", "n_letters")
    rows = materialize(rows.select("*", *[_vote(*r).alias(f"vote_{n}") for n, r in RULES.items()]))
    votes = [f"vote_{n}" for n in RULES]
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    counts = [(tuple(r[:-1]), r[-1])
              for r in rows.where(~failed).groupBy(votes).count().collect()]
    prior, weights = estimate_weights(sorted(counts))
    odds = F.lit(prior)
    for vote, w in zip(votes, weights):
        odds = odds + F.when(F.col(vote) < 0, w[-1]).when(F.col(vote) > 0, w[1]).otherwise(w[0])
    return rows.select(
        *[F.col(a).alias(c) for c, a in names.items()],
        *[F.col(c).cast("long").alias(c) for c in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (1 / (1 + F.exp(-odds))).alias("quality"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
