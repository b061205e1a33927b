"""Toxic texts by weak supervision.

Voters are single words and text patterns that fire or stay silent.  Most of the
words are learned from labelled texts.  A generative model estimates how often
each voter fires on toxic and on clean texts; voters that fire together share
their weight.  The labels are one more voter, so wrong labels are outvoted.  A
linear classifier is trained on the model's posterior labels and scores any text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

LABELLED_ROWS = 20_000     # at most so many labelled texts are learned from
LEAST_CONTEXTS = 5         # different words before a learned word in toxic texts
LEAST_SHARE = 0.7          # of a learned word's contexts that are in toxic texts
LEAST_CORRELATION = 0.3    # weaker ones between voters count as chance

# Insults that vote from the start.
INSULTS = ("bastard", "clown", "disgusting", "dumbass", "filth", "idiot", "imbecile", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")

# By name, patterns that vote: threats, insults in the second person, shouting.
PATTERNS = {
    "threat": r"(?i)\b(?:kill|hurt|beat|shoot) (?:you|him|her|them)\b",
    "address": r"(?i)\byou (?:are |re |'re )?(?:an? )?(?:such )?(?:idiot|moron|loser|scum|trash)",
    "shouting": r"\b[A-Z]{4,}\b[^a-z]{1,40}!!",
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _signals(text: Column, lexicon: list[str]) -> list[Column]:
    """The words of the lexicon in a text, its number of words, and which patterns it holds."""
    text = F.coalesce(text, F.lit(""))
    return [F.filter(_words(text), lambda w: w.isin(lexicon)).alias("hits"),
            F.regexp_count(text, F.lit(r"\s+")).alias("blanks"),
            *[text.rlike(p).alias(f"pattern_{n}") for n, p in PATTERNS.items()]]


def learned_words(labelled: DataFrame) -> list[str]:
    """Words that stand almost only in toxic texts, after many different words.

    Contexts count once however many copies of a text repeat them.  All such words are
    taken; their number is bounded by that of the labelled texts.
    """
    words = labelled.select("toxic", F.transform(F.array(_words(F.col("text"))), lambda w: F.transform(
        w, lambda x, n: F.struct(x.alias("word"), F.get(w, n - 1).alias("before"))))[0].alias("pairs"))
    contexts = words.select("toxic", F.explode("pairs").alias("p")).groupBy("p.word", "p.before").agg(
        F.max("toxic").alias("toxic"), F.min("toxic").alias("always"))
    found = contexts.groupBy("word").agg(F.sum("always").alias("toxic"), F.count("*").alias("n"))
    best = found.where((F.col("toxic") >= LEAST_CONTEXTS)
                       & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
    return [r.word for r in best.orderBy("word").collect()]


def posterior_labels(fires: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each row is toxic, from what fires on it and its given label.

    Expectation maximisation over a two-class model.  A silent voter abstains;
    that none fires is a vote of its own.  A voter's say is divided by one plus
    its clear correlations with the others within the classes.
    """
    votes = np.column_stack([fires, ~fires.any(axis=1), labels, 1 - labels]).astype(float)
    chance = 0.05 + 0.9 * labels
    for _ in range(rounds):
        rates = [(weight @ votes + 0.1) / (weight.sum() + 1) for weight in (1 - chance, chance)]
        clean, toxic = rates
        rest = votes - np.outer(chance, toxic) - np.outer(1 - chance, clean)
        scale = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        linked = np.maximum((rest.T @ rest) / len(rest) / np.outer(scale, scale), 0)
        np.fill_diagonal(linked, 0)
        linked[linked < LEAST_CORRELATION] = 0
        say = 1 / (1 + linked.sum(axis=1))
        share = min(max(chance.mean(), 0.01), 0.99)
        odds = np.log(share / (1 - share)) + votes @ (say * np.log(toxic / clean))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_linear(features: np.ndarray, chance: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the constant last (Newton's method)."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - chance) + ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(bend, slope)
    return weights


@dataclass
class ToxicityModel:
    """Weights by word and by pattern, of the share of lexicon words, and the constant."""

    words: dict[str, float]
    patterns: dict[str, float]
    share: float
    constant: float

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """The rows of ``docs`` with their probability of being toxic; null texts count as empty."""
        names = [c for c in docs.columns if c != column]
        known = F.create_map(*[F.lit(x) for pair in self.words.items() for x in pair])
        signals = F.struct(*_signals(F.col("text"), list(self.words)))

        def weigh(s):
            odds = F.aggregate(F.array_distinct(s.hits), F.lit(self.constant),
                               lambda total, w: total + F.element_at(known, w))
            odds = odds + self.share * F.size(s.hits) / (s.blanks + 20)
            for name, weight in self.patterns.items():
                odds = odds + F.when(s[f"pattern_{name}"], weight).otherwise(0.0)
            return 1 / (1 + F.exp(-odds))

        scored = F.element_at(F.transform(F.array(signals), weigh), 1)
        return docs.select(*names, scored.alias(column))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 most_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks in ``toxic`` (0 or 1).

    Of more than ``most_rows`` labelled ids, those with the smallest hashes are
    taken.  An id labelled twice counts as toxic if one label says so.  Without
    labelled texts the built-in insults alone decide.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(
        id_col).agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64(id_col), id_col).limit(most_rows)
    labelled = materialize(docs.select(id_col, "text").join(F.broadcast(chosen), id_col)
                           .where("text is not null").select("text", "toxic"))
    lexicon = sorted({*INSULTS, *learned_words(labelled)})
    rows = labelled.select("toxic", *_signals(F.col("text"), lexicon)).limit(2 * most_rows).collect()
    if not rows:
        return ToxicityModel(dict.fromkeys(lexicon, 3.0), dict.fromkeys(PATTERNS, 2.0), 0.0, -2.0)
    place = {w: n for n, w in enumerate(lexicon)}
    fires = np.zeros((len(rows), len(lexicon) + len(PATTERNS)))
    for n, row in enumerate(rows):
        fires[n, [place[w] for w in row.hits]] = 1
        fires[n, len(lexicon):] = row[3:]
    share = np.array([len(r.hits) / (r.blanks + 20) for r in rows])
    chance = posterior_labels(fires, np.array([r.toxic for r in rows], float))
    weights = fit_linear(np.column_stack([fires, share]), chance).tolist()
    return ToxicityModel(dict(zip(lexicon, weights)), dict(zip(PATTERNS, weights[len(lexicon):])),
                         weights[-2], weights[-1])
