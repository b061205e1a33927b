"""URLs judged by host and path rules, and by a character language model beyond them.

Two variable-order Markov models count the characters of URLs that rules allow
and block.  Every run of five characters gets the difference of both models'
log-likelihoods for its last character, smoothed from long contexts to short
ones.  A URL's score is the mean over its characters; the threshold is where
allowed and blocked URLs that the models haven't counted are told apart best.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

RUN = 5               # a character and the four before it
SMOOTHING = 2.0       # how many observations a shorter context's estimate counts for
ALPHABET = 256
START = "\x02"        # stands before the first character
CALIBRATION = 8       # one URL in so many sets the threshold and isn't counted by the models
COMMON = 10_000       # runs that are at least one in so many characters are joined by broadcast
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows with ``host`` and ``path`` get the longest fitting ``rule`` and its ``rule_verdict``, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) \
            & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return rows.withColumns({"rule": name, "rule_verdict": verdict})


def scored_text(url: Column) -> Column:
    """What the language models read: host, path, query and fragment, or all of a URL without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.when(url.contains("://"), F.concat(host_of(url), rest)).otherwise(url), F.lit(""))


def _runs(text: Column) -> Column:
    """Each character of a text with the ones before it, in time linear in its length."""
    padded = F.concat(F.lit(START * (RUN - 1)), text)
    return F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{RUN}}}))."), 1)


def run_scores(runs: DataFrame) -> DataFrame:
    """(run, gain): log-likelihood ratio of the last character of each run.

    ``runs`` has each distinct run with the number of times it is in ``allowed``
    and in ``blocked`` URLs.
    """
    orders = F.explode(F.sequence(F.lit(1), F.lit(RUN))).alias("size")
    parts = runs.select("run", "allowed", "blocked", orders).withColumn(
        "tail", F.expr("right(run, size)")).withColumn("context", F.expr("left(tail, size - 1)"))
    sums = [F.sum(c).alias(c) for c in ("allowed", "blocked")]
    tails = materialize(parts.groupBy("size", "tail", "context").agg(*sums))
    contexts = tails.groupBy("size", "context").agg(
        F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
    counted = tails.join(contexts, ["size", "context"]).drop("context")
    levels = parts.select("run", "size", "tail").join(counted, ["size", "tail"]).groupBy("run").agg(
        F.array_sort(F.collect_list(F.struct(
            "size", "allowed", "all_allowed", "blocked", "all_blocked"))).alias("levels"))

    def smooth(kind):
        return F.aggregate("levels", F.lit(1.0 / ALPHABET), lambda shorter, x: (
            x[kind] + SMOOTHING * shorter) / (x[f"all_{kind}"] + SMOOTHING))

    return levels.select("run", (F.log(smooth("allowed")) - F.log(smooth("blocked"))).alias("gain"))


def best_threshold(scores: list[tuple[float, int, int]]) -> float:
    """The cut that best splits (score, allowed, blocked) counts, both classes weighing the same."""
    allowed, blocked = (sum(s[n] for s in scores) for n in (1, 2))
    if not allowed or not blocked:
        return 0.0
    best, cut, lost, caught = -1.0, 0.0, 0, 0
    scores = sorted(scores)
    for n, (score, good, bad) in enumerate(scores):
        lost, caught = lost + good, caught + bad
        right = (allowed - lost) / allowed + caught / blocked
        if right > best:
            following = scores[n + 1][0] if n + 1 < len(scores) else score + 0.02
            best, cut = right, (score + following) / 2
    return cut


def mean_gains(cut: DataFrame, gains: DataFrame) -> DataFrame:
    """(url_key, score): the mean gain of the runs of each URL.

    Common runs would fill single tasks of a join.  At most ``COMMON`` runs can
    be that common, so they are broadcast, and only the others are shuffled.
    """
    least = gains.agg(F.sum("n") / COMMON).first()[0] or 0.0
    common = gains.where(F.col("n") >= least).select("run", "gain")
    known = cut.join(F.broadcast(common), "run", "left").select("url_key", "run", "gain")
    rare = known.where("gain is null").select("url_key", "run").join(
        gains.where(F.col("n") < least).select("run", "gain"), "run")
    return known.where("gain is not null").select("url_key", "gain").unionByName(
        rare.select("url_key", "gain")).groupBy("url_key").agg(F.avg("gain").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id") -> DataFrame:
    """(id, host, path, rule, score, verdict) for every row of ``pages``.

    The longest fitting rule decides; else the language models do, by ``score``,
    which covers the whole URL with query and fragment.  URLs that are null or
    lack ``://`` have an empty host and path.  Empty URLs score 0, which is
    compared with the threshold like any other.  Repeated rows stay.
    """
    text = scored_text(F.col("url"))
    rows = pages.select(F.col(id_col), host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"), text.alias("text"))
    rows = apply_rules(rows, rules).withColumn("url_key", F.sha2("text", 256))
    urls = materialize(rows.groupBy("url_key").agg(
        F.first("text").alias("text"),
        F.count_if(F.col("rule_verdict") == "allow").alias("allowed"),
        F.count_if(F.col("rule_verdict") == "block").alias("blocked")))
    calibrates = F.crc32("url_key") % CALIBRATION == 0
    counted = [F.when(calibrates, 0).otherwise(F.col(c)).alias(c) for c in ("allowed", "blocked")]
    cut = materialize(urls.select("url_key", *counted, F.explode(_runs(F.col("text"))).alias("run")))
    runs = materialize(cut.groupBy("run").agg(
        F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"), F.count("*").alias("n")))
    gains = materialize(run_scores(runs).join(runs.select("run", "n"), "run"))
    scored = materialize(mean_gains(cut, gains))
    # Scores lie within a few units of 0: hundredths give a short histogram at any size.
    steps = scored.join(urls.where(calibrates & (F.col("allowed") + F.col("blocked") > 0)), "url_key") \
        .groupBy(F.round("score", 2).alias("step")).agg(F.sum("allowed"), F.sum("blocked")).collect()
    cut_at = best_threshold([tuple(r) for r in steps])
    score = F.coalesce("score", F.lit(0.0))
    return rows.join(scored, "url_key", "left").select(
        id_col, "host", "path", "rule", score.alias("score"),
        F.coalesce("rule_verdict", F.when(score >= cut_at, "allow").otherwise("block"))
        .alias("verdict"))
