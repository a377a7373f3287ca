"""Classify URLs with rules, falling back to naive Bayes over host and path tokens.

Host names concatenate words, so they are segmented first. The classifier is trained on labelled URLs. Without labels,
it uses weak supervision: URLs whose host contains a seed word are labelled as blocked, and all others as allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.functions.numbers import or_zero
from reqwatch.llm.segmentation import count_words, extract_names, segment_names
from reqwatch.llm.text import lower_ascii, or_empty
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.sources.scratch import materialize

# Host keywords for gambling, adult content, drug and loan spam, piracy and advertising.
SEED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "payday", "pills", "spam", "viagra"),
    *("keygen", "warez"),
    *("ads", "adserver"),
)

# Minimum relative frequency for seed words, in case they are missing from the corpus.
_SEED_FREQUENCY = 1e-5
# Pseudo-count per class, distributed by pooled token frequency so that a class without examples gives neutral weights.
_SMOOTHING_TOKENS = 1.0


class Rule(NamedTuple):
    """A ``verdict`` that applies to a host and its subdomains, for paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


class Classifier(NamedTuple):
    """Naive Bayes model: block log odds are ``prior`` plus the ``weight`` of each URL token (``field``, ``word``)."""

    prior: float
    weights: DataFrame


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    labelled: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_log_odds`` for each row of ``pages``.

    The longest matching rule applies, with ties going to block rules. Unmatched URLs fall back to a classifier trained
    on ``labelled`` (``url``, ``blocked``) if given, otherwise on the pages and ``seed_words``. ``word_counts`` is used
    for word segmentation.

    A URL that is null or lacks ``://`` has an empty host and path and is classified by the prior. Duplicate rows are
    each classified but count once in training. Extra columns are ignored, and empty input returns no rows.
    """
    urls = materialize(pages.select("page_id", *_url_parts()), "urls")
    all_urls = (
        urls
        if labelled is None
        else urls.drop("page_id").unionByName(labelled.select(*_url_parts()))
    )
    tokens = materialize(
        tokenize_urls(all_urls, _with_seeds(word_counts, seed_words)), "url-tokens"
    )
    if labelled is None:
        is_seed = (F.col("field") == "host") & F.col("word").isin(*seed_words)
        labels = tokens.groupBy("url_key").agg(F.bool_or(is_seed).alias("blocked"))
    else:
        labels = (
            labelled.select("blocked", *_url_parts())
            .select("url_key", "blocked")
            .dropna()
            .distinct()
        )
    classifier = train_classifier(tokens, materialize(labels, "url-labels"))

    weighted_tokens = tokens.join(
        broadcast_if_small(classifier.weights), ["field", "word"]
    )
    evidence = materialize(
        weighted_tokens.groupBy("url_key").agg(F.sum("weight").alias("evidence")),
        "url-evidence",
    )
    log_odds = classifier.prior + or_zero(F.col("evidence"))
    return (
        urls.join(evidence, "url_key", "left")
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("fitting.rule").alias("rule"),
            F.coalesce(
                "fitting.verdict", F.when(log_odds > 0, "block").otherwise("allow")
            ).alias("verdict"),
            log_odds.alias("block_log_odds"),
        )
    )


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count words across all pages for ``classify_urls``, after stripping HTML tags and entities."""
    return count_words(pages, F.regexp_replace("html", r"<[^<>]*+>|&#?\w++;", " "))


def tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return a row (``url_key``, ``field``, ``word``) per word in the ``host`` and ``path`` of each distinct URL."""
    fields = (
        urls.select("url_key", "host", "path")
        .distinct()
        .unpivot("url_key", ["host", "path"], "field", "text")
    )
    names = materialize(
        fields.select(
            "url_key", "field", F.explode(extract_names("text")).alias("name")
        ),
        "url-names",
    )
    segmented = materialize(
        segment_names(names, word_counts).select(
            "name", F.explode("words").alias("word")
        ),
        "name-words",
    )
    return names.join(broadcast_if_small(segmented), "name").select(
        "url_key", "field", "word"
    )


def train_classifier(tokens: DataFrame, labels: DataFrame) -> Classifier:
    """Train multinomial naive Bayes on the ``tokens`` of all URLs in ``labels`` (``url_key``, ``blocked``)."""
    class_counts = [
        F.count_if("blocked").alias("in_blocked"),
        F.count_if(~F.col("blocked")).alias("in_allowed"),
    ]
    counts = materialize(
        tokens.join(labels, "url_key").groupBy("field", "word").agg(*class_counts),
        "token-counts",
    )
    totals = counts.select(
        *(or_zero(F.sum(name)).alias(name) for name in ("in_blocked", "in_allowed"))
    ).first()
    pooled_frequency = (F.col("in_blocked") + F.col("in_allowed")) / max(1, sum(totals))

    def log_likelihood(name: str) -> Column:
        return F.log(
            (F.col(name) + _SMOOTHING_TOKENS * pooled_frequency)
            / (totals[name] + _SMOOTHING_TOKENS)
        )

    n_blocked, n_allowed = labels.select(*class_counts).first()
    weight = log_likelihood("in_blocked") - log_likelihood("in_allowed")
    return Classifier(
        math.log((n_blocked + 1) / (n_allowed + 1)),
        counts.select("field", "word", weight.alias("weight")),
    )


def _url_parts() -> list[Column]:
    host, path = (
        F.regexp_extract(or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = lower_ascii(host)
    return [
        host.alias("host"),
        path.alias("path"),
        F.unhex(F.md5(F.concat(host, path))).alias("url_key"),
    ]


def _with_seeds(word_counts: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    word_counts = materialize(word_counts.select("word", "count"), "word-counts")
    min_count = word_counts.select(
        F.greatest(F.sum("count") * _SEED_FREQUENCY, F.lit(1))
        .cast("long")
        .alias("count")
    )
    seeds = min_count.select(
        F.explode(F.lit(list(seed_words)).cast("array<string>")).alias("word"), "count"
    )
    is_seed = F.col("word").isin(*seed_words)
    seed_counts = (
        word_counts.filter(is_seed)
        .unionByName(seeds)
        .groupBy("word")
        .agg(F.max("count").alias("count"))
    )
    return word_counts.filter(~is_seed).unionByName(seed_counts)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
