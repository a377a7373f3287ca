"""Tests for URL rules, word segmentation and the URL classifier. All URLs are synthetic."""

import math
from itertools import combinations
from random import Random

import pytest

from reqwatch.llm import plans
from reqwatch.llm.segmentation import best_split, segment_names, word_cost
from reqwatch.llm.url_filter import classify_urls
from tests.llm.corpus import PAGE, with_conflicting_columns
from tests.rows import make_df, collect_sorted_tuples

SUSPICIOUS_WORDS = "lucky spins bonus cash wager slots".split()
BENIGN_WORDS = "garden library school recipe weather museum".split()
NEUTRAL_WORDS = "best online daily world hub roads adulthood".split()

# Maps each URL to its expected (host, path, rule, verdict).
URL_CASES = {
    "https://A.Example.ORG/es/1?x=/": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "://com/de/http://a.org/": ("com", "/de/http://a.org/", "com/de/", "block"),
    "http://telecom/de/\nÉ": ("telecom", "/de/\nÉ", None, "allow"),
    "http://ÉCOLE.net#/": ("École.net", "", None, "allow"),
    "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "http://bestonlinecasino.test/": ("bestonlinecasino.test", "/", None, "block"),
    "http://adulthoodroads.test/": ("adulthoodroads.test", "/", None, "allow"),
    "http://a.test/" + "z" * 9000: ("a.test", "/" + "z" * 9000, None, "allow"),
    **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow")),
}


@pytest.fixture(scope="module")
def word_counts(spark):
    return spark.createDataFrame(
        [(word, 1000) for word in SUSPICIOUS_WORDS + BENIGN_WORDS + NEUTRAL_WORDS],
        "word string, count long",
    )


def test_applies_longest_matching_rule_and_falls_back_to_classifier(spark, word_counts):
    rows = [{"page_id": i or None, "url": url} for i, url in enumerate(URL_CASES)]
    classified_df = classify_urls(
        with_conflicting_columns(make_df(spark, rows * 2, PAGE)),
        word_counts,
        plans.URL_RULES,
    )
    expected = [
        (i or None, *outcome)
        for i, outcome in enumerate(URL_CASES.values())
        for _ in range(2)
    ]
    assert collect_sorted_tuples(classified_df.drop("block_log_odds")) == expected


def test_classifier_blocks_only_hyphenated_sample_hosts(spark, sample_dir):
    verdicts = collect_sorted_tuples(
        plans.url_verdicts(spark, sample_dir), "host", "rule", "verdict"
    )
    assert len(verdicts) == plans.read_table(spark, sample_dir, "pages").count()
    outcomes = {
        ("-" in host, verdict) for host, rule, verdict in verdicts if rule is None
    }
    assert outcomes == {(True, "block"), (False, "allow")}


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    make_df(spark, [], PAGE).write.parquet(f"{tmp_path}/pages.parquet")
    assert plans.url_verdicts(spark, tmp_path).collect() == []


def test_classifies_unseen_hosts_by_segmented_words(spark, word_counts):
    rng, labels = Random(9), {}
    while len(labels) < 500:
        topic_words = rng.choice([SUSPICIOUS_WORDS, BENIGN_WORDS, BENIGN_WORDS])
        host_words = rng.sample(
            [rng.choice(topic_words), *rng.sample(NEUTRAL_WORDS, 2)], 3
        )
        labels[f"https://{''.join(host_words)}.example/{rng.choice(NEUTRAL_WORDS)}"] = (
            topic_words is SUSPICIOUS_WORDS
        )
    urls = list(labels)
    train_df = spark.createDataFrame(
        [(url, labels[url]) for url in urls[200:]], "url string, blocked boolean"
    )
    holdout_df = make_df(
        spark,
        ({"page_id": page_id, "url": url} for page_id, url in enumerate(urls[:200])),
        PAGE,
    )
    verdicts = collect_sorted_tuples(
        classify_urls(holdout_df, word_counts, labelled=train_df), "page_id", "verdict"
    )
    assert (
        sum(
            labels[urls[page_id]] == (verdict == "block")
            for page_id, verdict in verdicts
        )
        >= 195
    )


def test_segments_names_into_known_words_and_unknown_tokens(spark, word_counts):
    names_df = spark.createDataFrame(
        [("bestluckyspins",), ("qzxgardenhub",), ("q",), ("",), ("q",)], "name string"
    )
    expected = {
        "bestluckyspins": ["best", "lucky", "spins"],
        "qzxgardenhub": ["qzx", "garden", "hub"],
        "q": ["q"],
    }
    assert dict(
        collect_sorted_tuples(segment_names(names_df, word_counts))
    ) == expected | {"": []}


def test_viterbi_finds_minimum_cost_segmentation():
    rng = Random(1)
    counts = {
        "".join(rng.choices("abc", k=1 + size % 4)): rng.randrange(1, 500)
        for size in range(12)
    }

    def total_cost(words):
        return sum(word_cost(word, counts, 5000) for word in words)

    for _ in range(50):
        name = "".join(rng.choices("abcd", k=8))
        all_splits = (
            (0, *inner, 8)
            for size in range(8)
            for inner in combinations(range(1, 8), size)
        )
        min_cost = min(
            total_cost(name[start:end] for start, end in zip(bounds, bounds[1:]))
            for bounds in all_splits
        )
        words = best_split(name, counts, 5000)
        assert "".join(words) == name and math.isclose(total_cost(words), min_cost)
