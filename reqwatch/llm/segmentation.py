"""Word segmentation of concatenated names with a unigram model (Norvig, "Natural Language Corpus Data", 2009).

Word counts stay in a DataFrame, so the vocabulary can be any size. Each name's substrings are joined against it, and
only the matching counts are passed to the Viterbi search.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.llm.text import or_empty

# Maximum length of a hostname label. Longer letter sequences are split into multiple names.
_MAX_NAME_LENGTH = 63
_MAX_WORD_LENGTH = 24
_ALPHABET_SIZE = 26


def extract_names(text: Column | str) -> Column:
    """Extract the lowercased letter sequences from ``text``."""
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(rf"\p{{L}}{{1,{_MAX_NAME_LENGTH}}}"), 0
    )


def count_words(df: DataFrame, text: Column | str) -> DataFrame:
    """Return each distinct ``word`` in the text column with its ``count``."""
    return (
        df.select(F.explode(extract_names(text)).alias("word")).groupBy("word").count()
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with its most probable segmentation as ``words``."""
    (total,) = word_counts.select(F.greatest(F.sum("count"), F.lit(2))).first()

    def substrings_from(start: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.lit(_MAX_WORD_LENGTH), F.length("name") - start + 1)
        )
        return F.transform(lengths, lambda length: F.substr("name", start, length))

    def segment_batch(name_batch: pa.Array, counts_batch: pa.Array) -> pa.Array:
        splits = [
            best_split(name, dict(counts), total)
            for name, counts in zip(name_batch.to_pylist(), counts_batch.to_pylist())
        ]
        return pa.array(splits, pa.list_(pa.string()))

    substrings = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), substrings_from))
    )
    matched_counts = F.map_from_entries(
        F.collect_list(F.when(F.col("count") > 0, F.struct("word", "count")))
    )
    return (
        names.select("name")
        .distinct()
        .withColumn("word", F.explode_outer(substrings))
        .join(word_counts, "word", "left")
        .groupBy("name")
        .agg(matched_counts.alias("known"))
        .select(
            "name",
            F.arrow_udf(segment_batch, "array<string>")("name", "known").alias("words"),
        )
    )


def word_cost(word: str, counts: Mapping[str, float], total: float) -> float:
    """Return the negative log probability of ``word``.

    An out-of-vocabulary word gets the probability of one occurrence times that of a random string of the same length.
    """
    if word in counts:
        return math.log(total / counts[word])
    return math.log(total) + len(word) * math.log(_ALPHABET_SIZE)


def best_split(name: str, counts: Mapping[str, float], total: float) -> list[str]:
    """Return the lowest-cost segmentation of ``name`` using the Viterbi algorithm.

    The best split of each prefix extends the best split of a shorter prefix by one word.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end], counts, total), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
