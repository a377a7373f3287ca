"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one guaranteed copy of every document, plus a sample for the
remaining 0.4. Each document has its own inclusion probability and is ranked by the odds of a uniform random value
divided by the odds of that probability. A predetermined number of the lowest ranks is selected. Sampling is
stratified by document length, so a fixed document count also gives a nearly fixed word count.

Sizes are word counts. A null source is treated as a separate source. Null or empty text has size 0 and gets no copies.
Random values are derived from the seed, id and text, so reruns are deterministic. Duplicate rows share a rank; if they
tie at the sample cutoff, only enough of them to reach the sample size are selected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.functions.numbers import or_zero
from reqwatch.llm.text import WORD_PATTERN, count_matches
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.operators.running import (
    RANGE_BLOCK_COLUMNS,
    in_even_blocks,
    with_preceding_aggregates,
)
from reqwatch.sources.scratch import materialize

_STRATUM_KEYS = ["source_key", "size_class"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for the mix.

    ``weights`` is either a mapping by source name, where unlisted sources get zero weight, or a sequence cycled
    over the sources in code-point order, nulls last. A budget of ``total_share`` times the total word count is
    split by weight, and no source is repeated more than ``max_copies`` times. Sampling favors documents longer
    than ``substantial_words`` words over short fragments.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    total_share: float = 1.5
    max_copies: int = 2
    substantial_words: int = 256
    seed: int = 42


def allocate_copies(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, the source's ``target`` and ``copies`` for each row of ``docs``.

    ``chance`` is the row's inclusion probability for the sampled copy. Extra columns are ignored, and empty input
    returns no rows.
    """
    sized = materialize(_with_sizes(docs, F.col("doc_id"), config), "sizes")
    allocated = _with_copies(sized, _build_sampling_plan(sized, config), config)
    return allocated.select(
        "doc_id", "size", "source_size", "target", "copies", "chance"
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of ``docs`` once per allocated copy, preserving all columns regardless of their names."""
    sized = _with_sizes(docs, F.struct("*").alias("document"), config)
    allocated = _with_copies(
        sized,
        _build_sampling_plan(materialize(sized.drop("document"), "sizes"), config),
        config,
    )
    return allocated.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _with_sizes(
    docs: DataFrame, passthrough_column: Column, config: MixConfig
) -> DataFrame:
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    sized = docs.select(
        passthrough_column,
        _source_key(F.col("source")).alias("source_key"),
        ((random_bits + 0.5) / 2.0**52).alias("draw"),
        # The generator blocks predicate pushdown, so null checks from later joins do not recompute the word count.
        F.explode(F.array(count_matches("text", WORD_PATTERN))).alias("size"),
    )
    return sized.withColumn("size_class", F.floor(2 * F.log2(F.col("size") + 1)))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source sort order, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))


def _length_weight(config: MixConfig) -> Column:
    return F.col("size") / (F.col("size") + config.substantial_words)


def _inclusion_probability(length_weight: Column) -> Column:
    """Adjust the source's sampling ``fraction`` for length, staying in (0, 1) and keeping the expected word count."""
    fraction = F.col("fraction")
    return fraction + fraction * (1 - fraction) * (
        length_weight - F.col("mean_preference")
    )


def _with_rank(sized: DataFrame, strata: DataFrame, config: MixConfig) -> DataFrame:
    draw, probability = F.col("draw"), F.col("chance")
    return (
        sized.join(broadcast_if_small(strata), _STRATUM_KEYS)
        .withColumn("chance", _inclusion_probability(_length_weight(config)))
        .withColumn(
            "rank", F.try_divide(draw * (1 - probability), (1 - draw) * probability)
        )
    )


def _with_copies(sized: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    ranked = _with_rank(sized, plan, config).withColumn(
        "is_sampled", F.col("rank") <= F.col("cutoff")
    )
    if not plan.where(F.col("surplus") > 0).isEmpty():
        is_tied = F.coalesce(
            (F.col("surplus") > 0) & (F.col("rank") == F.col("cutoff")), F.lit(False)
        )
        ranked = ranked.where(~is_tied).unionByName(
            _drop_surplus_ties(ranked.where(is_tied))
        )
    copies = F.col("certain") + F.when(F.col("is_sampled"), 1).otherwise(0)
    return ranked.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))


def _drop_surplus_ties(tied: DataFrame) -> DataFrame:
    """Mark the ``surplus`` rows tied at each cutoff as unsampled. Numbering is blockwise, as many rows may tie."""
    tiebreakers = {
        "content": F.xxhash64(F.struct("*").cast("string")),
        "arrival": F.monotonically_increasing_id(),
    }
    materialized = materialize(
        tied.withColumns({**tiebreakers, "one": F.lit(1)}), "ties"
    )
    blocks = in_even_blocks(materialized, [*_STRATUM_KEYS, *tiebreakers])
    numbered = with_preceding_aggregates(
        blocks,
        _STRATUM_KEYS,
        list(tiebreakers),
        RANGE_BLOCK_COLUMNS,
        sums={"place": "one"},
    )
    return numbered.withColumn("is_sampled", F.col("place") >= F.col("surplus")).select(
        tied.columns
    )


def _build_sampling_plan(sized: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row of sampling parameters per stratum, so each document's copies can be computed independently."""
    strata = sized.groupBy(*_STRATUM_KEYS).agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        # Sum as decimals so the result does not depend on row order.
        F.sum((F.col("size") * _length_weight(config)).cast("decimal(28,9)")).alias(
            "preferred_words"
        ),
    )
    strata = materialize(strata, "strata")
    sources = strata.groupBy("source_key").agg(
        F.sum("words").alias("source_size"),
        or_zero(
            F.try_divide(F.sum("preferred_words").cast("double"), F.sum("words"))
        ).alias("mean_preference"),
    )
    targets = _with_targets(
        materialize(_with_weights(sources, config.weights), "sources"), config
    )
    sampling_rate = or_zero(F.try_divide("target", "source_size"))
    mean_length_weight = or_zero(
        F.try_divide(F.col("preferred_words").cast("double"), "words")
    )
    stratum_targets = (
        strata.join(targets, "source_key")
        .withColumns(
            {
                "certain": F.floor(sampling_rate),
                "fraction": sampling_rate - F.floor(sampling_rate),
            }
        )
        .withColumn(
            "expected_words",
            F.col("words") * _inclusion_probability(mean_length_weight),
        )
        .drop("preferred_words")
    )
    schema = f"{stratum_targets.schema.toDDL()}, sample_size long"
    strata = materialize(
        stratum_targets.groupBy("source_key").applyInPandas(_with_sample_sizes, schema),
        "sample-sizes",
    )
    cutoffs = _compute_cutoffs(
        _with_rank(sized, strata.where(F.col("sample_size") > 0), config)
    )
    return materialize(strata.join(cutoffs, _STRATUM_KEYS, "left"), "mix-plan")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source_key") == _source_key(F.lit(name)), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    blocks = in_even_blocks(sources.withColumn("one", F.lit(1)), ["source_key"])
    numbered = with_preceding_aggregates(
        blocks, [], ["source_key"], RANGE_BLOCK_COLUMNS, sums={"place": "one"}
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add target word counts by water-filling, redistributing the excess of capped sources to the others by weight."""
    max_words = F.col("source_size") * float(config.max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * config.total_share - or_zero(
            F.sum(F.when(is_capped, max_words))
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight.cast("decimal(28,12)"))).cast(
            "double"
        )
        (next_words_per_weight,) = sources.select(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_sample_sizes(strata: pd.DataFrame) -> pd.DataFrame:
    """Round a source's sample sizes to whole documents, carrying rounding error from longer to shorter size classes."""
    strata = strata.sort_values("size_class", ascending=False)
    residual_words, sample_sizes = 0.0, []
    for n_docs, n_words, expected_words in zip(
        strata["documents"], strata["words"], strata["expected_words"]
    ):
        residual_words += expected_words
        sample_sizes.append(
            min(n_docs, max(0, round(residual_words * n_docs / n_words)))
            if n_words
            else 0
        )
        residual_words -= sample_sizes[-1] * n_words / n_docs
    return strata.assign(sample_size=sample_sizes)


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """Compute each stratum's ``cutoff`` (its ``sample_size``-th lowest rank) and the ``surplus`` of rows tied at it.

    A histogram locates the bin containing the cutoff, and only that bin is sorted. For a stratum of n documents, a
    task processes about sqrt(n) rows.
    """
    binned = ranked.withColumn(
        "bin", F.floor(F.col("rank") / (1 + F.col("rank")) * F.sqrt("documents"))
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    preceding_count = F.sum("count").over(stratum_window.orderBy("bin")) - F.col(
        "count"
    )
    cutoff_bins = (
        binned.groupBy(*_STRATUM_KEYS, "sample_size", "bin")
        .count()
        .withColumn("missing", F.col("sample_size") - preceding_count)
        .where(F.col("missing").between(1, F.col("count")))
        .select(*_STRATUM_KEYS, "bin", "missing")
    )
    return (
        binned.join(
            broadcast_if_small(materialize(cutoff_bins, "last-bins")),
            [*_STRATUM_KEYS, "bin"],
        )
        .groupBy(*_STRATUM_KEYS, "missing", "rank")
        .count()
        .withColumn(
            "surplus",
            F.sum("count").over(stratum_window.orderBy("rank")) - F.col("missing"),
        )
        .where(F.col("surplus").between(0, F.col("count") - 1))
        .select(*_STRATUM_KEYS, F.col("rank").alias("cutoff"), "surplus")
    )
