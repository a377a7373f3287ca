"""Rule-based quality filtering using per-document metrics and a failure bitmask.

Scanning the text is the expensive step, so it happens once: ``compute_quality_metrics`` measures each document and
sets one bit per failed rule. Policies and ablations are then bitwise operations on that small table. Several
thresholds follow Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_matches,
    let,
    map_shingles,
    or_empty,
    split_words,
)

# Failure condition for each rule. Order determines the bit positions in persisted metrics, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_letterless_words": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Changing the set requires a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def objections(self) -> Column:
        """Return ``failure_bits`` masked to the rules this policy enforces."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        return self.objections() == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "mostly_repeated_lines",
        "many_symbols",
        "odd_word_length",
        "many_letterless_words",
        "shouting",
    ),
)


def compute_quality_metrics(
    docs: DataFrame, passthrough_columns: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the ``passthrough_columns``, quality metrics and ``failure_bits`` for each row of ``docs``.

    Null or empty text has all-zero metrics and fails only ``too_few_words``. Duplicate rows and null ids get no
    special handling, and extra columns are ignored. Runs in O(n log n) for a text of n words, with no shuffle.
    """
    failure_bits = sum(
        F.when(F.expr(condition), RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    )
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    metrics = docs.select(
        *passthrough_columns, F.inline(F.array(_text_metrics(or_empty("text"))))
    )
    return metrics.withColumn("failure_bits", failure_bits.cast("long"))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return metrics.withColumns(
        {"kept": policy.accepts(), "policy_version": F.lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, preserving all columns regardless of their names."""
    return (
        compute_quality_metrics(docs, [F.struct("*").alias("document")])
        .filter(policy.accepts())
        .select("document.*")
    )


def compute_rule_ablations(
    metrics: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY),
) -> DataFrame:
    """Compute the marginal effect of each rule on each policy. Empty input returns no rows.

    ``decided_documents`` and ``decided_words`` count what would flip between accepted and rejected if the policy
    dropped the rule, or added it where it is not ``enforced``. All ``failed_documents`` fail the rules in
    ``always_with_bits``, and at least one fails each rule in ``ever_with_bits``.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        F.struct(*map(F.lit, (policy.version, policy.mask, rule, rule_bit)))
        for policy in policies
        for rule, rule_bit in RULE_BITS.items()
    ]
    failure_bits = F.col("failure_bits")
    policy_mask = F.col("mask")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_only_failure = (
        failure_bits.bitwiseAND(policy_mask.bitwiseOR(rule_bit)) == rule_bit
    )
    return (
        bitmask_counts.select(
            "*",
            F.inline(F.array(*policy_rule_pairs)).alias(
                "policy_version", "mask", "rule", "bit"
            ),
        )
        .groupBy(
            "policy_version",
            "rule",
            (policy_mask.bitwiseAND(rule_bit) != 0).alias("enforced"),
        )
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
                "failed_documents"
            ),
            F.sum(F.when(is_only_failure, F.col("documents")).otherwise(0)).alias(
                "decided_documents"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            F.bit_and(F.when(fails_rule, failure_bits)).alias("always_with_bits"),
            F.bit_or(F.when(fails_rule, failure_bits)).alias("ever_with_bits"),
        )
    )


def _text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
            "n_letterless_words": count_matches(
                text,
                rf"(?<![^{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])",
            ),
            "n_capitals": count_matches(text, r"\p{Lu}"),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent."""

    def find_duplicates(trigrams: Column) -> Column:
        def matches_neighbor(entry: Column, idx: Column) -> Column:
            return entry["phrase"].isin(
                F.get(trigrams, idx - 1)["phrase"], F.get(trigrams, idx + 1)["phrase"]
            )

        return F.filter(trigrams, matches_neighbor)

    trigrams = map_shingles(
        words,
        3,
        lambda trigram, start: F.struct(trigram.alias("phrase"), start.alias("start")),
    )
    starts = let(F.sort_array(trigrams), find_duplicates)["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )
