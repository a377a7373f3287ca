"""Test quality metrics against a Python reference, and check the filtering policies."""

from collections import Counter

from reqwatch.llm import plans, quality
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.rows import records, collect_sorted_tuples
from tests.support import physical_plan


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(spark, corpus):
    data_dir, rows = corpus
    verdicts_df = plans.quality_verdicts(spark, data_dir)
    assert collect_sorted_tuples(
        verdicts_df, *verdicts_df.columns[:7]
    ) == sort_nulls_first(
        (row["doc_id"], *expected_quality_metrics(row["text"])) for row in rows
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_sets_its_own_failure_bit(spark):
    words = split_words(generate_text(0, 100))
    failing_texts = {
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:34]),
        "mostly_repeated_lines": "\n".join([" ".join(words), *["Menu"] * 4]),
        "many_symbols": " ".join(words) + "#" * 11,
        "odd_word_length": " ".join(word * 2 for word in words),
        "many_letterless_words": " ".join(
            words + [str(number) for number in range(26)]
        ),
        "shouting": " ".join(words).upper(),
    }
    boundary_texts = [
        " ".join(words[:50]),
        " ".join(words[:99] + words[:33]),
        " ".join(words) + "#" * 10,
    ]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(
            spark, make_document_rows([*failing_texts.values(), *boundary_texts])
        )
    )
    assert failing_texts.keys() == quality.RULE_BITS.keys()
    assert [
        bits for _, bits in collect_sorted_tuples(metrics_df, "doc_id", "failure_bits")
    ] == [*quality.RULE_BITS.values(), 0, 0, 0]


def test_current_policy_agrees_with_labels(spark, large_dir):
    labeled_df = plans.quality_verdicts(spark, large_dir).join(
        plans.read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(labeled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_ablations_match_toggling_each_rule(spark, corpus):
    metrics_df = quality.compute_quality_metrics(
        plans.read_table(spark, corpus[0], "documents")
    )
    metric_rows = collect_sorted_tuples(metrics_df, "failure_bits", "n_words")
    masks = {
        policy.version: policy.mask
        for policy in (quality.BASE_POLICY, quality.CURRENT_POLICY)
    }
    ablations = records(quality.compute_rule_ablations(metrics_df))
    assert len(ablations) == (len(masks) * len(quality.RULES) if metric_rows else 0)
    for row in ablations:
        mask, rule_bit = masks[row["policy_version"]], quality.RULE_BITS[row["rule"]]
        affected_sizes = [
            n_words
            for bits, n_words in metric_rows
            if bool(bits & mask) != bool(bits & (mask ^ rule_bit))
        ]
        failures = [bits for bits, _ in metric_rows if bits & rule_bit]
        assert (row["decided_documents"], row["decided_words"]) == (
            len(affected_sizes),
            sum(affected_sizes),
        )
        assert (row["enforced"], row["failed_documents"]) == (
            bool(mask & rule_bit),
            len(failures),
        )
        assert all(
            bits | row["always_with_bits"] == bits == bits & row["ever_with_bits"]
            for bits in failures
        )


def test_filter_computes_metrics_once_without_shuffle_or_python_udf(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents()).checkpoint()
    plan = physical_plan(quality.drop_rejected(docs_df))
    assert plan.count("sort_array") == 1
    assert not [
        operator for operator in ("Exchange", "Python", "Arrow") if operator in plan
    ]
