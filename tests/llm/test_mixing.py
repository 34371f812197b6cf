from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from milepost.llm.mixing import choose_exponent, mix_sources
from tests.llm import corpus

_SIZES = {100: 2, 1000: 1, 50_000: 1}
_TOTAL = 51_200


def _expected_weights(exponent: float) -> np.ndarray:
    powers = np.array([100, 100, 1000, 50_000]) ** exponent
    return powers / powers.sum()


def test_exponent_reaches_target_entropy_when_repetition_limit_allows():
    weights = _expected_weights(choose_exponent(_SIZES, _TOTAL, 0.8, 1000))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(4))


def test_exponent_is_bounded_by_repetition_limit():
    weights = _expected_weights(choose_exponent(_SIZES, _TOTAL, 0.8, 4))
    assert weights[0] * _TOTAL / 100 == pytest.approx(4)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert (
        choose_exponent(_SIZES, _TOTAL, 0.01, 4)
        == choose_exponent({7: 3}, 21, 1.0, 1)
        == 1
    )


def test_rejects_budget_exceeding_repetition_limit():
    with pytest.raises(ValueError, match="passes"):
        choose_exponent(_SIZES, 5 * _TOTAL, 0.8, 4)


def test_sampling_meets_source_quotas_evenly_and_deterministically(spark):
    sources = ["hot"] * 3000 + ["warm"] * 600 + [None] * 300
    rows = [
        (doc_id, "x" * (1 + doc_id % 40), source)
        for doc_id, source in enumerate(sources)
    ]

    def collect_mixed_rows(documents_df, seed=0):
        mixed_df = mix_sources(documents_df, length("text"), budget=45_000, seed=seed)
        return sorted(
            corpus.listed(mixed_df), key=lambda row: (row["doc_id"], row["epoch"])
        )

    mixed_rows = collect_mixed_rows(corpus.table(spark, rows))
    weights = {row["source"]: row["source_weight"] for row in mixed_rows}
    assert sum(weights.values()) == pytest.approx(1)
    sample_counts = Counter(row["doc_id"] for row in mixed_rows)
    for source, weight in weights.items():
        sampled_rows = [row for row in mixed_rows if row["source"] == source]
        assert (
            abs(sum(len(row["text"]) for row in sampled_rows) - weight * 45_000) <= 20.5
        )
        counts = [
            sample_counts[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) == 1
        assert (
            len({row["block_order"] for row in sampled_rows}) < len(sampled_rows) / 10
        )
    assert (
        collect_mixed_rows(corpus.table(spark, rows[::-1]).repartition(2)) == mixed_rows
    )
    assert {
        row["doc_id"] for row in collect_mixed_rows(corpus.table(spark, rows), seed=1)
    } != set(sample_counts)


def test_edge_case_rows_pass_through_when_sources_are_balanced(spark):
    rows = [
        (1, "ab", "a"),
        (1, "ab", "a"),
        (2, None, "a"),
        (None, "abcd", None),
        (3, "", "empty"),
    ]
    documents_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows)
    ).withColumn("epoch", lit("old"))
    mixed_rows = corpus.listed(mix_sources(documents_df, length("text")))
    assert [(row["doc_id"], row["epoch"]) for row in mixed_rows] == [
        (1, 0),
        (1, 0),
        (2, 0),
        (None, 0),
    ]
    assert corpus.preserves_conflicting_columns(mixed_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(corpus.table(spark, []), length("text"), budget=10).collect() == []
    )
