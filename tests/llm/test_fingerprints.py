import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, repeat

from milepost.llm import fingerprints
from milepost.llm.fingerprints import (
    fingerprint,
    estimate_jaccard_similarity,
    with_fingerprint,
)
from tests.comparison import get_physical_plan
from tests.llm import corpus


def _reference_fingerprint(text: str | None) -> bytes:
    total = np.zeros(128, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digest = np.frombuffer(hashlib.sha512(paragraph.encode()).digest(), ">u4")
        total[:17] += [*digest, 1]
        total[17 + digest[0] % 111] += digest[1] | 1
    return total.astype(">u4").tobytes()


def _fingerprint_paragraphs(*paragraphs: str):
    return fingerprint(lit("\n".join(paragraphs)))


def test_edge_case_rows_match_reference_fingerprint(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, "again\n" * 3000, "a\r\nb"]
    rows = [(None, text, None) for text in texts * 2]
    result_df = with_fingerprint(
        corpus.with_conflicting_columns(corpus.table(spark, rows))
    )
    assert "Python" not in get_physical_plan(result_df)
    actual = corpus.listed(result_df)
    assert len(actual) == len(rows) and corpus.preserves_conflicting_columns(actual)
    assert all(
        row["fingerprint"] == _reference_fingerprint(row["text"]) for row in actual
    )
    assert with_fingerprint(corpus.table(spark, [])).collect() == []


def test_fingerprint_ignores_order_counts_duplicates_and_updates_incrementally(spark):
    checks = [
        _fingerprint_paragraphs("a", "b", "c")
        == _fingerprint_paragraphs("c", "", "a", "b"),
        _fingerprint_paragraphs("a", "b") != _fingerprint_paragraphs("a", "b", "b"),
        fingerprints.update_fingerprint(_fingerprint_paragraphs("a"), lit("b\nc"))
        == _fingerprint_paragraphs("a", "b", "c"),
        fingerprints.delete(_fingerprint_paragraphs("a", "b", "b"), lit("b"))
        == _fingerprint_paragraphs("b", "a"),
        fingerprints.delete(_fingerprint_paragraphs("a"), lit("a"))
        == _fingerprint_paragraphs(),
        fingerprints.update_fingerprint(
            fingerprints.delete(_fingerprint_paragraphs(), lit("a")), lit("a")
        )
        == _fingerprint_paragraphs(),
    ]
    assert all(spark.range(1).select(array(*checks)).first()[0])


def test_jaccard_estimate_matches_paragraph_overlap(spark):
    paragraphs = [corpus.generate_text(seed, 5) for seed in range(20)]
    candidates = [
        paragraphs[:10],
        paragraphs[1:11],
        paragraphs[5:15],
        paragraphs[10:],
        [],
    ]
    similarities = [
        estimate_jaccard_similarity(
            _fingerprint_paragraphs(*paragraphs[:10]),
            _fingerprint_paragraphs(*candidate),
        )
        for candidate in candidates
    ]
    *similarities, empty_similarity = (
        spark.range(1)
        .select(
            array(
                *similarities,
                estimate_jaccard_similarity(
                    _fingerprint_paragraphs(), _fingerprint_paragraphs()
                )
            )
        )
        .first()[0]
    )
    assert similarities == pytest.approx([1, 9 / 11, 5 / 15, 0, 0], abs=0.12)
    assert empty_similarity == 1


def test_jaccard_estimate_is_accurate_for_hundreds_of_paragraphs(spark):
    paragraphs = [corpus.generate_text(seed, 5) for seed in range(600)]
    candidates = [paragraphs[30:330], paragraphs[100:400], paragraphs[300:]]
    similarities = [
        estimate_jaccard_similarity(
            _fingerprint_paragraphs(*paragraphs[:300]),
            _fingerprint_paragraphs(*candidate),
        )
        for candidate in candidates
    ]
    similarities = spark.range(1).select(array(*similarities)).first()[0]
    assert similarities == pytest.approx([270 / 330, 200 / 400, 0], abs=0.1)


def test_heavily_repeated_paragraph_does_not_overflow_to_empty_fingerprint(spark):
    repeated_fingerprint = fingerprint(repeat(lit("again\n"), 2**16))
    result_df = spark.range(1).select(
        repeated_fingerprint != _fingerprint_paragraphs(),
        fingerprints.paragraph_count(repeated_fingerprint),
    )
    assert tuple(result_df.first()) == (True, 2**16)


def test_fingerprint_sums_are_independent_of_document_boundaries(spark):
    rows = [
        (1, "a\nb", "x"),
        (2, "c", "x"),
        (3, "c\nb", None),
        (4, "a", None),
        (5, None, None),
    ]
    documents_df = with_fingerprint(corpus.table(spark, rows))
    totals_df = fingerprints.sum_fingerprints(documents_df, ["source"])
    assert [row.fingerprint for row in totals_df.collect()] == [
        _reference_fingerprint("a\nb\nc")
    ] * 2
