import random
import re

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from milepost.llm import queries
from milepost.llm.simhash import drop_near_duplicates, group_fingerprints, simhash
from tests.llm import corpus


def _reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _find_connected_components(fingerprints: list[int], radius: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, fingerprint in enumerate(fingerprints):
        for j in range(i):
            within_radius = (
                (fingerprint ^ fingerprints[j]) % 2**64
            ).bit_count() <= radius
            if within_radius and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, "a b c d", "a b c"]
    hashed_df = corpus.documents(spark, texts).select(
        "doc_id", simhash("text").alias("bits")
    )
    actual = [row["bits"] for row in corpus.listed(hashed_df)]
    assert [bits % 2**64 for bits in actual] == [
        _reference_simhash(text) for text in texts
    ]
    assert actual[-1] == spark.range(1).select(xxhash64(lit("a b c"))).first()[0]


@pytest.mark.parametrize(("radius", "cell_size"), [(0, 4096), (2, 4096), (3, 16)])
def test_tiled_grouping_matches_all_pairs_comparison(spark, radius, cell_size):
    rng = random.Random(radius)
    fingerprints = [0, -1] + [rng.getrandbits(64) - 2**63 for _ in range(5)]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(((rng.choice(fingerprints) + 2**63) ^ flip_mask) - 2**63)
    rng.shuffle(fingerprints)
    rows = [*enumerate(fingerprints), (9999, None), (None, 0)]
    hashed_df = spark.createDataFrame(rows, "doc_id LONG, fingerprint LONG")
    groups = corpus.listed(group_fingerprints(hashed_df, radius, cell_size))
    expected = [*_find_connected_components(fingerprints, radius), 9999, None]
    assert [row["component_id"] for row in groups] == expected


def test_sample_corpus_groups_match_brute_force(spark, sample_tables):
    documents = corpus.listed(queries.read_corpus(spark, sample_tables))
    fingerprints = [_reference_simhash(row["text"]) for row in documents]
    groups = corpus.listed(queries.simhash_groups(spark, sample_tables))
    assert [row["fingerprint"] for row in groups] == [
        f"{bits:016x}" for bits in fingerprints
    ]
    expected = [
        documents[root]["doc_id"]
        for root in _find_connected_components(fingerprints, 2)
    ]
    assert [row["component_id"] for row in groups] == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = corpus.generate_text(1, 20_000)
    short_text = corpus.generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (4, short_text),
        (4, short_text),
        (6, short_text.upper()),
    ]
    rows += [(7, None), (8, ""), (None, short_text), (None, short_text)]
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))
    deduplicated = corpus.listed(drop_near_duplicates(documents_df))
    assert [row["doc_id"] for row in deduplicated] == [3, 4, 7, None, None]
    assert list(
        deduplicated[0]
    ) == documents_df.columns and corpus.preserves_conflicting_columns(deduplicated)
    assert drop_near_duplicates(corpus.table(spark, [])).collect() == []
