import random
import re

import duckdb
import pytest

from milepost.llm import queries
from milepost.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.comparison import assert_same_table
from tests.llm import corpus


def _reference_deduplicate(texts: list[str | None], window: int) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_indices)
        )
        seen.update(ngrams)
    return deduplicated


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_full_window_at_every_alignment_but_keeps_shorter_matches(spark):
    texts = []
    for case in range(31 * 31):
        passage = corpus.generate_text(case, 50)
        partial_match = passage.rpartition(" ")[0] + " c"
        texts += [
            f"{'a ' * (case // 31)}{passage}",
            f"{'b ' * (case % 31)}{passage}",
            partial_match,
        ]
    deduplicated = corpus.listed(
        remove_repeated_passages(corpus.documents(spark, texts))
    )
    assert [row["n_removed"] for row in deduplicated] == [0, 50, 0] * 31 * 31
    assert deduplicated[4]["removed"] == [{"start": 1, "end": 51}]


@pytest.mark.parametrize("window", [1, 12, 50])
def test_deduplication_of_overlapping_texts_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        corpus.generate_text(0, 300),
        " ".join(rng.choices("ab", k=300)),
        "x y z " * 60,
    ]
    for seed in range(1, 120):
        parts = [
            rng.choice(texts).split()[rng.randrange(80) :][: rng.randrange(30, 120)]
        ]
        parts += [
            corpus.generate_text(seed, rng.randrange(3)).split(),
            rng.choice(texts).split()[:70],
        ]
        texts.append(rng.choice([" ", "\n\t"]).join(sum(parts, []) * rng.randint(1, 2)))
    texts += corpus.EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    deduplicated = corpus.listed(
        remove_repeated_passages(corpus.documents(spark, texts), window)
    )
    assert [row["text"] for row in deduplicated] == _reference_deduplicate(
        texts, window
    )
    for row in deduplicated:
        assert row["n_words"] - row["n_removed"] == len(row["text"].encode().split())


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c"),
        (2, "p q r s"),
        (None, "a b c p q r"),
    ]
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))
    deduplicated = corpus.listed(remove_repeated_passages(documents_df, window=3))
    assert sorted(row["text"] for row in deduplicated) == [
        "a b c",
        "a b c",
        "a b c p q r",
        "p q r s",
        "x",
    ]
    assert corpus.preserves_conflicting_columns(deduplicated)
    assert remove_repeated_passages(corpus.table(spark, [])).collect() == []


def test_sample_corpus_passages_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(queries.repeated_passages(spark, sample_tables), expected)
