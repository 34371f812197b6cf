import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.chunks import iter_chunks
from milepost.llm.tokens import Vocabulary, count_tokens
from tests.comparison import get_physical_plan
from tests.llm import corpus

_FRAGMENTS = [
    *" \n\t'sdmt1a!é٣\u00a0\u3000\x1c\x85",
    "re",
    "ll",
    "aaa",
    "<|endoftext|>",
    "<|end",
]
_TEXTS = st.text() | st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(_TEXTS, min_size=1, max_size=8))
def test_token_ids_and_counts_match_reference_tokenizer(vocabulary, library_ids, texts):
    encoded = pa.array([text.encode() for text in texts], pa.binary())
    expected = [library_ids(text) for text in texts]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in vocabulary.encode(encoded).to_pylist()
    ]
    assert actual == expected
    assert vocabulary.count(encoded).to_pylist() == [len(ids) for ids in expected]


def test_special_tokens_do_not_span_text_boundaries(vocabulary, library_ids):
    texts = ["a <|endof", "text|> b", "it'", "s"]
    counts = vocabulary.count(pa.array([text.encode() for text in texts]))
    assert counts.to_pylist() == [len(library_ids(text)) for text in texts]


def test_counts_edge_case_and_long_unspaced_texts_without_truncation(
    spark, vocabulary, library_ids
):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a" * 100_001,
        corpus.generate_text(0, 20_000).replace(" ", ""),
    ]
    documents_df = corpus.documents(spark, texts).withColumnRenamed(
        "source", "n_tokens"
    )
    counts = corpus.listed(
        count_tokens(corpus.with_conflicting_columns(documents_df), vocabulary)
    )
    assert [row["n_tokens"] for row in counts] == [
        len(library_ids(text)) for text in texts
    ]
    assert [row["n_bytes"] for row in counts] == [
        len((text or "").encode()) for text in texts
    ]
    assert all(row["over_limit"] == (row["n_tokens"] > 1024) for row in counts)
    assert corpus.preserves_conflicting_columns(counts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    documents_df = corpus.table(
        spark, [(1, "a b", None), (1, "a b", None), (None, "a", None)]
    )
    assert [
        row["n_tokens"] for row in corpus.listed(count_tokens(documents_df, vocabulary))
    ] == [2, 2, 1]
    assert count_tokens(corpus.table(spark, []), vocabulary).collect() == []


def test_sample_corpus_is_tokenized_once_without_shuffle(
    spark, sample_tables, library_ids
):
    counts_df = queries.token_counts(spark, sample_tables)
    documents = corpus.listed(queries.read_corpus(spark, sample_tables))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert get_physical_plan(counts_df).count("tokenize(") == 1
    expected = [len(library_ids(row["text"])) for row in documents]
    assert [row["n_tokens"] for row in corpus.listed(counts_df)] == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_chunks_cover_batch_and_isolate_oversized_text():
    texts = pa.array([b"ab", b"", b"cd", b"too long", b"e"])
    assert list(iter_chunks(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
