import struct
from collections import Counter
from contextlib import ExitStack

import pytest

import corpus_pipeline
from milepost.llm.pseudonyms import pseudonymize
from milepost.llm.queries import read_corpus
from milepost.scratch import materialize
from tests import builders
from tests.llm import corpus


def _collect_stage_outputs(spark, df, data_dir) -> list[list[dict]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir))
        results.append(corpus.listed(df))
    return results


def test_every_stage_transforms_sample_corpus(spark, sample_tables, library_ids):
    documents_df = read_corpus(spark, sample_tables)
    filtered, deduplicated, pseudonymized, mixed, packed = _collect_stage_outputs(
        spark, documents_df, sample_tables
    )
    assert all(
        list(rows[0]) == documents_df.columns
        for rows in (filtered, deduplicated, pseudonymized, mixed)
    )

    # Some low-quality documents are labelled toxic even though none of their original text remains.
    labels = (
        read_corpus(spark, sample_tables, "labels")
        .where("quality = 1 OR toxic = 0")
        .collect()
    )
    retained_ids = {row["doc_id"] for row in filtered}
    assert sum(
        (row["doc_id"] in retained_ids) == row["toxic"] for row in labels
    ) < 0.02 * len(labels)
    assert (
        len({row["text"] for row in deduplicated}) == len(deduplicated) < len(filtered)
    )
    assert [row["doc_id"] for row in pseudonymized] == [
        row["doc_id"] for row in deduplicated
    ]
    assert pseudonymized != deduplicated and all(
        row["n_chars"] == len(row["text"]) for row in pseudonymized
    )

    def count_tokens_by(key: str, rows: list[dict]) -> Counter:
        totals = Counter()
        for row in rows:
            totals[row[key]] += row.get("length") or len(library_ids(row["text"])) + 1
        return totals

    counts_before, counts_after = (
        count_tokens_by("source", rows).values() for rows in (pseudonymized, mixed)
    )
    assert max(counts_after) / min(counts_after) < max(counts_before) / min(
        counts_before
    )
    assert count_tokens_by("doc_id", packed) == count_tokens_by("doc_id", mixed)


def test_edge_case_rows_and_conflicting_columns_pass_through(spark, sample_tables):
    rows = [
        (doc_id, text, None) for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ] * 2
    documents_df = corpus.with_conflicting_columns(
        corpus.table(spark, [*rows, (None, "no id", None)])
    )
    documents_df = documents_df.selectExpr(
        "*", "'mine' AS epoch", "'mine' AS n_replaced"
    )
    *stage_outputs, packed = _collect_stage_outputs(spark, documents_df, sample_tables)
    for stage_rows in stage_outputs:
        assert list(
            stage_rows[0]
        ) == documents_df.columns and corpus.preserves_conflicting_columns(stage_rows)
        assert stage_rows[0]["epoch"] == stage_rows[0]["n_replaced"] == "mine"
    assert {row["doc_id"] for row in packed} == {0, 3, 4, 5, 6, 7, None}


def test_cli_writes_sequences_pseudonymized_with_key_file(
    spark, tmp_path, monkeypatch, library_ids
):
    # The key and email address are dummy values.
    key = "command key"
    documents_df = corpus.documents(spark, ["write to jo.doe@example.com"])
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    documents_df.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "key").write_text(f"{key}\n")
    argv = [str(tmp_path), f"{tmp_path}/sequences", "--key-file", f"{tmp_path}/key"]
    with ExitStack() as stack:

        def reuse_test_session(app_name: str, spark_conf: dict[str, str]):
            stack.enter_context(builders.settings(spark, spark_conf))
            return spark

        monkeypatch.setattr(corpus_pipeline, "build_session", reuse_test_session)
        corpus_pipeline.main(argv)
        with pytest.raises(SystemExit):
            corpus_pipeline.main(argv)
    expected_ids = [*library_ids(pseudonymize(documents_df, key).first().text), 0]
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sequence.ids == struct.pack(f"<{len(expected_ids)}I", *expected_ids)


def test_empty_input_returns_no_sequences(spark, sample_tables, tmp_path):
    for name in ("documents", "labels"):
        read_corpus(spark, sample_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
