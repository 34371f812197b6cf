import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from milepost.llm import toxicity
from milepost.llm.linear import Terms, TrainingTexts
from milepost.llm.queries import read_corpus
from milepost.operators.joins import union_all
from milepost.scratch import materialize
from tests.comparison import get_physical_plan
from tests.llm import corpus

_SCHEMA = "text STRING, threat INT, toxic INT"


@pytest.fixture(scope="module")
def chain(spark):
    # "zorgle" and "blarf" are placeholder words for a threat and for another kind of abuse.
    templates = [
        ("zorgle", 1, 1),
        ("blarf", 0, 1),
        ("blarf", None, 1),
        *[("fine", 0, 0)] * 9,
    ]
    rows = [
        (f"{corpus.generate_text(n, 30)} {template[0]}", *template[1:])
        for n, template in enumerate(templates * 30)
    ]
    rows += [(None, 0, 0), ("", None, None)]
    return toxicity.fit_chain(spark.createDataFrame(rows, _SCHEMA), ["threat", "toxic"])


def test_cross_validation_metrics_meet_thresholds(spark, large_tables):
    documents_df, labels_df = (
        read_corpus(spark, large_tables, name) for name in ("documents", "labels")
    )
    sample_df = toxicity.sample_labelled(documents_df, labels_df)
    labelled_df = materialize(toxicity.split_label(sample_df, "toxic"))
    scored_folds = []
    for fold in range(4):
        is_held_out = pmod(xxhash64("text"), lit(4)) == fold
        model = toxicity.fit_chain(
            labelled_df.where(~is_held_out), ["insult", "contempt", "toxic"]
        )
        scored_folds.append(model.score(labelled_df.where(is_held_out)))
    scored = union_all(scored_folds).drop("text").toPandas()
    # Some low-quality documents are labelled toxic even though none of their original text remains.
    assert scored.is_toxic[(scored.toxic == 1) & (scored.quality == 1)].mean() > 0.97
    assert scored.is_toxic[scored.toxic == 1].mean() > 0.9
    assert scored.is_toxic[scored.toxic == 0].mean() < 0.005
    assert ((scored.insult_probability > 0.5) == scored.insult).mean() > 0.98


def test_chain_distinguishes_categories_and_uses_upstream_predictions(spark, chain):
    texts = [
        f"{corpus.generate_text(999, 30)} {word}"
        for word in ("ZORGLE!", "blarf", "fine")
    ]
    scored = corpus.listed(chain.score(corpus.documents(spark, texts)))
    assert [row["threat_probability"] > 0.5 for row in scored] == [True, False, False]
    assert [row["is_toxic"] for row in scored] == [True, True, False]
    assert chain.models["toxic"].input_weights[0] > 0


def test_overfitted_upstream_model_does_not_leak_labels():
    # Each fold's positive rows have a term unique to that fold, so it cannot predict other folds.
    fold_ids = np.arange(1000) % 5
    labels = (np.arange(1000) < 100).astype(float)
    texts = TrainingTexts(
        Terms(np.arange(100), fold_ids[:100], np.ones(100)), 5, np.ones(1000)
    )
    captured_inputs = []

    class TrainingTextsSpy(TrainingTexts):
        def fit(self, inputs, labels, rows):
            captured_inputs.append(inputs)
            return texts.fit(inputs, labels, rows)

    label_matrix = np.column_stack([labels, labels])
    first_model, _ = toxicity.train_in_order(
        TrainingTextsSpy(texts.terms, 5, texts.sizes), label_matrix, fold_ids
    )
    assert first_model.predict(texts.terms, captured_inputs[0])[:100].min() > 0.9
    assert captured_inputs[-1].shape == (1000, 1) and captured_inputs[-1].max() < 0.1


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, chain):
    rows = [(None, text, None) for text in corpus.EDGE_CASE_TEXTS * 2] + [
        (1, "you blarf", None)
    ]
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))
    assert get_physical_plan(chain.score(documents_df)).count("predict(") == 1
    scored = corpus.listed(chain.score(documents_df))
    non_toxic = corpus.listed(chain.drop_toxic(documents_df))
    assert [row["doc_id"] for row in scored if row["is_toxic"]] == [1]
    assert (
        len(non_toxic) == len(rows) - 1 and list(non_toxic[0]) == documents_df.columns
    )
    assert corpus.preserves_conflicting_columns(scored + non_toxic)
    assert chain.score(corpus.table(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [("calm", 0, 0)], [("unrated", None, None)]])
def test_model_trained_without_positive_labels_drops_no_rows(spark, rows):
    model = toxicity.fit_chain(
        spark.createDataFrame(rows, _SCHEMA), ["threat", "toxic"]
    )
    assert model.drop_toxic(corpus.documents(spark, ["blarf", None])).count() == 2


def test_sampling_and_training_enforce_max_rows(spark):
    documents_df = corpus.table(spark, [(i % 50, "text", None) for i in range(200)])
    labels_df = spark.range(1000).select(
        col("id").alias("doc_id"), lit(0).alias("toxic")
    )
    sample_df = toxicity.sample_labelled(
        documents_df, labels_df.union(labels_df), max_rows=20
    )
    assert len({row.doc_id for row in sample_df.collect()}) == sample_df.count() == 20
    with pytest.raises(ValueError, match="max_rows"):
        toxicity.fit_chain(sample_df, ["toxic"], max_rows=19)
