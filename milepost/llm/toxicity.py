"""Toxicity scoring with a classifier chain of one linear model per category.

Each model uses the predictions of the preceding models as features. It is trained on their
*out-of-fold* probabilities, so its weights reflect how well they generalize to unseen text. See
Read et al., "Classifier Chains for Multi-label Classification" (2011).

Feature selection runs in Spark on a bounded sample, so only the most informative terms are
collected for fitting. Scoring processes the full text of each document in one pass, with no
shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    when,
    xxhash64,
)

from milepost.llm.chunks import iter_chunks
from milepost.llm.columns import encode_utf8
from milepost.llm.linear import (
    LinearModel,
    Terms,
    TrainingTexts,
    expected_positive_share,
    leaning,
)
from milepost.operators.ranking import first_per_key
from milepost.scratch import materialize, scratch_scope

# English keywords that categorize a toxic text as insult or contempt.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
# Well below the models' own selection threshold, so each fold still selects its own terms.
_TERM_SCREENING_THRESHOLD = 3.0


@dataclass(frozen=True, eq=False)
class ToxicityChain:
    """An ordered chain of per-category models that share a bounded vocabulary."""

    terms: pd.Index
    models: Mapping[str, LinearModel]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``<category>_probability`` columns, and set ``is_toxic`` if any exceeds the threshold.

        Rows are scored independently. Null text is treated as empty.
        """
        scored = documents.withColumn("is_toxic", self._probabilities())
        probabilities = col("is_toxic")
        score_columns = {
            f"{name}_probability": probabilities[i]
            for i, name in enumerate(self.models)
        }
        return scored.withColumns(
            {**score_columns, "is_toxic": array_max(probabilities) > threshold}
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that ``score`` would flag as toxic, leaving the rest unchanged."""
        return documents.where(array_max(self._probabilities()) <= threshold)

    def _probabilities(self) -> Column:
        def predict(texts: pa.Array) -> pa.Array:
            probabilities = np.vstack(
                [self._predict(texts[chunk]) for chunk in iter_chunks(texts)]
            )
            return pa.array(probabilities.tolist(), pa.list_(pa.float64()))

        return arrow_udf(predict, "array<double>")(encode_utf8("text"))

    def _predict(self, texts: pa.Array) -> np.ndarray:
        terms = Terms.of(texts).among(self.terms)
        probabilities = np.empty((len(texts), 0))
        for model in self.models.values():
            probabilities = np.column_stack(
                [probabilities, model.predict(terms, probabilities)]
            )
        return probabilities


def sample_labelled(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``labels`` by hash and join each document's ``text``.

    Sampling shuffles only the document ids. Duplicate ids count once, and null ids are dropped.
    """
    matched_labels = labels.drop("text").join(documents, "doc_id", "left_semi")
    deduplicated = first_per_key(matched_labels, ["doc_id"], matched_labels.columns)
    sample = broadcast(deduplicated.orderBy(xxhash64("doc_id")).limit(max_rows))
    labelled = documents.select("doc_id", "text").join(sample, "doc_id")
    return first_per_key(labelled, ["doc_id"], ["text"])


def split_label(
    labelled: DataFrame,
    label: str,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Split a binary label into categories by matching positive rows against category keywords.

    This provides per-category training labels when annotators recorded only one overall label.
    """

    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?iU)\b({'|'.join(map(re.escape, words))})\b"
        return coalesce("text", lit("")).rlike(pattern)

    is_positive = col(label).cast("boolean")
    label_columns = {
        name: when(is_positive, contains_any(words)).otherwise(is_positive)
        for name, words in keywords.items()
    }
    return labelled.withColumns(label_columns)


def fit_chain(
    labelled: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    max_occurrences: int = 2_000_000,
    n_folds: int = 5,
) -> ToxicityChain:
    """Fit a classifier chain, in the given order, from ``text`` and a 0/1 column per category.

    Raises ``ValueError`` if the input exceeds ``max_rows``; see ``sample_labelled``. To bound the
    data collected to the driver, the vocabulary is limited to the ``max_terms`` most informative
    terms and ``max_occurrences`` total occurrences. A null label excludes the row from that
    category only, and null text is treated as empty. Duplicate texts are assigned to the same fold.
    A category with no positive rows, as with empty input, always predicts a probability near 0.
    """
    labels = array(*[col(name).cast("double") for name in categories]).alias("labels")
    with scratch_scope():
        rows = labelled.select(
            encode_utf8("text").alias("text"), xxhash64("text").alias("key"), labels
        )
        sample = materialize(_with_terms(rows))
        if (count := sample.count()) > max_rows:
            raise ValueError(
                f"{count} labelled rows exceed max_rows, which is {max_rows}"
            )
        vocabulary = _select_terms(sample, len(categories), max_terms, max_occurrences)
        table = _filter_known_terms(sample, vocabulary).toArrow().sort_by("key")
    terms, values = (table[name].combine_chunks() for name in ("terms", "values"))
    coo_arrays = (terms.value_parent_indices(), terms.flatten(), values.flatten())
    texts = TrainingTexts(
        Terms(*map(np.asarray, coo_arrays)), len(vocabulary), table["size"].to_numpy()
    )
    models = train_in_order(
        texts,
        _extract_label_matrix(table, len(categories)),
        table["key"].to_numpy() % n_folds,
    )
    return ToxicityChain(vocabulary, dict(zip(categories, models)))


def train_in_order(
    texts: TrainingTexts, label_matrix: np.ndarray, fold_ids: np.ndarray
) -> list[LinearModel]:
    """Fit one model per column of ``label_matrix``, where NaN marks a missing label.

    Each model uses the out-of-fold predictions for the preceding columns as extra features.
    """
    models = []
    chain_features = np.empty((len(label_matrix), 0))
    for labels in label_matrix.T:
        has_label = ~np.isnan(labels)
        oof_predictions = np.empty(len(labels))
        models.append(texts.fit(chain_features, labels, has_label))
        for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
            model = texts.fit(chain_features, labels, has_label & ~held_out)
            oof_predictions[held_out] = model.predict(texts.terms, chain_features)[
                held_out
            ]
        chain_features = np.column_stack([chain_features, oof_predictions])
    return models


def _with_terms(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``terms``, their ``values`` and the term count, ``size``."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            yield _append_term_columns(
                rows.select(["key", "labels"]), Terms.of(rows["text"])
            )

    schema = "key LONG, labels ARRAY<DOUBLE>, terms ARRAY<LONG>, values ARRAY<DOUBLE>"
    return df.mapInArrow(extract_terms, schema).select(size("terms").alias("size"), "*")


def _filter_known_terms(sample: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Drop out-of-vocabulary terms from each row and map the rest to vocabulary indices."""

    def filter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"]
            coo_arrays = (
                terms.value_parent_indices(),
                terms.flatten(),
                batch["values"].flatten(),
            )
            known_terms = Terms(*map(np.asarray, coo_arrays)).among(vocabulary)
            yield _append_term_columns(
                batch.drop_columns(["terms", "values"]), known_terms
            )

    return sample.mapInArrow(filter_terms, sample.schema)


def _append_term_columns(batch: pa.RecordBatch, terms: Terms) -> pa.RecordBatch:
    offsets = np.searchsorted(terms.row, np.arange(len(batch) + 1))
    with_terms = batch.append_column(
        "terms", pa.ListArray.from_arrays(offsets, terms.term)
    )
    return with_terms.append_column(
        "values", pa.ListArray.from_arrays(offsets, terms.value)
    )


def _select_terms(
    sample: DataFrame, n_categories: int, max_terms: int, max_occurrences: int
) -> pd.Index:
    """Select the terms most associated with any category, within the term and occurrence limits."""
    table = sample.select("size", "labels").toArrow()
    sizes = table["size"].to_numpy()
    association_scores = []
    for i, labels in enumerate(_extract_label_matrix(table, n_categories).T):
        label = col("labels")[i]
        has_label = ~np.isnan(labels)
        positive_rate = expected_positive_share(sizes[has_label], labels[has_label])
        association_scores.append(leaning(F.sum(label), F.count(label), positive_rate))
    top_terms = (
        sample.select("labels", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            array_max(array(*association_scores)).alias("leaning"),
            F.count("*").alias("uses"),
        )
        .where(col("leaning") > _TERM_SCREENING_THRESHOLD)
        .orderBy(desc("leaning"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return pd.Index(
        top_terms["term"].to_numpy()[np.cumsum(top_terms["uses"]) <= max_occurrences]
    )


def _extract_label_matrix(table: pa.Table, n_categories: int) -> np.ndarray:
    return np.array(table["labels"].to_pylist(), float).reshape(-1, n_categories)
