"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, and empty input produces empty output.

    spark-submit corpus_pipeline.py <tables> <output> --key-file <file>
"""

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from milepost.folders import Folder
from milepost.llm import mixing, packing, pseudonyms, simhash
from milepost.llm.columns import nest_row, unnest_row
from milepost.llm.queries import (
    PSEUDONYM_KEY_CONF,
    fit_toxicity,
    get_pseudonym_key,
    read_corpus,
)
from milepost.llm.tokens import Vocabulary, token_count
from milepost.scratch import materialize
from milepost.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``sf_dir`` labels; null text counts as empty."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group; texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data in each document, preserving text length and nulls."""
    masked = pseudonyms.pseudonymize(nest_row(docs, "text"), get_pseudonym_key(spark))
    return unnest_row(
        masked.withColumn("row", masked.row.withField("text", masked.text))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Null is treated as a source, and repeated rows keep their original id.
    """
    num_tokens = token_count("text", Vocabulary.load())
    return unnest_row(
        mixing.mix_sources(nest_row(docs, "doc_id", "source", "text"), num_tokens)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including repeats, into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with the supplied pseudonym key and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--key-file", type=Path, required=True, help="secret key for pseudonyms"
    )
    args = parser.parse_args(argv)
    if not (key := args.key_file.read_text().strip()):
        parser.error(f"{args.key_file} is empty")
    spark = build_session("milepost-corpus", {PSEUDONYM_KEY_CONF: key})
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    packing.assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
