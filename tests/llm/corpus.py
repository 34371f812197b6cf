"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row hash hashes draw tokens blocks part rank _rank ids length value rate".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école\u00a0x\u2003y 漢字 🙂\x00",
    "it's we'LL  don't\n\n'tis '' <|endoftext|>after",
    "la " * 30_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental shared passages."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdklmnrst", k=5)) for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, source) tuples."""
    records = [dict(zip(_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns set to "mine" whose names collide with intermediate columns or need quoting."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]]
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(
        row[name] == "mine" for row in rows for name in [*CONFLICTING_COLUMNS, "a.b c"]
    )


def listed(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries sorted by ``key``, with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()
