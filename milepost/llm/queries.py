"""Queries that run each corpus operator on a directory of tables, given ``(spark, sf_dir)``.

Two queries have brute-force DuckDB SQL equivalents, which the tests use as a reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lower, lpad, sha2

from milepost.llm import (
    embeddings,
    mixing,
    packing,
    pseudonyms,
    simhash,
    substrings,
    toxicity,
)
from milepost.llm.tokens import Vocabulary, count_tokens, token_count

PSEUDONYM_KEY_CONF = "spark.milepost.pseudonyms.secret"
# Anyone can reverse pseudonyms made with this key; it only lets the queries run unconfigured.
DEMO_KEY = "not a secret"


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<sf_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's ``PSEUDONYM_KEY_CONF`` value, falling back to ``DEMO_KEY``."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)


def fit_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityChain:
    """Fit a classifier chain (insult, contempt, then overall toxicity) on labelled documents."""
    labels = read_corpus(spark, sf_dir, "labels").select("doc_id", "toxic").dropna()
    labelled = toxicity.sample_labelled(read_corpus(spark, sf_dir), labels)
    categories = [*toxicity.CATEGORY_KEYWORDS, "toxic"]
    return toxicity.fit_chain(toxicity.split_label(labelled, "toxic"), categories)


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus to a near-uniform source mix with the same total token count."""
    return mixing.mix_sources(
        read_corpus(spark, sf_dir), token_count("text", Vocabulary.load())
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    documents = read_corpus(spark, sf_dir)
    pieces = packing.cut_documents(documents, Vocabulary.load())
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, documents.count())


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its connected component."""
    return embeddings.group_embeddings(read_corpus(spark, sf_dir, "embeddings"))


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    counts = count_tokens(read_corpus(spark, sf_dir), Vocabulary.load())
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category, and whether it is rejected."""
    documents = read_corpus(spark, sf_dir).select("doc_id", "text")
    return fit_toxicity(spark, sf_dir).score(documents).drop("text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of what remains."""
    df = substrings.remove_repeated_passages(read_corpus(spark, sf_dir))
    return df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH listed AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM listed
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM listed LEFT JOIN kept USING (doc_id)
"""


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_corpus(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents with PII pseudonymized and a replacement count for each."""
    return pseudonyms.pseudonymize(read_corpus(spark, sf_dir), get_pseudonym_key(spark))
