"""Predefined queries that run the corpus operators on a data directory, with reference SQL for fully specified results.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``) and ``embeddings``
(``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    trim,
    xxhash64,
)

from riskspark.llm.exact_dedup import find_exact_copies, normalised_text
from riskspark.llm.frames import read_table, text_or_empty
from riskspark.llm.licences import LicenceClassifier
from riskspark.llm.minhash import SimilarityConfig
from riskspark.llm.near_dedup import find_near_duplicates
from riskspark.llm.packing import pack_documents
from riskspark.llm.piece_lattice import decode, encode
from riskspark.llm.sharding import write_shards
from riskspark.llm.substring_dedup import find_duplicate_substrings
from riskspark.llm.tokenizing import resolve_tokenizer_path
from riskspark.llm.top_k import quantise, top_inner_products
from riskspark.llm.toxicity import THRESHOLD, ToxicityModel
from riskspark.workspace import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, after normalising whitespace."""
    return find_exact_copies(read_table(spark, data_dir, "documents"), index_dir)


EXACT_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, returning word counts and a hash of the remaining text."""
    deduplicated = find_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text()), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS passage FROM places
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM places ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN remaining USING (doc_id)
"""


def hash_sharding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text and return each document's shard assignment."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        f"{output_dir or create_scratch_dir(spark)}/shards",
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return sharded.select(
        "doc_id", n_bytes, "shard_id", "shard_prefix", "shard_bytes", "oversized"
    )


def tiered_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 tokens, returning each chunk's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return packed.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


NEAR_DEDUP_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle FROM places
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER four = 4 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of lexicon matches."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_toxicity(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    n_matches = size("finds").alias("n_finds")
    return scored.select("doc_id", held_out, "score", predicted, n_matches)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th embedding, after quantising to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode(read_table(spark, data_dir, "documents"), model_path)
    round_trip = xxhash64(decode(col("ids"), model_path)) == col("text_hash")
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return LicenceClassifier.fit(docs).scan(docs)
