"""Predefined jobs that apply each corpus operator to a full table in a directory of Parquet tables.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, `quality`, for a subset of the documents
- `benchmark`: `item_id`, `text`
- `embeddings`: `vec_id`, `embedding`
- `pages`: `page_id`, `url`
- `conversations`: `conv_id`, `turn`, `role`, `text`
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from salesloom.llm.chat import format_conversations
from salesloom.llm.decontamination import find_contamination
from salesloom.llm.frames import ROW_KEY, literal_table
from salesloom.llm.jaccard_join import jaccard_join
from salesloom.llm.licenses import scan_licenses
from salesloom.llm.mixing import (
    with_cyclic_weights,
    mix,
    compute_sampling_rates,
    compute_source_sizes,
    word_count,
)
from salesloom.llm.quality import resample_by_quality
from salesloom.llm.sharding import HashRing, assign_shards
from salesloom.llm.token_store import write_token_store
from salesloom.llm.top_k import quantize, top_inner_products
from salesloom.llm.url_rules import apply_url_rules
from salesloom.operators.joins import null_safe_join
from salesloom.sources.tables import table_path
from salesloom.workspace import output_folder, stage

SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the word positions of the names."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).documents


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    The balancing guarantee (`law`) is `rows`: shard row counts differ by at most one. A document's shard
    therefore depends on the other documents, so `grown_shard` (its shard after adding one) is left null.
    """
    content = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(docs, HashRing(shards)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each embedding whose id is divisible by 20.

    Embeddings are quantized to steps of 1/64, and self-matches are excluded.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


BEST_MATCHING_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id != q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled good, and whether it is sampled."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(docs, labels).drop("text_hash")


def store_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each row's `start`, `n_tokens` and token id checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = write_token_store(
        docs, output_folder(docs.sparkSession, out_dir), tokenizer_path, EOS_TOKEN_ID
    )
    stored = store.read(packed=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, and read back each one's offset, token count and checksum."""
    return store_tokens(
        read_corpus_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Unmatched pages are allowed."""
    rules = literal_table(spark, URL_RULES, "verdict string, host string, path string")
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def mixing_rates(source_sizes: DataFrame) -> DataFrame:
    """Compute sampling rates with source weights cycling 5, 2, 1, a budget of the corpus size and a rate cap of 3."""
    return compute_sampling_rates(
        with_cyclic_weights(source_sizes, SOURCE_WEIGHTS), budget=1.0, max_rate=3.0
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each row, including repeats, with its source's size and target.

    Every input row produces one output row, including duplicates and rows with a null id.
    """
    derived_cols = {
        "row_id": monotonically_increasing_id(),
        "text_hash": xxhash64("text"),
        "size": word_count(),
    }
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(derived_cols)
    docs = stage(docs.select("doc_id", "source", *derived_cols))
    rates = mixing_rates(compute_source_sizes(docs, col("size")))
    combined = docs.withColumn("taken", lit(0)).union(
        mix(docs, rates, keys=ROW_KEY).withColumn("taken", col("size"))
    )
    totals = combined.groupBy("row_id", "doc_id", "source", "size").agg(
        F.sum("taken").alias("taken")
    )
    return null_safe_join(totals, rates, ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate"
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and earlier snapshots."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("text_hash")
