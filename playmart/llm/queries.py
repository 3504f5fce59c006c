"""Queries that run the corpus operators on a dataset directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels`` and ``pages``. Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable. The SQL next to a query is
a DuckDB reference implementation of its result, or of its model-independent columns.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from playmart.llm.backoff import backoff_scores
from playmart.llm.minhash import SimilarityConfig
from playmart.llm.mixing import MixConfig, plan_mix
from playmart.llm.near_duplicates import find_near_duplicates
from playmart.llm.packing import tokenize_and_chunk, pack_chunks
from playmart.llm.quality import evaluate_quality
from playmart.llm.sharding import assign_shards
from playmart.llm.token_counts import count_tokens, read_vocabulary
from playmart.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from playmart.llm.url_filter import ALLOW, BLOCK, ListRule, classify_urls
from playmart.llm.words import WORD_PATTERN
from playmart.storage.folders import join_path, file_size, is_file

SHARDS = 24
SEQUENCE_TOKENS = 2048
MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, epochs=3)
URL_RULES = (
    ListRule(ALLOW, "com"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)

_SMALL_FILE_BYTES = 128 << 20
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file across all cores to avoid running in one task."""
    path = join_path(data_dir, "documents.parquet")
    docs = spark.read.parquet(path)
    is_small = is_file(spark, path) and file_size(spark, path) < _SMALL_FILE_BYTES
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_small
        else docs
    )


def tokenizer_file(name: str) -> str:
    """Return the path to a file in the tokenizer directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout split reserved for evaluation."""
    return crc32(doc_id.cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks that fit a training sequence and add an ``ids_crc32`` checksum."""
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its stored size and text checksum."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, base rule result and outlier check within its language and source."""
    quality_df = evaluate_quality(read_repartitioned_documents(spark, data_dir))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


TEXT_STATISTICS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}'))
               AS lines
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM positions
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


BACKOFF_SCORES_SQL = f"""
WITH positions AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
), trigrams AS (
    SELECT *, lag(c, 2) OVER earlier AS a, lag(c) OVER earlier AS b FROM positions
    WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
           count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS ones,
           count(b) OVER (PARTITION BY c, b) - count(b) OVER (PARTITION BY c, b, doc_id) AS twos,
           count(a) OVER (PARTITION BY c, b, a) - count(a) OVER (PARTITION BY c, b, a, doc_id) AS threes
    FROM trigrams
), scored AS (
    SELECT doc_id, least(place, 3) - CASE WHEN threes > 0 THEN 3 WHEN twos > 0 THEN 2 ELSE 1 END AS backoffs,
           CASE WHEN threes > 0 THEN threes / lag(twos) OVER earlier WHEN twos > 0 THEN twos / lag(ones) OVER earlier
                ELSE greatest(ones, 1) / greatest(total, 1) END AS share
    FROM elsewhere WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(share) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(share) + backoffs * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum in place of its token ids."""
    return pack_chunks(
        checksummed_chunks(read_repartitioned_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% shingle similarity and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    ).drop("row_key")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram tokenizer with a 32,000-piece vocabulary."""
    vocabulary = read_vocabulary(
        tokenizer_file("piece_bpe_32k.model"), scores_from_ranks=True
    )
    return count_tokens(read_repartitioned_documents(spark, data_dir), vocabulary)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the mix, with its source's size and target."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the rule list, or rules mined from the pages it matches."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


LISTED_URLS_SQL = f"""
WITH urls AS (
    SELECT page_id, coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), rules(verdict, domain, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at the default and per-language thresholds."""
    scored_df = classify_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
