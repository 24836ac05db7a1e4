"""Predefined queries that run the corpus operators on a directory of tables with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.llm import (
    embedding_dedup,
    html_text,
    language,
    minhash,
    mixing,
    ngram_scoring,
    packing,
    quality,
)
from weightbook.llm.columns import assign_fold, text_or_empty
from weightbook.llm.substrings import remove_repeated_passages
from weightbook.operators.joins import build_lookup
from weightbook.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
SEQUENCE_TOKENS = 1024
# Maximum number of labelled documents looked up to train the quality classifier.
QUALITY_EXAMPLES = 10_000
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from ``NAME.parquet``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if it has fewer partitions than cores."""
    df = read_corpus_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = html_text.extract_main_text(
        read_repartitioned(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches at a cosine similarity of at least 0.9, and its resulting near-duplicate cluster."""
    # Read without an explicit schema so that vectors keep their stored precision.
    return embedding_dedup.find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    held_out = assign_fold("doc_id", 3) == 1
    model = language.fit_language_identifier(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_language(
        read_repartitioned(spark, data_dir, "documents"), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words. Return each document's removed word count and remaining text's hash."""
    deduplicated = remove_repeated_passages(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text"),
        window=20,
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 85 percent of their three-word shingles."""
    scheme = minhash.MinHash(shingle_words=3, min_percent=85)
    return minhash.near_duplicates(
        read_repartitioned(spark, data_dir, "documents"), scheme
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into 1,024-token sequences. Return each chunk's position and token id checksum."""
    chunks = packing.tokenize_and_chunk(
        read_repartitioned(spark, data_dir, "documents"),
        default_tokenizer(),
        SEQUENCE_TOKENS,
    )
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(chunk_checksums, SEQUENCE_TOKENS)


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log-probability under a trigram model, holding out a fifth of them from training."""
    scores = ngram_scoring.score_texts(
        read_repartitioned(spark, data_dir, "documents"),
        train=assign_fold("doc_id", 5) != 1,
    )
    held_out = (~F.col("trained_on")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality from its text and size, holding out a fifth of the labels."""
    held_out = assign_fold("doc_id", 5) == 0
    size_bucket = F.floor(F.log2(F.octet_length(text_or_empty()) + 1))
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
        .dropna()
    )
    sampled_labels = build_lookup(
        labels.orderBy(F.xxhash64("doc_id")).limit(QUALITY_EXAMPLES)
    )
    labelled = read_corpus_table(spark, data_dir, "documents").join(
        sampled_labels.hinted, "doc_id"
    )
    model = quality.fit_quality_classifier(
        labelled.withColumn("size", size_bucket), ["size"], QUALITY_EXAMPLES
    )
    scored = quality.score_quality(
        read_repartitioned(spark, data_dir, "documents").withColumn(
            "size", size_bucket
        ),
        model,
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus, including text, to rebalance sources at the same total size, with at most four epochs each."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))
