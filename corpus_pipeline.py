"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last preserve
their input columns, regardless of column names, and empty input produces empty output. `run` checkpoints each
stage's output to Parquet and reads it back.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weightbook.llm import language, minhash, mixing, packing, stages, substrings
from weightbook.llm.columns import unwrap_columns, wrap_columns
from weightbook.llm.queries import SEQUENCE_TOKENS, default_tokenizer
from weightbook.scratch import new_scratch_path
from weightbook.session import build_session


def _wrap_unused_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the text and required columns, nesting the rest in a struct so operators cannot overwrite them."""
    passthrough = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select(passthrough.alias("row"), "text", *required_cols)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are dropped. If no document has a language label, none can be identified.
    """
    identified = language.identify_language(
        _wrap_unused_columns(docs), language.fit_language_identifier(docs)
    )
    return unwrap_columns(identified.filter("accepted"), text=F.col("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate repeated rows.

    Documents with no words or a null id belong to no group and are retained.
    """
    duplicate_ids = (
        minhash.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    )
    wrapped = wrap_columns(docs, doc_id=F.col("doc_id"), digest=F.xxhash64("text"))
    row_num = F.row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy("row.source", "row.lang")
    )
    return unwrap_columns(
        wrapped.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("turn", row_num)
        .filter("turn = 1")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 words or more, and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified documents. All others, including null and empty ones, are unchanged.
    """
    deduped = substrings.remove_repeated_passages(_wrap_unused_columns(docs, "doc_id"))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unwrap_columns(
        deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))),
        text=F.col("text"),
        n_chars=n_chars,
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement, keeping as many words as the target source weights allow.

    The smallest source is kept in full, as are all sources if they are sufficiently balanced. Otherwise the largest
    are downsampled most. Documents without words are dropped, and null sources are treated as a single source.
    """
    sampled = mixing.mix_sources(
        _wrap_unused_columns(docs, "doc_id", "source"), budget=None, max_epochs=1
    )
    return unwrap_columns(sampled, text=F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, treating null text as empty, and return chunks with their token ids and sequence positions."""
    chunks = packing.tokenize_and_chunk(docs, default_tokenizer(), SEQUENCE_TOKENS)
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing results to ``output_dir`` or a new shared scratch directory.

    Passing the output directory of a previous run resumes from its first incomplete stage.
    """
    return stages.run_stages(
        spark, STAGES, sf_dir, output_dir or new_scratch_path(spark, "corpus")
    )


def main() -> None:
    """Run the pipeline from the command line and print document, token and sequence counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the stages' results go; name it again to resume",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores, and not where spark-submit says",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    stages.LOG.setLevel(logging.INFO)
    with build_session(args.cores) as spark:
        run(spark, args.data, args.output).agg(
            F.count_if(F.col("start") == 0).alias("n_documents"),
            F.zeroifnull(F.sum("length")).alias("n_tokens"),
            F.zeroifnull(F.max("sequence_id") + 1).alias("n_sequences"),
        ).show()


if __name__ == "__main__":
    main()
