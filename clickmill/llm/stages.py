"""Pipeline stages that wrap the corpus operators as functions of `(spark, docs, data_dir)`.

Every stage except packing preserves its input columns. Stages that remove text recompute `n_chars`
and drop any document they reduce to whitespace only.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.bpe import Tokenizer
from clickmill.llm.cargo import passthrough_struct
from clickmill.llm.jaccard_join import drop_near_duplicates
from clickmill.llm.line_dedup import drop_common_lines
from clickmill.llm.packing import split_documents, pack
from clickmill.llm.phrase_dedup import remove_repeated_phrases
from clickmill.llm.quality import QualityModel, labelled_examples
from clickmill.sources.dataset import input_path
from clickmill.sources.scratch import scratch_scope

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(input_path(data_dir, table))


def standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the standard tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Tokenizer.load(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")


def is_held_out() -> Column:
    """Return a predicate selecting the one third of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on the `labels` table in `data_dir`, excluding the held-out split."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    with scratch_scope(spark):
        return QualityModel.fit(labelled_examples(docs, train_labels_df))


def standard_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Split documents into token chunks and add `ids_crc32`, a checksum of each chunk's ids."""
    texts_df = docs.select("doc_id", "text")
    tokenizer = standard_tokenizer(spark)
    chunks_df = split_documents(
        texts_df, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality classifier, or all of them if there are no labels.

    Only the text is scored, so duplicates get the same prediction. Null text is treated as empty.
    """
    scored_df = fit_quality_model(spark, docs, data_dir).score(_wrap(docs))
    return _unwrap(scored_df.filter("predicted = 1"), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines. See `drop_common_lines` for nulls, ties and duplicates."""
    return _finalize_trimmed_docs(
        drop_common_lines(_wrap(docs)), F.col("n_dropped") > 0, docs
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated passages. See `remove_repeated_phrases` for nulls, ties and duplicates."""
    return _finalize_trimmed_docs(
        remove_repeated_phrases(_wrap(docs)), F.col("n_removed") > 0, docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token chunks with their `token_ids` and positions in the packed sequences.

    Null text yields only the end-of-document token. `doc_id` is the only input column retained.
    Use `packing.assemble_sequences` to concatenate the chunks.
    """
    packed_df = pack(standard_pieces(spark, docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


def _wrap(docs: DataFrame) -> DataFrame:
    """Nest the passthrough columns in a struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", passthrough_struct(docs, "text").alias("given")
    )


def _unwrap(df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = [
        F.col("text") if name == "text" else F.col("given")[name]
        for name in docs.columns
    ]
    return df.select(*columns).toDF(*docs.columns)


def _finalize_trimmed_docs(
    df: DataFrame, was_trimmed: Column, docs: DataFrame
) -> DataFrame:
    filtered_df = _unwrap(df.filter(~was_trimmed | F.col("text").rlike(r"\S")), docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    n_chars = F.coalesce(
        F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return filtered_df.withColumn("n_chars", n_chars)
