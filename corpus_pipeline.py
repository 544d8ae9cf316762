"""Pipeline that converts raw documents into packed training sequences using ``basketlake.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the document columns.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, struct

from basketlake.llm.documents import alias_columns, materialize_with_cleanup
from basketlake.llm.language import identify_languages, train_language_model
from basketlake.llm.mixing import mix_sources
from basketlake.llm.near_duplicates import drop_near_duplicates
from basketlake.llm.packing import pack_documents
from basketlake.llm.plans import PACKING_TOKENIZER, load_documents
from basketlake.llm.repeated_substrings import remove_repeated_substrings
from basketlake.llm.tokens import resolve_tokenizer_path

MIN_LANGUAGE_SCORE = 0.65


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select operator inputs and nest non-text columns in ``row`` so outputs cannot overwrite them."""
    return docs.select(struct("*").dropFields("text").alias("row"), "text", *input_cols)


def _unpack_passthrough_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed_df``, applying any column ``overrides``."""
    overrides["text"] = col("text")
    columns = {name: overrides.get(name, col("row")[name]) for name in docs.columns}
    return packed_df.select(*alias_columns(columns))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a labelled language.

    The model is trained on the documents' own ``lang`` labels, and predictions fill null labels.
    If no document is labelled, the model has no languages and all documents are dropped.
    """
    predictions_df = identify_languages(
        _pack_passthrough_columns(docs), train_language_model(docs)
    )
    accepted_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return _unpack_passthrough_columns(
        accepted_df, docs, lang=coalesce("row.lang", "lang_pred")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and drop documents that become empty as a result."""
    deduplicated_df = remove_repeated_substrings(
        _pack_passthrough_columns(docs, "doc_id")
    )
    retained_df = deduplicated_df.filter(
        (size("removed_spans") == 0) | (col("text") != "")
    )
    return _unpack_passthrough_columns(
        retained_df, docs, n_chars=length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle so each source's share is proportional to the square root of its size.

    Upsampled copies of a document keep its ``doc_id``.
    """
    return _unpack_passthrough_columns(
        mix_sources(_pack_passthrough_columns(docs, "doc_id", "source")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their positions in 2048-token sequences."""
    chunks_df = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, through Parquet in the shared folder."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
