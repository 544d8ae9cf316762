"""Predefined plans that run each operator on full tables with production settings.

Each plan takes ``(spark, data_dir)``, where ``data_dir`` contains ``documents.parquet`` and
``embeddings.parquet``, and returns a report DataFrame. Large outputs are replaced by checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from basketlake.llm.documents import text_or_empty
from basketlake.llm.excision import remove_byte_spans, removal_counts
from basketlake.llm.language import identify_languages, train_language_model
from basketlake.llm.license_templates import BASE_PHRASES, TEMPLATES
from basketlake.llm.licenses import join_labels, scan_licenses
from basketlake.llm.mixing import mix_sources
from basketlake.llm.near_duplicates import near_duplicate_classes
from basketlake.llm.packing import pack_documents
from basketlake.llm.quality import evaluate_quality
from basketlake.llm.repeated_substrings import find_repeated_spans
from basketlake.llm.sentence_spans import remove_repeated_sentences
from basketlake.llm.token_store import write_token_store
from basketlake.llm.tokens import resolve_tokenizer_path
from basketlake.llm.vector_search import quantize, top_k_inner_products
from basketlake.session import new_scratch_path

STORE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def order_minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate classes using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(load_documents(spark, data_dir))


def wavelet_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read them back and checksum their token ids."""
    docs = load_documents(spark, data_dir)
    store_path = new_scratch_path(spark, "tokens")
    stored_docs = write_token_store(
        docs, store_path, resolve_tokenizer_path(STORE_TOKENIZER)
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def kd_tree_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product, using every hundredth vector as a query."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0))


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def robust_outlier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and flag outliers within each language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = evaluate_quality(load_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that appear earlier in the corpus from each document."""
    deduplicated = remove_repeated_sentences(load_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", *removal_counts())


def suffix_automaton_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document and report the positions of the three base phrases."""
    scanned = scan_licenses(load_documents(spark, data_dir))
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "licenses", lambda span: span["template"].isin(base_template_ids)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(col("licenses")).alias("labels"),
        "score",
    )


def naive_bayes_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the corpus from training."""
    is_holdout = (crc32(col("doc_id").cast("string")) % 3) == 1
    docs = load_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    held_out = coalesce(is_holdout, lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report removal counts and a checksum per document."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return remove_byte_spans(docs, find_repeated_spans(docs)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        *removal_counts(),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def poisson_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size."""
    return mix_sources(load_documents(spark, data_dir))


def sum_of_squares_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each piece."""
    pieces = pack_documents(
        load_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
