"""Jobs that run each operator on its full input table and reduce large outputs to digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
    tables,
    top_k,
    warc,
)
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import materialize, create_scratch_dir


def default_tokenizer() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every 50th vector.

    Components are quantized to steps of 1/256 first, so scores are integers and ties are exact.
    """
    vectors = tables.read(spark, data_dir, "embeddings").filter(
        top_k.is_valid_vector("embedding")
    )
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 256)
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at an 85% shingle similarity threshold."""
    documents = tables.read(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        documents, near_duplicates.SimilarityConfig(percent=85)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = tables.read(spark, data_dir, "documents")
    pieces = packing.pack_documents(documents, tokenizer_file or default_tokenizer())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return decontamination.find_contamination(
        tables.read(spark, data_dir, "documents"),
        tables.read(spark, data_dir, "benchmark"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` or scratch space, then read the records back."""
    archive_dir = output or create_scratch_dir(spark, "archives")
    warc.write_archives(tables.read(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("own_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
    records = materialize(records, "warc_records")
    responses = records.filter(F.col("refers_to").isNull())
    revisits = records.filter(F.col("refers_to").isNotNull())
    # A page id can match several responses, so join on the digest as well.
    join_keys = ["refers_to", "payload_digest"]
    sizes = responses.select("page_id", "payload_digest", "own_bytes")
    sizes = sizes.toDF(*join_keys, "payload_bytes").distinct()
    sizes = sizes.join(revisits.select(join_keys).distinct(), join_keys, "semi")
    revisits = join_lookup(revisits, materialize(sizes, "revisited"), join_keys)
    return (
        responses.withColumn("payload_bytes", F.col("own_bytes"))
        .unionByName(revisits)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and an output digest."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        tables.read(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages; return per-document counts and an output digest."""
    deduplicated = substring_dedup.remove_repeated_passages(
        tables.read(spark, data_dir, "documents")
    )
    digest = F.sha2(_normalise_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as ``held_out``."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_id.fit_profiles(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, using ``source`` as host and ``lang`` as path."""
    documents, labels = (
        tables.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(
        documents, labels, host=F.col("source"), path=F.col("lang")
    )


def _normalise_whitespace(column_name: str) -> Column:
    return F.trim(F.regexp_replace(column_name, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
