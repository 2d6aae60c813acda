"""Queries that run each operator over its full input table and return compact results for audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    left,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
)

from fieldmart.llm.corpus import sanitize_text
from fieldmart.llm.fingerprints import fingerprint_documents, with_next_text
from fieldmart.llm.jaccard_join import jaccard_join
from fieldmart.llm.language_id import fit_language_model, identify_languages
from fieldmart.llm.lm_scoring import fit_log_bilinear, score_documents
from fieldmart.llm.maxscore import quantise, top_k_search
from fieldmart.llm.packing import pack_documents
from fieldmart.llm.piece_codec import encode_documents
from fieldmart.llm.quality import fit_quality_model, score_quality
from fieldmart.llm.suffix_dedup import remove_repeats


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of each document is covered by duplicated 200-byte passages."""
    n_bytes = octet_length(sanitize_text()).cast("long")
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = read_table(spark, source, "documents")
    held_out = _is_in_fold(2, of=7)
    model = fit_log_bilinear(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def fingerprint_similarity(spark: SparkSession, source: str) -> DataFrame:
    """Compare each document's fingerprint with those of an edited copy and the next document.

    The edit replaces the second half of the text with the start of the next document. A useful
    similarity measure distinguishes such a revision from unrelated text.
    """
    paired = with_next_text(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    with_length = paired.withColumn("n_chars", length(sanitize_text()))
    half = shiftright("n_chars", 1)
    edited = concat(
        left(sanitize_text(), col("n_chars") - half),
        left(sanitize_text("next_text"), half),
    )
    versions = {"edited": col("edited"), "next": col("next_text")}
    return fingerprint_documents(
        with_length.withColumn("edited", edited), **versions
    ).select(
        "doc_id",
        col("n_chars").cast("long"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four of five label folds."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    held_out = _is_in_fold(0, of=5)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    pieces = pack_documents(read_table(spark, source, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, source, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece ids with parity and round-trip checks."""
    return encode_documents(read_table(spark, source, "documents"), verify=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        "parity",
        (col("decoded") == sanitize_text()).alias("round_trip"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    joined = jaccard_join(read_table(spark, source, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the top five matches of each one whose id is divisible by 50."""
    vectors = quantise(read_table(spark, source, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors)


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the id's CRC32, reproducible in any tool. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
