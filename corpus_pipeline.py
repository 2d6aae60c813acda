"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source directory. Every stage
except the last preserves the input columns. See :mod:`fieldmart.llm` for how null and duplicate
ids, null texts and empty tables are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, size, struct, when

from fieldmart.llm.jaccard_join import jaccard_join
from fieldmart.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from fieldmart.llm.packing import assemble_sequences, pack_documents
from fieldmart.llm.queries import read_table
from fieldmart.llm.secret_scan import frequent_identifiers, scan_secrets
from fieldmart.llm.suffix_dedup import mark_repeats, with_deduplicated_text
from fieldmart.runtime import materialize_table, scratch_scope
from fieldmart.session import open_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Low enough that a text split evenly between two languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or no confidently identified language.

    The model is trained on the corpus's own ``lang`` labels. Null and empty texts are dropped.
    If no document is labelled, the input is returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        identify_languages(_wrap_original_row(docs), model)
        .filter(is_known)
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents with no words are not clustered and are always kept.
    """
    return (
        jaccard_join(_wrap_original_row(docs), count_links=False)
        .filter("is_first")
        .select("document.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings and drop documents left blank as a result.

    Documents with no removed spans pass through unchanged, even if their text is null or empty.
    """
    deduped_df = with_deduplicated_text(mark_repeats(_wrap_original_row(docs)))
    return _restore_with_updated_text(
        deduped_df.filter((size("removed_spans") == 0) | col("text").rlike(r"\S"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null texts stay null."""
    scanned_df = scan_secrets(_wrap_original_row(docs), frequent_identifiers(docs))
    return _restore_with_updated_text(
        scanned_df.withColumn("text", coalesce("redacted", "text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as retain:
        for _, stage in cleaning_stages:
            docs = materialize_table(stage(spark, docs, sf_dir))
        return retain(final_stage(spark, docs, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean a corpus and write it as padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    options = parser.parse_args(arguments)
    packed_df = run(open_session(options.local_cores), options.source)
    assemble_sequences(packed_df).write.parquet(options.output)


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select operator inputs, nesting the original row in a struct to avoid column collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _restore_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original rows with the new ``text``, recomputing ``n_chars`` where it changed."""
    document = col("document").withField("text", col("text"))
    doc_schema = wrapped_df.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length("text").cast(doc_schema["n_chars"].dataType)
        text_changed = col("text") != col("document.text")
        document = document.withField(
            "n_chars", when(text_changed, length).otherwise(col("document.n_chars"))
        )
    return wrapped_df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    main()
