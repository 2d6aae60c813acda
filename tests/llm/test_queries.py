"""Validate queries on the sample tables against reference SQL, plain Python or held-out labels."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldmart.llm import queries, queries_sql
from tests.llm.support import run_sql
from tests.support import assert_same_rows


def join_source_table(result_df, source, table_name):
    return result_df.toPandas().merge(
        run_sql(source, f"FROM {table_name}").to_pandas(), on="doc_id"
    )


def in_fold(doc_ids, fold, of):
    return [crc32(str(doc_id).encode()) % of == fold for doc_id in doc_ids]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["passages", "components", "embeddings"],
)
def test_query_matches_sql(spark, small_source, query, sql):
    assert_same_rows(query(spark, small_source), run_sql(small_source, sql))


def test_language_model_beats_unigram_baseline_on_held_out_text(spark, medium_source):
    scores_table = queries.language_model_scores(spark, medium_source).toArrow()
    scores_pdf = scores_table.to_pandas()
    training_table = scores_table.filter(~scores_pdf.held_out.to_numpy())
    expected = run_sql(
        medium_source, queries_sql.UNIGRAM_SCORES, training=training_table
    )

    assert scores_pdf.held_out.tolist() == in_fold(scores_pdf.doc_id, 2, of=7)
    assert_same_rows(scores_table.select(expected.column_names), expected)
    held_out_totals = scores_pdf[scores_pdf.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1


def test_fingerprint_is_closer_to_half_edited_text_than_to_next_document(
    spark, small_source
):
    similarity_pdf = join_source_table(
        queries.fingerprint_similarity(spark, small_source), small_source, "documents"
    )
    similarity_pdf = similarity_pdf.sort_values("doc_id", ascending=False)
    texts = similarity_pdf.text.tolist()
    for text, next_text, digest in zip(
        texts, texts[1:] + texts[:1], similarity_pdf.edited_sha256
    ):
        half = len(text) // 2
        assert (
            digest
            == sha256(
                (text[: len(text) - half] + next_text[:half]).encode()
            ).hexdigest()
        )
    assert (
        similarity_pdf.near_edited.min() >= 0.5
        and similarity_pdf.near_next.median() < 0.01
    )
    assert similarity_pdf.fingerprint.nunique() == similarity_pdf.text.nunique()


def test_quality_accuracy_on_held_out_labels(spark, medium_source):
    scores_pdf = join_source_table(
        queries.quality_scores(spark, medium_source), medium_source, "labels"
    )
    assert scores_pdf.held_out.tolist() == in_fold(scores_pdf.doc_id, 0, of=5)
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    assert (scores_pdf.predicted == scores_pdf.quality)[
        scores_pdf.held_out
    ].mean() > 0.97


def test_language_detection_accuracy_on_held_out_documents(spark, medium_source):
    languages_pdf = join_source_table(
        queries.document_languages(spark, medium_source), medium_source, "documents"
    )
    assert languages_pdf.held_out.tolist() == in_fold(languages_pdf.doc_id, 1, of=3)
    assert (languages_pdf.lang_pred == languages_pdf.lang)[
        languages_pdf.held_out
    ].mean() > 0.98


def test_packed_pieces_cover_every_document_with_little_padding(spark, small_source):
    pieces_pdf = queries.packed_pieces(spark, small_source).toPandas()
    pieces_by_doc = pieces_pdf.groupby("doc_id")
    assert len(pieces_by_doc) == len(run_sql(small_source, "FROM documents"))
    assert (pieces_by_doc.length.sum() == pieces_by_doc.doc_tokens.max()).all()
    assert pieces_pdf.length.sum() > 0.98 * 2048 * pieces_pdf.sequence_id.nunique()


def test_piece_round_trip_preserves_every_document(spark, small_source):
    result_pdf = queries.piece_round_trip(spark, small_source).toPandas()
    assert len(result_pdf) and result_pdf.parity.all() and result_pdf.round_trip.all()
