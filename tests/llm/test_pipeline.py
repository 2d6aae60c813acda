import os

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from fieldmart.runtime import materialize_table
from tests.llm.support import documents, make_edge_case_rows, generate_text

PASSAGE = generate_text(70, 100)

# The token is a dummy credential for testing.
INJECTED_DOCS = {
    50: generate_text(80, 0),
    51: generate_text(80, 2).upper()[:3] + generate_text(80, 2)[3:] + " kato",
    52: f"{generate_text(60, 52)}.{PASSAGE}.",
    53: f"{PASSAGE}, {generate_text(60, 53)}",
    54: f"{generate_text(60, 54)} token = \"{'5e' * 20}\"",
    55: "12345 ### 678",
}


def make_corpus(spark, rows):
    """Build documents with language, length, and columns that collide with stage internals."""
    lang = when(col("text").rlike("ün|eit"), "bb").when(
        col("text").rlike("ст|ко"), "cc"
    )
    metadata_cols = {
        "lang": lang.when(col("doc_id") != 903, "aa"),
        "n_chars": length("text"),
    }
    colliding_cols = dict.fromkeys(
        ["score", "is_first", "kept", "secrets", "document"], lit("mine")
    )
    return documents(spark, rows).withColumns(metadata_cols | colliding_cols)


def test_each_stage_changes_only_targeted_documents(spark):
    clean_docs = {n: generate_text(80, n, "bb" if n % 2 else "aa") for n in range(20)}
    docs_df = materialize_table(
        make_corpus(
            spark, [*clean_docs.items(), *INJECTED_DOCS.items(), *make_edge_case_rows()]
        )
    )
    snapshots = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_table(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        snapshots.append(docs_df.collect())

    def get_affected_ids(stage_index):
        before, after = snapshots[stage_index : stage_index + 2]
        return {row.doc_id for row in before if before.count(row) > after.count(row)}

    assert get_affected_ids(0) - {903, 2**63 - 1} == {55, 900, 901, 902, None}
    assert (get_affected_ids(1), get_affected_ids(2), get_affected_ids(3)) == (
        {50, 51, 904},
        {52, 53},
        {54},
    )
    final_texts = {row.doc_id: row.text for row in snapshots[-1]}
    assert (final_texts[52], final_texts[53]) == (
        f"{generate_text(60, 52)}..",
        f", {generate_text(60, 53)}",
    )
    assert final_texts[54] == f'{generate_text(60, 54)} token = "[SECRET]"'
    assert all(
        row.n_chars == len(row.text) and row.score == "mine" for row in snapshots[-1]
    )


@pytest.mark.parametrize("rows", [[], [(1, PASSAGE), (2, PASSAGE), (3, None)]])
def test_run_packs_retained_documents(spark, tmp_path, rows):
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert {piece.doc_id for piece in pieces} == ({1} if rows else set())
    assert tokenizer.decode(token_ids[:-1]) == (PASSAGE if rows else "")


def test_cli_writes_padded_sequences(spark, tmp_path):
    make_corpus(spark, [(1, PASSAGE), (2, generate_text(40, 2))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main(
        [f"--source={tmp_path}", f"--output={tmp_path}/out", "--local-cores=4"]
    )

    sequences = spark.read.parquet(f"{tmp_path}/out").collect()
    token_ids = np.array([np.frombuffer(row.ids, "<u4") for row in sequences])
    assert token_ids.shape[1] == 2048 and (token_ids == 1).sum() == 2
