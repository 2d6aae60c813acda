from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, regexp_replace

from fieldmart.llm.fingerprints import (
    PrefixHasher,
    with_common_extensions,
    fingerprint_documents,
    with_next_text,
)
from tests.llm.support import collect_and_verify_rows, documents, make_edge_case_rows
from tests.support import get_max_partition_fraction, get_physical_plan

TEXTS = st.text("ab\0\U0010ffff", max_size=40)


def likeness(left, right):
    overlap = len(commonprefix([left, right])) + len(
        commonprefix([left[::-1], right[::-1]])
    )
    return (
        min(overlap, len(left), len(right)) / max(len(left), len(right))
        if left or right
        else 1
    )


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_common_extensions_match_character_comparison(
    left_prefix, right_prefix, middle, suffix
):
    left = left_prefix + middle + suffix
    right = right_prefix + middle + suffix[::-1]
    hasher = PrefixHasher()
    left_hashes = hasher(left)
    right_hashes = hasher(right)

    expected = len(commonprefix([middle + suffix, middle + suffix[::-1]]))
    assert (
        left_hashes.extension(len(left_prefix), right_hashes, len(right_prefix))
        == expected
    )
    assert left_hashes.likeness(right_hashes) == likeness(left, right)
    assert (left_hashes.digest() == right_hashes.digest()) == (left == right)


def test_thue_morse_strings_do_not_collide():
    parities = [i.bit_count() % 2 for i in range(4096)]
    left, right = (
        "".join(letters[bit] for bit in parities) for letters in ("ab", "ba")
    )
    assert PrefixHasher()(left).digest() != PrefixHasher()(right).digest()


def test_fingerprints_and_edit_similarity_on_edge_case_rows(spark):
    rows = make_edge_case_rows()
    edited_text = regexp_replace("text", "^(.{20})...", "$1#")
    result_df = fingerprint_documents(
        documents(spark, rows).withColumn("new", edited_text), edit=edited_text
    )
    result_rows = collect_and_verify_rows(result_df, rows)

    assert len({row.fingerprint for row in result_rows}) == len(
        {text or "" for _, text in rows}
    )
    for row in result_rows:
        assert row.near_edit == likeness(row.text or "", row.new or "")
        assert row.edit_fingerprint == PrefixHasher()(row.new or "").digest()


def test_common_extensions_handle_arbitrary_offsets(spark):
    pairs = [(0, 0), (1, 0), (3, 0), (6, 0), (9, 0), (-1, 0), ("NULL", 0)]
    offsets = expr(
        f"array({', '.join(f'struct({a} a, {b} b)' for a, b in pairs)}, NULL)"
    )
    rows = [(1, "banana"), (2, None)]
    result_rows = collect_and_verify_rows(
        with_common_extensions(documents(spark, rows), lit("ananas"), offsets), rows
    )
    assert [row.extensions for row in result_rows] == [
        [0, 5, 3, 0, 0, 0, 0, 0],
        [0] * 8,
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, "alone")],
        make_edge_case_rows(),
        [(2**60 + n * n, str(n)) for n in range(1500)],
    ],
    ids=["empty", "one", "odd", "many"],
)
def test_with_next_text_pairs_each_document_with_its_successor(spark, rows):
    def sort_key(row):
        return row[0] is not None, row[0], row[1] is not None, (row[1] or "").encode()

    sorted_rows = sorted(rows, key=sort_key, reverse=True)
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    result_rows = collect_and_verify_rows(with_next_text(documents(spark, rows)), rows)
    actual = [(row.doc_id, row.text, row.next_text) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.usefixtures("as_if_large")
def test_with_next_text_shuffles_once_without_skew(spark):
    paired_df = with_next_text(
        spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    )
    assert get_physical_plan(paired_df).count("Exchange ") == 1
    assert get_max_partition_fraction(paired_df) < 0.3
    assert fingerprint_documents(documents(spark, [])).collect() == []
