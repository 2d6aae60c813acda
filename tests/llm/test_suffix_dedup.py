from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmart.llm.anchors import iter_anchored_runs
from fieldmart.llm.arrays import flatten_bytes
from fieldmart.llm.suffix_array import lcp_array, suffix_array
from fieldmart.llm.suffix_dedup import (
    mark_repeats,
    remove_repeats,
    with_deduplicated_text,
)
from tests.llm.support import (
    collect_and_verify_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)


def sliding_windows(data, window_size):
    return [
        data[start : start + window_size]
        for start in range(len(data) - window_size + 1)
    ]


def assert_matches_brute_force(spark, rows, window_size, **options):
    window_counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows((text or "").encode(), window_size)
    )
    result_rows = collect_and_verify_rows(
        remove_repeats(documents(spark, rows), window_size, **options), rows
    )
    for row in result_rows:
        data = (row.text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(sliding_windows(data, window_size)):
            if window_counts[window] > 1:
                removed_mask[start : start + window_size] = True
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        assert list(map(tuple, row.removed_spans)) == [
            (run[0], run[-1] + 1) for run in spans
        ]
        assert row.kept == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
    return result_rows


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 255]), max_size=200), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats):
    text = bytes(symbols * repeats + [1])
    suffix_offsets = suffix_array(np.frombuffer(text, np.uint8))
    suffixes = [text[start:] for start in suffix_offsets]

    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        lcp_array(np.frombuffer(text, np.uint8), suffix_offsets).tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 9))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes
):
    anchor_by_window, positions = {}, []
    for runs in iter_anchored_runs(
        *flatten_bytes(pa.array(texts, pa.string())), 9, anchor_bytes
    ):
        for text_index, start, stop, anchor, may_have_repeats in zip(*runs):
            windows = sliding_windows(texts[text_index], 9)[start:stop]
            assert may_have_repeats or len(set(windows)) == len(windows)
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            positions += [(text_index, offset) for offset in range(start, stop)]
    assert positions == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 8)
    ]


def test_handles_edge_case_rows_boundaries_and_overlaps(spark):
    passage = generate_text(90, 1)
    texts = [
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{passage[210:409]}>",
        f"({passage[210:409]})",
        "x" * 200,
        "y" * 201,
        "pump " * 20_000,
        generate_text(90, 2)[:150],
        generate_text(90, 2)[150:300],
        generate_text(90, 2),
        f"{generate_text(50, 3)}|{generate_text(50, 4)}|{generate_text(50, 3)}",
        generate_text(30_000, 904)[65_400:65_700],
    ]
    result_rows = assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], 200
    )
    assert {row.doc_id for row in result_rows if row.removed_spans} == {
        0,
        1,
        5,
        6,
        10,
        11,
        904,
        -(2**62),
    }


def test_frequent_passage_is_split_by_longer_anchors(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (
            n,
            f"{generate_text(9, n)} {generate_text(6, -1, 'cc')} {generate_text(9, 500 + n)}",
        )
        for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, 40, pieces_per_anchor=3)


def test_deduplicated_text_drops_partial_utf8_characters(spark):
    passage = generate_text(60, 1)
    rows = [(1, f"aé{passage}éb"), (2, f"cĩ{passage}üd"), (3, None), (4, "é")]
    deduplicated_df = with_deduplicated_text(
        mark_repeats(documents(spark, rows))
    ).select("doc_id", "text")
    assert dict(deduplicated_df.collect()) == {1: "ab", 2: "cd", 3: None, 4: "é"}


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [], 200)
