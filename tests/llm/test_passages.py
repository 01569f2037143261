"""Test passage deduplication against a brute-force reference that tracks every window seen."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm import passages, queries
from shoptide.llm.passages import remove_duplicate_passages
from shoptide.llm.run_index import RunIndex
from tests.llm.corpus import prose, stored
from tests.support import rows

STRINGS = st.lists(
    st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=6
)


def brute_force_passages(
    docs: list[tuple], length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes
    return results


def outcome(result_df) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    }


@settings(deadline=None)
@given(STRINGS)
def test_bwt_and_matching_statistics_agree_with_suffix_array(strings):
    text = [s for n, string in enumerate(strings) for s in (*string, n - len(strings))]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    index = RunIndex.of(strings)
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[s - 1] for s in suffix_array
    ]
    _, sources, lengths = map(
        np.concatenate, zip(*index.matching_statistics(7), strict=True)
    )
    for predecessor, start in zip(suffix_array, suffix_array[1:], strict=False):
        assert sources[start] == predecessor
        assert lengths[start] == len(commonprefix([text[predecessor:], text[start:]]))


def test_duplicates_add_few_bwt_runs():
    text = prose(300, seed=1).encode()
    assert (
        len(RunIndex.of([text] * 50).lengths) < len(RunIndex.of([text]).lengths) + 100
    )


@pytest.mark.parametrize(
    ("length", "letters"), [(1, "abcdefé"), (6, "abé"), (17, "ab")]
)
def test_random_texts_match_brute_force(documents, length, letters):
    rng = random.Random(length)
    docs = [
        (n - 9, "".join(rng.choices(letters, k=rng.randrange(150)))) for n in range(40)
    ]
    assert outcome(
        remove_duplicate_passages(documents(docs), length)
    ) == brute_force_passages(docs, length)


def test_splitting_oversized_shards_preserves_result(documents, monkeypatch):
    calls, original_routes = [], passages._routes
    monkeypatch.setattr(
        passages, "_routes", lambda *args: calls.append(1) or original_routes(*args)
    )
    shared_text = prose(3, seed=0)
    docs = [
        (n, f"{prose(3, n % 50)} {shared_text} {prose(3, n % 7)}") for n in range(200)
    ]
    docs += [(200, "a" * 3000), (201, "abc" * 500), (202, prose(300, 1) * 2)]
    result_df = remove_duplicate_passages(
        documents(docs).repartition(3), 20, shard_bytes=800
    )
    assert outcome(result_df) == brute_force_passages(docs, 20)
    assert len(calls) > 1


def test_handles_edge_case_rows(documents):
    first = "é" + prose(40, 1)
    second = prose(40, 2)
    long_text = prose(60_000, 3)
    docs = [
        (1, first),
        (1, first),
        (2, None),
        (3, ""),
        (None, first),
        (4, long_text),
        (5, long_text + "!"),
    ]
    same_id_docs = [(6, f"<{second}"), (6, f"{second}>")]
    actual = remove_duplicate_passages(
        documents(docs + same_id_docs, clashing=True)
    ).collect()
    retained_texts = sorted(
        (row.doc_id or 0, bytes(row.kept).decode()) for row in actual
    )
    assert retained_texts[:7] == [
        (0, ""),
        (1, first),
        (1, first),
        (2, ""),
        (3, ""),
        (4, long_text),
        (5, "!"),
    ]
    assert sorted(len(text) for _, text in retained_texts[7:]) == [1, len(second) + 1]
    assert {(row.start, row.data, row.id_key, row["a.b"]) for row in actual} == {
        ("mine",) * 4
    }
    assert remove_duplicate_passages(documents([])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, sample_data):
    docs = stored(sample_data, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert rows(queries.repeated_passages(spark, sample_data)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force_passages(docs, 100).items()
    ]


def test_index_excludes_text_without_candidate_matches(monkeypatch):
    indexed, build_index = [], RunIndex.of
    monkeypatch.setattr(
        RunIndex, "of", lambda strings: indexed.extend(strings) or build_index(strings)
    )
    shared_prefix = prose(40, 0).encode()
    segments = [
        ((n, 0, 0), shared_prefix + f"{n}{prose(40, n)}".encode(), False)
        for n in (1, 2, 3)
    ]
    spans = (
        passages._classify_spans(segments, 100)
        .select(["id_key", "start", "end"])
        .to_pylist()
    )
    assert [tuple(row.values()) for row in spans] == [
        (n, 0, len(shared_prefix)) for n in (2, 3)
    ]
    assert indexed == [shared_prefix]


def test_anchors_match_across_partitions(documents):
    docs = [
        (n, f"{prose(30, n % 9)} {prose(30, 100 + n)} {prose(30, n % 4)}")
        for n in range(60)
    ]
    result_df = remove_duplicate_passages(documents(docs + docs[:9]).repartition(7))
    assert outcome(result_df) == brute_force_passages(docs, 100)


def test_handles_shard_too_large_for_packed_sort_keys():
    data = random.Random(0).randbytes(2**21)
    duplicate_mask = RunIndex.of([data, data[:110]]).seen_before(100)
    assert np.flatnonzero(duplicate_mask).tolist() == list(range(2**21 + 1, 2**21 + 12))
