"""Test SimHash groups against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shoptide.llm import queries
from shoptide.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shoptide.sources.scratch import materialize
from tests.llm.corpus import prose, stored
from tests.support import get_executed_plan, rows


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    )
    return int("0" + "".join(majority_bits), 2)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 4), (2, 32), (2, 16), (3, 8)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(table, distance, segments):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.choice([0, 1, 62, 63, *range(0, 64, 5)])
        )
    signed = sorted({(value + 2**63) % 2**64 - 2**63 for value in fingerprints})
    pairs = combinations(signed, 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert (
        rows(
            find_near_duplicate_pairs(
                table(zip(signed), "fingerprint long"), distance, segments
            )
        )
        == expected
    )


def test_groups_near_duplicates_in_sample_corpus(spark, sample_data):
    docs = stored(sample_data, "documents", "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]
    assert rows(queries.near_duplicates(spark, sample_data)) == expected


def test_handles_edge_case_rows(documents):
    long_text = prose(70_000, 1)
    docs = [(1, None), (2, ""), (3, " \t"), (4, "Ab É"), (4, "Ab É"), (None, "ab\x0bÉ")]
    docs += [
        (5, "ab é"),
        (5, "ab\xa0é"),
        (6, long_text),
        (7, f"{long_text} more"),
        (None, "alone"),
    ]
    docs_df = documents(docs, clashing=True)
    actual = [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in find_near_duplicate_groups(docs_df).collect()
    ]
    groups = [1, 1, 1, 4, 4, 4, 5, 5, 6, 6, None]
    expected = [
        (doc_id, fingerprint(text), group)
        for (doc_id, text), group in zip(docs, groups, strict=True)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (4,),
        (5,),
        (5,),
        (6,),
    ]
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_grid_cell_join_does_not_broadcast_small_input(table):
    fingerprints_df = materialize(table(zip(range(50)), "fingerprint long"))
    plan = get_executed_plan(find_near_duplicate_pairs(fingerprints_df))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
