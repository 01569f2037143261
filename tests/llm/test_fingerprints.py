"""Test that the hash collision rate of fingerprints matches the generalised Jaccard similarity."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shoptide.llm.__main__ import main
from shoptide.llm.fingerprints import (
    fingerprint_similarity,
    text_fingerprints,
    weighted_fingerprints,
)
from tests.llm.corpus import prose, stored
from tests.support import get_executed_plan

NUM_HASHES = 4000


def jaccard(left: dict, right: dict) -> float:
    pairs = [
        (left.get(term, 0), right.get(term, 0)) for term in left.keys() | right.keys()
    ]
    return sum(map(min, pairs)) / sum(map(max, pairs))


def assert_collision_rate_matches_jaccard(
    fingerprints_df, term_weights: list[dict]
) -> None:
    reference = lit(dict(fingerprints_df.collect())[0])
    for doc_id, rate in fingerprints_df.select(
        "doc_id", fingerprint_similarity(reference, "fingerprint")
    ).collect():
        expected = jaccard(term_weights[0], term_weights[doc_id])
        assert (
            abs(rate - expected)
            <= 4 * math.sqrt(expected * (1 - expected) / NUM_HASHES) + 1 / NUM_HASHES
        )


def test_collision_rate_matches_jaccard_for_real_valued_weights(table):
    term_weights = [
        {"a": 1.0, "b": 2.5, "c": 0.3},
        {"a": 1.0, "b": 2.5, "c": 0.3},
        {"a": 1.001, "b": 1.0, "c": 1.0},
        {"a": 10.0, "b": 25.0, "c": 3.0},
        {"a": 0.5, "d": 1.0},
        {"a": 3.0, "b": 2.0},
        {"z": 7.0},
    ]
    terms = [
        (doc_id, *entry)
        for doc_id, weights in enumerate(term_weights)
        for entry in weights.items()
    ]
    ignored_terms = [(1, "x", 0.0), (1, "y", None), (1, "z", -1.0)]
    terms_df = table(terms + ignored_terms, "doc_id long, term string, weight double")
    assert_collision_rate_matches_jaccard(
        weighted_fingerprints(terms_df, ["doc_id"], NUM_HASHES), term_weights
    )


def test_collision_rate_matches_jaccard_for_word_counts(documents):
    text = prose(200, 1)
    texts = [
        text,
        text.upper(),
        f"{text} {text}",
        prose(150, 1),
        prose(200, 2),
        "the " * 50,
    ]
    fingerprints_df = text_fingerprints(documents(enumerate(texts)), samples=NUM_HASHES)
    assert_collision_rate_matches_jaccard(
        fingerprints_df, [Counter(text.lower().split()) for text in texts]
    )


def test_handles_edge_case_rows(documents):
    long_text = prose(100_000, 1)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b a"),
        (4, "a b a"),
        (None, " b\ta A"),
    ]
    docs += [(5, "a a"), (5, "a b"), (6, long_text), (7, long_text)]
    result_df = text_fingerprints(documents(docs, clashing=True), ["doc_id", "weight"])
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    fingerprints = {row.doc_id: row.fingerprint for row in result_df.collect()}
    assert result_df.count() == 8 and len(set(fingerprints.values())) == 3
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[5] == fingerprints[None]
    )
    assert fingerprints[6] == fingerprints[7] and re.fullmatch(
        "[0-9a-f]{192}", fingerprints[6]
    )
    assert text_fingerprints(documents([])).collect() == []
    with pytest.raises(ValueError, match="multiple"):
        text_fingerprints(documents([]), samples=5)


def test_cli_assigns_same_fingerprint_to_duplicates(spark, sample_data, tmp_path):
    argv = ["fingerprint", sample_data, str(tmp_path / "prints.parquet")]
    main(argv)
    fingerprints = dict(stored(str(tmp_path), "prints", "doc_id", "fingerprint"))
    texts = dict(stored(sample_data, "documents", "doc_id", "text"))
    num_distinct_texts = len(set(texts.values()))
    assert (
        len({(text, fingerprints[doc_id]) for doc_id, text in texts.items()})
        == num_distinct_texts
    )
    assert len(set(fingerprints.values())) > 0.95 * num_distinct_texts
    with pytest.raises(FileExistsError):
        main(argv)
