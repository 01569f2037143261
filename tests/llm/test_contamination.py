"""Test contamination detection against a brute-force comparison of all windows and items."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import concat_ws, lit

from shoptide.llm import contamination, queries
from shoptide.llm.contamination import (
    OverlapSettings,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.corpus import prose, stored, words
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str, items: list[tuple], overlap: OverlapSettings
) -> tuple[int, list[int]]:
    doc_words, matches_by_window = text.split(), {}
    for item_id, item_words in ((n, item.split()) for n, item in items):
        length = min(len(item_words), overlap.window)
        for start in range(
            len(doc_words) - length + 1 if length >= overlap.min_words else 0
        ):
            for offset in range(len(item_words) - length + 1):
                mismatches = sum(
                    map(
                        str.__ne__,
                        doc_words[start : start + length],
                        item_words[offset:],
                    )
                )
                if mismatches <= overlap.substitutions * length // overlap.window:
                    matches_by_window.setdefault((start, length), []).append(
                        (mismatches, item_id)
                    )
    matched_positions = {
        start + i for start, length in matches_by_window for i in range(length)
    }
    return len(matched_positions), sorted(
        {min(matches)[1] for matches in matches_by_window.values()}
    )


@pytest.mark.parametrize(
    "filter_bits", [64, 2**28], ids=["overfull filter", "roomy filter"]
)
def test_random_texts_match_brute_force(documents, table, monkeypatch, filter_bits):
    monkeypatch.setattr(contamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(2)
    overlap = OverlapSettings(window=8, substitutions=2, min_words=6)
    texts = [" ".join(rng.choices("abcd", k=n % 20)) for n in range(140)]
    items = list(enumerate(texts[:15]))
    docs = list(enumerate(texts[15:]))
    marked_df = mark_contamination(documents(docs), table(items, ITEMS_SCHEMA), overlap)
    expected = [
        (doc_id, *brute_force_contamination(text, items, overlap))
        for doc_id, text in docs
    ]
    assert rows(marked_df.select("doc_id", "n_words_matched", "item_ids")) == expected
    assert 10 < sum(count > 0 for _, count, _ in expected) < 100


def test_templated_items_match_brute_force(documents, table):
    rng = random.Random(3)
    overlap = OverlapSettings(window=8, substitutions=1, min_words=8)
    texts = [
        "a b {} c d {} e f".format(*rng.choices(range(60), k=2)) for _ in range(200)
    ]
    items = list(enumerate(texts[:40]))
    docs = list(enumerate(texts[30:]))
    marked_df = mark_contamination(documents(docs), table(items, ITEMS_SCHEMA), overlap)
    expected = [
        (doc_id, *brute_force_contamination(text, items, overlap))
        for doc_id, text in docs
    ]
    assert rows(marked_df.select("doc_id", "n_words_matched", "item_ids")) == expected


def test_shared_template_avoids_all_pairs_comparison(spark):
    """An all-pairs comparison would evaluate 400 million window pairs."""

    def make_templated_df(id_column: str):
        text = concat_ws("", lit(f"{prose(12, 1)} {id_column}"), "id")
        return spark.range(20_000).select("id", text).toDF(id_column, "text")

    marked_df = mark_contamination(
        make_templated_df("doc_id"),
        make_templated_df("item_id"),
        OverlapSettings(substitutions=1),
    )
    assert rows(marked_df.groupBy("item_ids").count()) == [([0], 20_000)]


def test_matches_with_two_substitutions_but_not_three(documents, table):
    item_words = words(13, seed=1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("X" if i in positions else word for i, word in enumerate(item_words))
        for positions in substitutions
    ]
    clean_df = drop_contaminated(
        documents(enumerate(texts)), table([(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert [substitutions[doc_id] for doc_id, _ in rows(clean_df)] == list(
        combinations(range(13), 3)
    )


def test_handles_edge_case_rows(documents, table):
    leaked_text = prose(20, 1)
    null_id_text = prose(20, 2)
    items_df = table(
        [
            (7, leaked_text),
            (7, leaked_text),
            (8, None),
            (9, ""),
            (10, "the"),
            (None, null_id_text),
        ],
        ITEMS_SCHEMA,
    )
    docs = [
        (1, None),
        (2, ""),
        (3, leaked_text),
        (3, leaked_text),
        (3, "the end"),
        (4, null_id_text),
    ]
    docs += [
        (None, leaked_text.upper().replace(" ", "!!\n")),
        (5, f"{prose(80_000, 3)} “{leaked_text}”"),
    ]
    marked_df = mark_contamination(documents(docs, clashing=True), items_df)
    assert rows(
        marked_df.select("doc_id", "contaminated", "spans", "item_ids", "seed")
    ) == [
        (None, True, [(0, 20)], [7], "mine"),
        (1, False, [], [], "mine"),
        (2, False, [], [], "mine"),
        (3, False, [], [], "mine"),
        (3, True, [(0, 20)], [7], "mine"),
        (3, True, [(0, 20)], [7], "mine"),
        (4, True, [(0, 20)], [], "mine"),
        (5, True, [(80_000, 80_020)], [7], "mine"),
    ]
    assert drop_contaminated(documents(docs), table([], ITEMS_SCHEMA)).count() == len(
        docs
    )
    assert mark_contamination(documents([]), items_df).collect() == []


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(text) for (text,) in stored(sample_data, "benchmark", "text")]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in stored(sample_data, "documents", "doc_id", "text")
    ]
    expected_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    marked_rows = queries.benchmark_overlaps(spark, sample_data).collect()
    assert (
        expected_ids
        and {row.doc_id for row in marked_rows if row.contaminated} == expected_ids
    )
