"""Test the quality classifier on held-out labels and its trees against a reference traversal."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptide.llm import queries
from shoptide.llm.boosting import BoostedTrees
from shoptide.llm.quality import (
    TEXT_FEATURE_NAMES,
    fit_quality_model,
    quality_score,
    text_statistics,
)
from tests.llm.corpus import prose, stored
from tests.support import rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    points = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    labels = (points[:, 0] ** 2 + points[:, 1] ** 2 < 0.5).astype(float)
    model = BoostedTrees.fit(points[:3000], labels[:3000])
    probabilities = model.probabilities(points[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.96
    for point, probability in zip(points[3000:3020], probabilities, strict=False):
        margin = model.base
        for tree, leaves in enumerate(model.leaves):
            node, n_internal_nodes = 0, len(leaves) - 1
            while node < n_internal_nodes:
                goes_right = (
                    point[model.features[tree, node]] > model.thresholds[tree, node]
                )
                node = 2 * node + 1 + goes_right
            margin += leaves[node - n_internal_nodes]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_text_statistics_match_known_values():
    actual = dict(
        zip(
            TEXT_FEATURE_NAMES,
            text_statistics("The the cat.\nNo 42!\nNo 42!"),
            strict=True,
        )
    )
    expected = {
        "characters": 26,
        "words": 7,
        "stop_word_share": 4 / 7,
        "distinct_word_share": 4 / 7,
        "doubled_word_share": 1 / 7,
        "repeated_pair_share": 1 / 7,
        "repeated_line_share": 1 / 3,
        "upper_share": 3 / 26,
        "digit_share": 4 / 26,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert text_statistics("") == [0] * len(TEXT_FEATURE_NAMES)


def test_predicts_held_out_labels_without_leakage(spark, sample_data):
    scored = sorted(queries.quality_scores(spark, sample_data).collect())
    labels = dict(stored(sample_data, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out if labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.85 * len(predictions)

    flipped_col = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    flipped_labels_df = queries.read_corpus_table(
        spark, sample_data, "labels"
    ).withColumn("quality", flipped_col)
    docs_df = queries.read_corpus_table(spark, sample_data).repartition(3)
    rescored = rows(
        docs_df.select(
            "doc_id", queries.fit_and_score_quality(docs_df, flipped_labels_df)
        )
    )
    assert rescored == [(row.doc_id, row.score) for row in scored]


def test_fit_respects_max_rows(documents, table):
    docs_df = documents((n, prose(9, n)) for n in range(50))
    model = fit_quality_model(
        docs_df, table([(n, 1) for n in range(500)], LABELS_SCHEMA), max_rows=9
    )
    assert model.base == pytest.approx(math.log(9 + 1))


def test_handles_edge_case_rows(documents, table):
    docs = [(n, prose(40 + n, n) if n % 2 else "$$$ " * n) for n in range(60)]
    edge_cases = [
        (None, None),
        (70, ""),
        (71, prose(100_000, 1)),
        docs[1],
        docs[1],
        (1, "🦑"),
    ]
    labels = [(n, n % 2) for n in range(60)] + [(None, 1), (70, None), (99, 0), (1, 1)]
    model = fit_quality_model(
        documents(docs + edge_cases, clashing=True), table(labels, LABELS_SCHEMA)
    )
    scores = [
        s
        for (s,) in documents(edge_cases, clashing=True)
        .select(quality_score(model))
        .collect()
    ]
    assert scores[0] == scores[1] < 0.3 and scores[3] == scores[4] > 0.7
    full_text_features = np.array([text_statistics(edge_cases[2][1])])
    assert scores[2] == pytest.approx(model.probabilities(full_text_features)[0])
    empty_model = fit_quality_model(documents([]), table([], LABELS_SCHEMA))
    assert rows(
        documents(edge_cases).select(quality_score(empty_model)).distinct()
    ) == [(0.5,)]
    assert documents([]).select(quality_score(model)).collect() == []
