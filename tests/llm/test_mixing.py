"""Test source targets against the reference SQL and verify the guarantees of pivotal rounding."""

import random
from collections import defaultdict
from statistics import fmean

import duckdb
import pytest
from pyspark.sql.functions import expr, lit

from shoptide.llm import queries
from shoptide.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.support import assert_same_rows, get_executed_plan, rows

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def test_query_targets_match_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.SOURCE_TARGETS_SQL).fetchall()
    mix_df = queries.source_mix(spark, sample_data)
    assert not any(
        keyword in get_executed_plan(mix_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    actual = mix_df.collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)


def test_multilevel_rounding_stays_within_one_document_of_each_target(table):
    rng = random.Random(1)
    docs_df = table(
        [(n, "w " * rng.randint(1, 9), "aabc"[n % 4]) for n in range(4000)], DOCS
    )
    weights_df = table([("a", 2.0), ("b", 0.4), ("c", 9.0)], WEIGHTS)
    mix_df = mix_sources(docs_df, weights_df, fan_in=8)
    totals = rows(
        mix_df.groupBy("source", "source_size", "target").agg(
            expr("sum(size * copies)")
        )
    )
    (_, size_a, target_a, _), (_, size_b, target_b, _), (_, size_c, target_c, _) = (
        totals
    )
    assert target_c == 2 * size_c and target_a == pytest.approx(5 * target_b)
    assert target_a + target_b + target_c == pytest.approx(
        1.5 * (size_a + size_b + size_c)
    )
    assert all(abs(sampled_size - target) < 9 for *_, target, sampled_size in totals)
    assert rows(mix_sources(docs_df.repartition(5), weights_df, fan_in=8)) == rows(
        mix_df
    )


def test_sampling_probability_is_independent_of_document_size(table):
    sizes = [1, 2, 5, 40]
    docs_df = table([(n, "w " * sizes[n % 4], f"s{n // 4}") for n in range(8000)], DOCS)
    copies_by_size = defaultdict(list)
    for row in mix_sources(
        docs_df, assign_cyclic_weights(docs_df, [1]), volume=0.3, fan_in=2
    ).collect():
        copies_by_size[row.size].append(row.copies)
    assert [fmean(copies_by_size[size]) for size in sizes] == pytest.approx(
        [0.3] * 4, abs=0.04
    )


def test_weights_cycle_by_code_point_with_null_last(table):
    docs_df = table(
        [(1, "", source) for source in ["é", None, "a", "Z", "", "a"]], DOCS
    )
    weights = dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect())
    assert weights == {"": 3, "Z": 1, "a": 2, "é": 3, None: 1}


def test_handles_edge_case_rows(table):
    docs = [(1, "a b", None), (1, "a b", None), (1, "a b", "unlisted"), (2, None, None)]
    docs += [(3, "", "blank"), (None, "x\xa0y\x0bz " * 50_000, "")]
    weights_df = table(
        [(None, 1.0), ("", 1.0), ("blank", 1.0), ("unlisted", None)], WEIGHTS
    )
    conflicting_columns = dict.fromkeys(
        ["size", "weight", "rate", "source_key"], lit("mine")
    )
    mix_df = mix_sources(
        table(docs, DOCS).withColumns(conflicting_columns), weights_df, volume=5
    )
    assert rows(
        mix_df.select("doc_id", "size", "source_size", "target", "copies", "rate")
    ) == [
        (None, 100_000, 100_000, 200_000, 2, "mine"),
        (1, 2, 2, 0, 0, "mine"),
        (1, 2, 4, 8, 2, "mine"),
        (1, 2, 4, 8, 2, "mine"),
        (2, 0, 4, 8, 0, "mine"),
        (3, 0, 0, 0, 0, "mine"),
    ]
    assert rows(explode_copies(mix_df).groupBy("copy_no").count()) == [(1, 3), (2, 3)]
    assert queries.build_standard_mix(table([], DOCS)).collect() == []
