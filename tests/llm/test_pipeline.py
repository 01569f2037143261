"""Test the corpus pipeline stages individually and end to end."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shoptide.llm import queries, simhash
from shoptide.sources.scratch import materialize
from tests.llm.corpus import stored
from tests.support import assert_same_rows, rows
from tests.test_lost_executors import losing_executors

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs_df, data_dir) -> list:
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    return outputs[1:]


def test_each_stage_drops_expected_documents(spark, table, sample_data):
    valid_ids = {
        doc_id
        for doc_id, quality in stored(sample_data, "labels", "doc_id", "quality")
        if quality
    }
    contaminated_rows = (
        queries.benchmark_overlaps(spark, sample_data).filter("contaminated").collect()
    )
    valid_ids -= {row.doc_id for row in contaminated_rows}
    texts = [
        text
        for doc_id, text in stored(sample_data, "documents", "doc_id", "text")
        if doc_id in valid_ids
    ]
    first, second, third = [
        text for text in texts if 5 < len(set(text.split("\n"))) == text.count("\n") + 1
    ][:3]
    (benchmark_text,), *_ = stored(sample_data, "benchmark", "text")
    cases = {1: first, 2: "BUY!! NOW!! " * 90, 3: first, 4: first.replace("\n", " ")}
    cases |= {5: f"{second} {benchmark_text}", None: third}
    input_rows = [
        (doc_id, text, None, None, len(text)) for doc_id, text in cases.items()
    ]
    docs_df = table(input_rows + input_rows[:1], DOCS_SCHEMA).withColumns(
        dict.fromkeys(
            ["score", "others", "n_lines_removed", "spans", "a.b"], lit("mine")
        )
    )
    *filtered_dfs, mix_df = run_stages(spark, docs_df, sample_data)
    assert [
        [doc_id for (doc_id,) in rows(df.select("doc_id"))] for df in filtered_dfs
    ] == [
        [None, 1, 1, 3, 4, 5],
        [None, 1, 1, 4, 5],
        [None, 1, 5],
        [None, 1],
    ]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert all(
        row.n_chars == len(row.text) and row.others == "mine"
        for row in mix_df.collect()
    )
    assert 2 <= mix_df.count() <= 4


@pytest.mark.parametrize("made", [[], [(None,) * 5] * 2], ids=["no rows", "all null"])
def test_stages_handle_empty_and_all_null_input(spark, table, sample_data, made):
    docs_df = table(made, DOCS_SCHEMA)
    counts = [
        stage(spark, docs_df, sample_data).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[0] in (0, len(made)) and counts[1:] == [
        len(made),
        len(made[:1]),
        len(made),
        0,
    ]


@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.repeated_passages])
def test_executor_loss_does_not_change_results(spark, sample_data, query):
    expected = query(spark, sample_data).collect()
    with losing_executors(spark):
        actual = query(spark, sample_data).collect()
    assert len(expected) > 500
    assert_same_rows(actual, expected)


def test_deduplication_does_not_broadcast_grid_cells(spark, documents, monkeypatch):
    plans = []
    original_connected_components = simhash.connected_components

    def capture_plan(edges_df):
        plans.append(edges_df._jdf.queryExecution().executedPlan().toString())
        return original_connected_components(edges_df)

    monkeypatch.setattr(simhash, "connected_components", capture_plan)
    docs_df = documents([(1, "ba co du"), (2, "Ba co du"), (3, "fe gi ho")])
    deduplicated_df = corpus_pipeline.deduplicate_documents(spark, docs_df, "")
    assert rows(deduplicated_df.select("doc_id")) == [(1,), (3,)]
    assert plans and "Broadcast" not in plans[0]
