"""Tests that stores produce the same result when batches are split, replayed or interrupted."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptide.cli import main
from shoptide.codes import PAIR_KEYS
from shoptide.operators.activity import complete_actions, facets
from shoptide.plans.features import PAIR_ACTIVITY_REFRESH_SQL, PROFILE_UPSERT_SQL
from shoptide.sources.catalog import declare_table
from shoptide.sources.folders import publishing
from shoptide.sources.schemas import LOG, PROFILE_UPDATES, PROFILES
from shoptide.sources.scratch import materialize, release, get_checkpoint_folder
from shoptide.sources.tables import Tables
from shoptide.stores import activity, keyed_table
from shoptide.stores.activity import RECORDS_SCHEMA, ActivityStore
from shoptide.stores.keyed_table import KeyedTable
from shoptide.stores.profiles import ProfileStore
from tests import hostile
from tests.support import Stopped, assert_matches_sql, rows, stopping, write_text


def test_failed_write_publishes_nothing(spark, tmp_path):
    with pytest.raises(Stopped), publishing(
        spark, str(tmp_path / "out")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise Stopped
    assert list(tmp_path.iterdir()) == []


def test_publishing_does_not_overwrite_concurrently_created_dir(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(
        spark, str(tmp_path / "out")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        write_text(tmp_path / "out" / "theirs", [])
    assert [path.name for path in tmp_path.rglob("*")] == ["out", "theirs"]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"


def test_release_deletes_only_scratch_tables(spark, hostile_data):
    profiles_df = Tables(spark, hostile_data).profiles
    materialized_df = materialize(profiles_df)
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (profiles_df, materialized_df)
    ]
    release(profiles_df, materialized_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


def test_dropping_external_table_keeps_data_files(spark, hostile_data):
    tables = Tables(spark, hostile_data)
    declare_table(
        spark, "declared_profiles", PROFILES, tables.path("user_info"), permanent=True
    )
    rows_before = rows(spark.table("declared_profiles"))
    spark.sql("DROP TABLE declared_profiles")
    assert rows_before == rows(tables.profiles)


def test_upserts_replace_by_key_and_compact_into_snapshots(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 3)
    stored_table = KeyedTable(spark, str(tmp_path), PROFILES, ["user_id"])
    assert rows(stored_table.read()) == []
    stored_table.replace(
        0, table([(None, 0, 0), (1, 0, 0), (1, 0, 1), (9, 0, 0), (9, 0, 0)], PROFILES)
    )
    for version in range(1, 5):
        stored_table.upsert(
            version, table([(1, version, 0), (1 + version, version, 0)], PROFILES)
        )
    upserted_rows = [(1, 4, 0), (2, 1, 0), (3, 2, 0), (4, 3, 0), (5, 4, 0)]
    assert rows(stored_table.read()) == [
        (None, 0, 0),
        *upserted_rows,
        (9, 0, 0),
        (9, 0, 0),
    ]
    assert [path.removeprefix(str(tmp_path)) for path in stored_table.superseded()] == [
        "/snapshots/version=0",
        *(f"/changes/version={version}" for version in (1, 2, 3)),
    ]


class TestProfileStore:
    def test_merges_out_of_order_and_replayed_batches(
        self, spark, table, hostile_data, tmp_path
    ):
        updates = hostile.tables()["profile_updates"]
        random.Random(1).shuffle(updates)
        store = ProfileStore(spark, str(tmp_path))
        for offset in (0, 1, 2, 0):
            store.initialise(Tables(spark, hostile_data).profiles)
            store.merge(table(updates[offset::3], PROFILE_UPDATES))
        assert_matches_sql(store.read(), hostile_data, PROFILE_UPSERT_SQL)

    def test_late_update_does_not_restore_deleted_profile(self, spark, table, tmp_path):
        def merge_update(update_id, day, erased):
            update = update_id, 1, datetime(2023, 10, day), erased, 5, 1
            store.merge(table([update], PROFILE_UPDATES))

        store = ProfileStore(spark, str(tmp_path))
        store.initialise(table([(1, 2, 0)], PROFILES))
        merge_update(1, day=20, erased=True)
        merge_update(2, day=10, erased=False)
        assert rows(store.read()) == []
        merge_update(3, day=20, erased=False)
        assert rows(store.read()) == [(1, 5, 1, datetime(2023, 10, 20))]

    def test_interrupted_merge_is_atomic_and_retry_succeeds(
        self, spark, hostile_data, tmp_path
    ):
        tables = Tables(spark, hostile_data)
        store = ProfileStore(spark, str(tmp_path))
        command = ["merge-profiles", tables.path("profile_updates"), str(tmp_path)]
        assert main(command) == 1
        with stopping("changes/version=1"), pytest.raises(Stopped):
            main([*command, "--profiles", tables.path("user_info")])
        assert rows(store.read().drop("changed_at")) == rows(tables.profiles)
        assert main(command) == 0
        assert_matches_sql(store.read(), hostile_data, PROFILE_UPSERT_SQL)


class TestActivityStore:
    def test_deduplicates_overlapping_batches(self, spark, hostile_data, tmp_path):
        tables = Tables(spark, hostile_data)
        store = ActivityStore(spark, str(tmp_path))
        store.initialise(tables.log)
        store.merge(tables.feed.filter("record_id < 600"))
        store.merge(tables.feed.filter("record_id > 300"))
        command = ["refresh-activity", tables.path("log_feed"), str(tmp_path)]
        assert main([*command, "--log", tables.path("user_log")]) == 0
        assert_matches_sql(store.read(), hostile_data, PAIR_ACTIVITY_REFRESH_SQL)

    @pytest.mark.parametrize(
        "step", ["facets/changes/version=1", "counts/changes/version=1"]
    )
    def test_next_merge_completes_interrupted_merge(
        self, spark, hostile_data, tmp_path, step
    ):
        tables = Tables(spark, hostile_data)
        store = ActivityStore(spark, str(tmp_path))
        store.initialise(tables.log)
        rows_before = rows(store.read())
        with stopping(step), pytest.raises(Stopped):
            store.merge(tables.feed.filter("record_id < 600"))
        assert rows(store.read()) == rows_before
        store.merge(tables.feed)
        assert_matches_sql(store.read(), hostile_data, PAIR_ACTIVITY_REFRESH_SQL)

    def test_single_pair_merge_reads_only_its_bucket(
        self, spark, table, hostile_data, tmp_path
    ):
        tables = Tables(spark, hostile_data)
        store = ActivityStore(spark, str(tmp_path), buckets=5)
        store.initialise(tables.log)
        store.merge(tables.feed)
        batch_df = table([(-1, 3, 1, 1, -7, 1, "1111", 2)], RECORDS_SCHEMA)
        (target_bucket,) = store.buckets.of(batch_df)
        other_bucket_files = list(
            tmp_path.rglob(f"bucket=[!{target_bucket}]/*.parquet")
        )
        for file in other_bucket_files:
            file.write_bytes(b"unreadable")
        ActivityStore(spark, str(tmp_path)).merge(batch_df)
        inserted_rows = rows(store.read([target_bucket]).filter("merchant_id = -7"))
        assert len(other_bucket_files) > 10 and inserted_rows == [
            (3, -7, 1, 1, 1, 1, 0, 0, 1, 0, "inserted")
        ]

    def test_compaction_limits_dirs_read(
        self, spark, hostile_data, tmp_path, monkeypatch, capsys
    ):
        monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
        tables = Tables(spark, hostile_data)
        store = ActivityStore(spark, str(tmp_path), buckets=2)
        store.initialise(tables.log)
        for batch_index in range(5):
            store.merge(tables.feed.filter(f"pmod(record_id, 5) <= {batch_index}"))
            assert main(["superseded", str(tmp_path)]) == 0
            for superseded_dir in capsys.readouterr().out.splitlines():
                for file in Path(superseded_dir.removeprefix("file:")).rglob(
                    "*.parquet"
                ):
                    file.write_bytes(b"unreadable")
        for stored_table in (store.records, store.facets, store.counts):
            assert (
                len(
                    {Path(file).parents[1] for file in stored_table.read().inputFiles()}
                )
                <= 2
            )
        assert len(store.facets.superseded()) == 6
        assert_matches_sql(store.read(), hostile_data, PAIR_ACTIVITY_REFRESH_SQL)

    def test_rejects_unbucketed_store(self, spark, tmp_path):
        (tmp_path / "counts" / "snapshots").mkdir(parents=True)
        with pytest.raises(FileExistsError, match="without buckets"):
            ActivityStore(spark, str(tmp_path))


def test_initial_load_computes_facets_with_one_shuffle(
    spark, hostile_data, tmp_path, monkeypatch
):
    written_dfs = []
    original_write = keyed_table.Versions.write
    monkeypatch.setattr(
        keyed_table.Versions,
        "write",
        lambda *args: written_dfs.append(args[-1]) or original_write(*args),
    )
    ActivityStore(spark, str(tmp_path)).initialise(Tables(spark, hostile_data).log)
    plan = written_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in written_dfs[0].columns and plan.count("Exchange") == 1


def test_counts_are_exact_for_skewed_user_in_initial_load(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(activity, "ACTIONS_PER_TASK", 10)
    log = [(1, n % 7, n % 3, 5, 1, f"110{n % 2}", n % 4) for n in range(40)]
    log += [(2, 1, 1, 5, 1, "1111", 2)] * 2
    store = ActivityStore(spark, str(tmp_path), buckets=3)
    store.initialise(table(log, LOG))
    store.merge(table([(1, *log[0]), (2, *log[-1])], RECORDS_SCHEMA))
    assert rows(store.read()) == [
        (1, 5, 41, 7, 3, 2, 11, 10, 10, 10, "updated"),
        (2, 5, 3, 1, 1, 1, 0, 0, 3, 0, "updated"),
    ]


def test_initial_load_stores_one_facet_row_per_pair(spark, hostile_data, tmp_path):
    store = ActivityStore(spark, str(tmp_path))
    store.initialise(Tables(spark, hostile_data).log)
    assert rows(store.facets.read().select(*PAIR_KEYS)) == rows(
        store.read().select(*PAIR_KEYS)
    )


def test_first_batch_is_read_once(spark, table, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    store = ActivityStore(spark, str(tmp_path))
    store.initialise(table([], LOG))
    store.merge(
        table([(1, 3, 1, 1, 5, 1, "1111", 2)], RECORDS_SCHEMA).mapInArrow(
            count_rows, RECORDS_SCHEMA
        )
    )
    assert rows_read.value == store.read().count() == 1


def test_merges_edge_cases_for_skewed_and_array_backed_pairs(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(activity, "ACTIONS_PER_TASK", 4)
    # Synthetic edge cases: null fields, an empty day and an unknown action type.
    skewed_row = (1, 7, 7, 5, 1, "", 9)
    regular_row = (2, 7, 8, 5, 1, "", 0)
    null_brand_row = (3, 1, 1, 5, None, "", 0)
    log = (
        [skewed_row] * 5
        + [regular_row] * 2
        + [null_brand_row]
        + [(None, 1, 1, 5, 1, "1111", 0)] * 5
    )
    swapped_ids_record = (2, 2, 8, 7, 5, 1, "", 2)
    store = ActivityStore(spark, str(tmp_path))
    store.initialise(table(log, LOG))
    assert rows(
        store.facets.read().filter("item_ids IS NOT NULL").select(*PAIR_KEYS)
    ) == [(2, 5)]
    store.merge(
        table(
            [
                (1, *skewed_row),
                swapped_ids_record,
                swapped_ids_record,
                (3, *null_brand_row),
            ],
            RECORDS_SCHEMA,
        )
    )
    assert rows(store.read()) == [
        (1, 5, 6, 1, 1, 1, 0, 0, 0, 0, "updated"),
        (2, 5, 3, 2, 2, 1, 2, 0, 1, 0, "updated"),
    ]


def test_merges_into_initial_snapshot_without_array_columns(
    spark, hostile_data, tmp_path
):
    tables = Tables(spark, hostile_data)
    store = ActivityStore(spark, str(tmp_path))
    flat_facets_df = store.buckets.deal(facets(complete_actions(tables.log), PAIR_KEYS))
    flat_facets_df.write.partitionBy("bucket").parquet(
        store.facets.snapshots.folder(activity.HISTORY)
    )
    store.initialise(tables.log)
    store.merge(tables.feed)
    assert_matches_sql(store.read(), hostile_data, PAIR_ACTIVITY_REFRESH_SQL)
