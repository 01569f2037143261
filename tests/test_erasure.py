"""Purged tables contain no rows for erased users, however often the purge is interrupted."""

from pathlib import Path

import pytest

from shoptide.cli import main
from shoptide.jobs import erasure
from shoptide.plans.features import ERASED_USER_PURGE_SQL
from shoptide.sources.scratch import get_checkpoint_folder
from shoptide.sources.tables import Tables, small_table
from tests.support import Stopped, assert_matches_sql, assert_same_rows, rows


def test_interrupted_purge_resumes_and_cleans_up_checkpoints(
    spark, sample_data, tmp_path, monkeypatch
):
    source_tables = Tables(spark, sample_data)
    purged_tables = Tables(spark, str(tmp_path))
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.iterdir())

    def fail_on_log_feed(session, counts, schema):
        if counts[0][0] == "log_feed":
            raise Stopped
        return small_table(session, counts, schema)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(erasure, "small_table", fail_on_log_feed)
        erasure.purge_erased_users(source_tables, purged_tables.folder)
    assert len(list(tmp_path.glob("*.parquet"))) == 5

    report_df = erasure.purge_erased_users(source_tables, purged_tables.folder)
    assert_matches_sql(report_df, sample_data, ERASED_USER_PURGE_SQL)
    assert set(checkpoint_dir.iterdir()) <= checkpoints_before
    erased_users = {
        user
        for (user,) in rows(
            erasure.get_erased_users(source_tables.stored("profile_updates"))
        )
    }
    for name in ("user_log", "user_info", "log_feed"):
        expected = [
            row
            for row in source_tables.stored(name).collect()
            if row.user_id not in erased_users
        ]
        assert_same_rows(purged_tables.stored(name).collect(), expected)


def test_purge_rejects_resume_from_different_source(
    spark, hostile_data, empty_data, tmp_path
):
    sources = empty_data, empty_data, hostile_data
    assert [main(["purge-erased", source, str(tmp_path)]) for source in sources] == [
        0,
        0,
        1,
    ]
