"""Tests for the text report jobs and the CLI."""

import gzip
import logging
from pathlib import Path

import pytest

from shoptide.cli import main
from shoptide.jobs import reports
from shoptide.session import settings
from shoptide.sources.schemas import LOG
from shoptide.sources.scratch import get_checkpoint_folder
from tests import worked_example as example
from tests.support import read_text, rows, write_text


def read_gzip(output_dir: Path) -> list[str]:
    part_files = sorted(output_dir.glob("part-*.gz"))
    return (
        b"".join(gzip.decompress(path.read_bytes()) for path in part_files)
        .decode()
        .splitlines()
    )


@pytest.fixture
def files(tmp_path):
    return example.write_input_files(tmp_path / "in")


@pytest.mark.parametrize(
    ("command", "inputs", "expected"),
    [
        ("hot-items", 1, example.HOT_ITEMS),
        ("young-merchants", 2, example.YOUNG_MERCHANTS),
        ("buyer-shares", 2, example.BUYER_SHARES),
    ],
)
class TestEveryReport:
    def test_writes_lines_in_order(
        self, spark, files, tmp_path, command, inputs, expected
    ):
        with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
            assert main([command, *files[:inputs], str(tmp_path / "out")]) == 0
        assert read_text(tmp_path / "out") == expected

    def test_cleans_up_temporary_files(
        self, spark, files, tmp_path, command, inputs, expected
    ):
        checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
        existing_paths = set(checkpoint_dir.glob("shoptide-*"))
        main([command, *files[:inputs], str(tmp_path / "out"), "--compress"])
        assert read_gzip(tmp_path / "out") == expected
        assert {path.name for path in tmp_path.iterdir()} == {"in", "out"}
        assert set(checkpoint_dir.glob("shoptide-*")) <= existing_paths

    def test_rejects_existing_output_dir(
        self, spark, files, tmp_path, capsys, command, inputs, expected
    ):
        write_text(tmp_path / "out" / "part-0", ["kept"])
        assert main([command, *files[:inputs], str(tmp_path / "out")]) == 1
        assert "already exists" in capsys.readouterr().err
        assert read_text(tmp_path / "out") == ["kept"]

    def test_shows_usage_without_output_path(
        self, files, capsys, command, inputs, expected
    ):
        with pytest.raises(SystemExit) as exc_info:
            main([command, *files[:inputs]])
        assert exc_info.value.code == 2
        assert "usage:" in capsys.readouterr().err

    def test_strict_fails_on_short_lines(
        self, spark, files, tmp_path, command, inputs, expected
    ):
        log_path = write_text(tmp_path / "cut.csv", [*example.LOG_LINES, "1,100,10"])
        assert (
            main(
                [command, log_path, *files[1:inputs], str(tmp_path / "out"), "--strict"]
            )
            == 1
        )
        assert not (tmp_path / "out").exists()

    def test_is_empty_for_empty_log(
        self, spark, files, tmp_path, command, inputs, expected
    ):
        log_path = write_text(tmp_path / "empty.csv", [])
        assert (
            main(
                [command, log_path, *files[1:inputs], str(tmp_path / "out"), "--strict"]
            )
            == 0
        )
        assert read_text(tmp_path / "out") == []


def test_short_lines_are_counted_and_quarantined(spark, tmp_path, caplog):
    # Synthetic truncated lines. The last one is missing only its action type.
    short_lines = ["", "1,100,10", "1,100,10,500,7,1111,"]
    log_path = write_text(tmp_path / "log.csv", example.LOG_LINES + short_lines)
    options = reports.ReportOptions(short_lines=str(tmp_path / "short"))
    with caplog.at_level(logging.WARNING):
        reports.write_hot_items(spark, log_path, str(tmp_path / "out"), options)
    assert "fewer than seven fields: 3." in caplog.text
    assert sorted(read_text(tmp_path / "short")) == short_lines
    assert read_text(tmp_path / "out") == example.HOT_ITEMS


def test_fields_are_compared_as_exact_strings(spark, tmp_path):
    # Synthetic malformed lines.
    lines = [
        "1,9,,,,1111,2",
        "1,10,,,,1111,2,extra",
        "1,009,,,,1111,2,,",
        "1,,,,,1111,3",
        "1,é,,,,1111,1",
        "1,9,,,,1111,02",
        "1,9,,,, 1111,2",
        "1,9,1111,2,,1110,2",
    ]
    reports.write_hot_items(
        spark, write_text(tmp_path / "log", lines), str(tmp_path / "out")
    )
    assert read_text(tmp_path / "out") == [
        "1:,1",
        "2:009,1",
        "3:10,1",
        "4:9,1",
        "5:é,1",
    ]


def test_user_exclusion_requires_complete_profile_with_single_character_age(
    spark, tmp_path
):
    # Synthetic malformed profiles. Each user visits the merchant with the same ID.
    profiles = [
        "a,?,0",
        "b,😀,0",
        "c,4,0,,",
        "d,44,0",
        "e,4,",
        "f,4,0,x",
        "g,,0",
        "h,2,0",
        "h,9,0",
    ]
    log = [f"{user},1,1,{user},1,1111,1" for user in "abcdefghi"]
    input_paths = write_text(tmp_path / "log", log), write_text(
        tmp_path / "profiles", profiles
    )
    report_df = reports.write_young_merchants(
        spark, *input_paths, str(tmp_path / "out")
    )
    assert [merchant for merchant, *_ in rows(report_df)] == list("defgi")


def test_hot_items_respects_top_and_day_options(spark, files, tmp_path):
    main(["hot-items", files[0], str(tmp_path / "top"), "--top", "1"])
    main(["hot-items", files[0], str(tmp_path / "may"), "--day", "0520"])
    assert read_text(tmp_path / "top") == ["1:100,4"]
    assert read_text(tmp_path / "may") == ["1:200,1"]


def test_buyer_shares_sql_reads_csv_tables(spark, files, tmp_path):
    assert (
        main(["buyer-shares-sql", *files[:2], str(tmp_path / "out"), "--format", "csv"])
        == 0
    )
    assert read_text(tmp_path / "out")[:4] == [
        "dim,bucket,n,ratio",
        "gender,0,3,0.75",
        "gender,1,1,0.25",
        "age_range,1,1,0.25",
    ]


def test_item_ranking_is_sorted_across_part_files(spark, table, tmp_path):
    items = [item for item in [None, *range(300)] for _ in range(1 + (item or 0) % 3)]
    log_df = table([(1, item, 1, 1, 1, "1111", 2) for item in items], LOG)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        reports.write_item_ranking(log_df, str(tmp_path / "out"))
    ranked_items = [*sorted(range(300), key=lambda item: (-(item % 3), item)), None]
    assert len(list((tmp_path / "out").glob("part-*.gz"))) > 1
    assert read_gzip(tmp_path / "out") == [
        f"{rank}:{'' if item is None else item},{items.count(item)}"
        for rank, item in enumerate(ranked_items, start=1)
    ]


def test_query_command_writes_parquet(spark, hostile_data, tmp_path):
    assert main(["query", "hot_items", hostile_data, str(tmp_path / "out")]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "out")).filter("rank = 1").first().item_id
        == 7
    )


def test_missing_input_reports_error(spark, tmp_path, capsys):
    assert main(["hot-items", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "absent" in capsys.readouterr().err
