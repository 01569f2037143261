"""Tests for ingesting raw files into typed tables. All malformed lines are synthetic."""

import gzip
import logging

import pytest

from shoptide.cli import main
from shoptide.jobs import ingest
from shoptide.operators.parsing import parse_log, parse_profiles
from shoptide.plans import demographics, popularity
from shoptide.session import settings
from shoptide.sources.schemas import LOG, PROFILES
from shoptide.sources.tables import Tables
from shoptide.sources.text import numbered_lines
from shoptide.stores import log_table
from shoptide.stores.log_table import LogTable
from tests import worked_example as example
from tests.support import get_executed_plan, sort_rows, rows, write_parquet, write_text


def test_line_numbers_are_correct_across_splits_and_files(spark, tmp_path):
    sizes = {"a": 900, "b": 7}
    files = {
        name: [f"{name}{n}" * (n % 4) for n in range(size)]
        for name, size in sizes.items()
    }
    for name, lines in files.items():
        write_text(tmp_path / name, lines)
    files["c.gz"] = ["first", "", "last"]
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"first\r\n\r\nlast"))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, split_conf), numbered_lines(spark, str(tmp_path)) as lines:
        assert lines.rdd.getNumPartitions() > 8
        actual = [
            (file.rpartition("/")[2], line_no, line)
            for file, line_no, line in rows(lines)
        ]
    assert actual == [
        (name, *row) for name, lines in files.items() for row in enumerate(lines, 1)
    ]


@pytest.mark.parametrize(
    ("field", "as_id", "as_code"),
    [
        ("007", 7, 7),
        ("-7", -7, -7),
        ("0" * 30 + "1", 1, 1),
        (str(2**31), 2**31, None),
        (str(-(2**63)), -(2**63), None),
        (str(2**63), None, None),
        *(
            (field, None, None)
            for field in ("", "-", " 7", "7 ", "+7", "7.0", "７", "1e3")
        ),
    ],
)
def test_integers_require_ascii_digits_in_range_with_optional_minus(
    table, field, as_id, as_code
):
    lines_df = table([(f"{field},{field},1",)], "raw_line string")
    assert rows(parse_profiles(lines_df)) == [(as_id, as_code, 1)]


def test_malformed_line_keeps_parseable_fields(table):
    lines = ["", "user_id,whatever", "1,2", ",,", "1,x,3,4,5, 0520,2,extra"]
    assert rows(parse_log(table(zip(lines), "raw_line string"))) == [
        (None,) * 7,
        (1, None, 3, 4, 5, " 0520", 2),
        (1, 2, *(None,) * 5),
    ]


class TestLogTable:
    ODD_DAYS = ["../../up", "1" * 300, "0931", "１１１１"]

    @pytest.fixture
    def delivered(self, tmp_path):
        write_text(tmp_path / "in" / "first [1] 100%.csv", example.LOG_LINES)
        return str(tmp_path / "in")

    def test_day_filter_prunes_partitions_and_keeps_leading_zero(
        self, spark, delivered, tmp_path
    ):
        log = LogTable(spark, str(tmp_path / "log"))
        log.load(delivered)
        day_df = log.read("0520")
        assert rows(day_df.select("line_no", "time_stamp")) == [(9, "0520")]
        assert "= 0520)], PushedFilters" in get_executed_plan(day_df)
        for pruned_file in (tmp_path / "log").glob("*/day=11*/*.parquet"):
            pruned_file.write_bytes(b"unreadable")
        assert log.read("0520").count() == 1

    def test_malformed_days_share_one_partition(self, spark, tmp_path):
        log = LogTable(spark, str(tmp_path / "log"))
        lines = [f"1,1,1,1,1,{day},0" for day in [*self.ODD_DAYS, ""]]
        log.load(write_text(tmp_path / "odd.csv", lines))
        assert [path.name for path in (tmp_path / "log").glob("*/day=*")] == [
            "day=undated"
        ]
        assert rows(log.read().select("time_stamp")) == sort_rows(
            zip([*self.ODD_DAYS, None])
        )
        assert log.read("0931").count() == 1

    def test_rerun_loads_only_new_files(self, spark, delivered, tmp_path):
        log = LogTable(spark, str(tmp_path / "log"))
        assert [log.load(delivered), log.load(delivered)] == [1, 0]
        write_text(tmp_path / "in" / "second.csv", example.LOG_LINES)
        assert log.load(delivered) == 1
        assert rows(log.read().select(*LOG.names)) == sort_rows(example.LOG_ROWS * 2)

    def test_reports_file_modified_after_load(self, spark, tmp_path, caplog):
        log = LogTable(spark, str(tmp_path / "log"))
        file = tmp_path / "day.csv"
        log.load(write_text(file, ["1,1,1,1,1,1111,0"]))
        assert log.load(write_text(file, ["1,1,1,1,1,1111,0"] * 2)) == 0
        assert "changed after they were loaded: 1, such as" in caplog.text
        with pytest.raises(FileExistsError, match="day.csv"):
            log.load(str(file), strict=True)

    def test_lf_separator_preserves_embedded_carriage_return(self, spark, tmp_path):
        file = write_text(
            tmp_path / "in.csv", ["1,1,1,1,1,11\r11,0", "2,1,1,1,1,1111,0"]
        )
        assert (
            main(["ingest-log", file, str(tmp_path / "log"), "--line-sep", "lf"]) == 0
        )
        log_df = LogTable(spark, str(tmp_path / "log")).read()
        assert rows(log_df.select("line_no", "time_stamp")) == [
            (1, "11\r11"),
            (2, "1111"),
        ]

    def test_single_day_queries_prune_other_partitions(
        self, spark, delivered, tmp_path
    ):
        tables = Tables(spark, str(tmp_path))
        LogTable(spark, tables.path("user_log")).load(delivered)
        write_parquet(tmp_path / "user_info.parquet", [(1, 2, 0)], PROFILES)
        assert rows(tables.log) == sort_rows(example.LOG_ROWS)
        queries = (
            popularity.hot_items,
            popularity.young_merchants,
            demographics.buyer_demographics,
        )
        expected = [rows(query(spark, tables.folder)) for query in queries]
        (pruned_file,) = tmp_path.glob("user_log.parquet/*/day=0520/*.parquet")
        pruned_file.write_bytes(b"unreadable")
        assert all(expected)
        assert [rows(query(spark, tables.folder)) for query in queries] == expected

    def test_failed_load_commits_no_rows(self, spark, delivered, tmp_path, monkeypatch):
        log = LogTable(spark, str(tmp_path / "log"))
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(log_table, "small_table", None)
            log.load(delivered)
        assert log.read().count() == 0
        log.load(delivered)
        assert log.read().count() == len(example.LOG_ROWS)

    def test_strict_mode_reports_malformed_line_number(
        self, spark, delivered, tmp_path, capsys
    ):
        write_text(
            tmp_path / "in" / "gaps.csv", [*example.LOG_LINES, "", example.LOG_LINES[0]]
        )
        assert main(["ingest-log", delivered, str(tmp_path / "log"), "--strict"]) == 0
        write_text(
            tmp_path / "in" / "bad.csv", [*example.LOG_LINES[:2], "1,x,1,1,1,1111,0"]
        )
        assert main(["ingest-log", delivered, str(tmp_path / "log"), "--strict"]) == 1
        assert "Malformed line 3 of" in capsys.readouterr().err
        assert LogTable(spark, str(tmp_path / "log")).read().count() == 2 * len(
            example.LOG_ROWS
        )

    def test_downstream_jobs_read_ingested_table(self, spark, delivered, tmp_path):
        main(["ingest-log", delivered, str(tmp_path / "user_log.parquet")])
        main(["query", "merchant_activity", str(tmp_path), str(tmp_path / "out")])
        merchants_df = spark.read.parquet(str(tmp_path / "out")).select(
            "merchant_id", "total_logs"
        )
        assert rows(merchants_df) == [(500, 8), (600, 4), (700, 3)]


def test_profiles_are_flagged_for_age_and_share_reports(spark, tmp_path):
    input_path = write_text(tmp_path / "profiles.csv", example.PROFILE_LINES)
    profiles = ingest.ingest_profiles(
        spark, input_path, str(tmp_path / "out")
    ).collect()
    assert len(profiles) == len(example.PROFILE_ROWS)
    assert {row.user_id for row in profiles if row.not_young} == {3, 4, 10, 11}
    assert {row.user_id for row in profiles if row.valid_for_shares} == {
        1,
        2,
        3,
        10,
        11,
    }


def test_pair_columns_are_resolved_by_header(spark, tmp_path, caplog):
    header = "user_id,merchant_id,label"
    write_text(tmp_path / "in" / "a", [header, "1,500,1", "", header])
    write_text(
        tmp_path / "in" / "b", ["label,merchant_id,user_id,label", "0,600,2,1", "x,600"]
    )
    write_text(tmp_path / "in" / "c", ["user_id,merchant_id,prob", "3,700,1"])
    write_text(tmp_path / "in" / "d", ["user_id,Merchant_id,label", "4,800,1"])
    with caplog.at_level(logging.WARNING):
        result = ingest.ingest_pairs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows(result.labelled.drop("file_id")) == [
        (2, "train", 1, 500, 1),
        (2, "train", 2, 600, 0),
        (3, "train", None, 600, None),
    ]
    assert rows(result.unlabelled.drop("file_id")) == [(2, "test", 3, 700)]
    assert rows(result.rejected_files.select("header")) == [
        ("user_id,Merchant_id,label",)
    ]
    assert "1 pair files lack an id column" in caplog.text


def test_every_line_is_valid_or_quarantined(spark, tmp_path):
    reasons_by_line = {
        "": "blank",
        "user_id,item_id": "repeated_header",
        "1;1;1;1;1;1111;0": "too_few_fields",
        "1,1,1,1,1,1111,0,": "too_many_fields",
        "1,1,1,1,+1,0229,9": "bad_id",
        "1,1,1,1,1,0229,9": "bad_day",
        "1,1,1,1,1,0228,00": "bad_action",
    }
    valid_lines = [*example.LOG_LINES, ",,,,,,"]
    input_path = write_text(tmp_path / "log.csv", [*valid_lines, *reasons_by_line])
    result = ingest.quarantine_log_files(spark, input_path, str(tmp_path / "out"))
    assert dict(rows(result.quarantine.select("raw_line", "reason"))) == reasons_by_line
    assert rows(result.sound.select("line_no", "raw_line")) == list(
        enumerate(valid_lines, start=1)
    )
