"""End-to-end tests from raw input files to features and predictions."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from shoptide.cli import main
from shoptide.jobs import repeat_buyers
from shoptide.ml import forest
from shoptide.ml.examples import Examples
from shoptide.ml.forest import ForestSettings
from shoptide.operators.features import training_rows
from shoptide.operators.sketches import buyers_between
from shoptide.sources import sinks
from shoptide.sources.folders import publishing
from shoptide.sources.schemas import FEATURE_TABLE, SCORING_TABLE
from shoptide.sources.tables import Tables
from tests import worked_example as example
from tests.support import Stopped, read_text, rows, write_text

SMALL_FOREST = ForestSettings(trees=5, max_depth=4)
WEIGHTED_TRAINING_SCHEMA = "user_id bigint, merchant_id bigint, truth int, features array<double>, copies bigint"


def write_synthetic_dataset(base_dir: Path) -> tuple[str, str, str]:
    """Write synthetic inputs where most users active on more than two days are repeat buyers."""
    rng = random.Random(0)
    active_days = {user: 1 + user % 4 for user in range(240)}
    log = [
        f"{user},{n},1,500,1,110{n + 1},2"
        for user in active_days
        for n in range(active_days[user])
    ]
    repeat_flags = [
        (active_days[user] > 2) != (rng.random() < 0.1) for user in range(200)
    ]
    labelled = [
        f"500,{user},{int(is_repeat)}" for user, is_repeat in enumerate(repeat_flags)
    ]
    unlabelled = [f"{user},500" for user in [*range(200, 241), 200, ""]]
    write_text(
        base_dir / "pairs" / "labelled.csv", ["merchant_id,user_id,label", *labelled]
    )
    write_text(
        base_dir / "pairs" / "unlabelled.csv", ["user_id,merchant_id", *unlabelled]
    )
    profiles = [
        f"{user},{rng.randint(1, 8)},{rng.randint(0, 1)}" for user in active_days
    ]
    return (
        write_text(base_dir / "log", log),
        write_text(base_dir / "profiles", profiles),
        str(base_dir / "pairs"),
    )


def test_export_features_single_file_writes_one_csv(spark, tmp_path):
    input_paths = example.write_input_files(tmp_path)
    command = ["export-features", *input_paths, str(tmp_path / "out"), "--single-file"]
    assert [main(command), main(command)] == [0, 1]
    header, *lines = read_text(tmp_path / "out")
    assert header.split(",") == FEATURE_TABLE.names
    assert sorted(lines) == sorted(example.FEATURE_LINES)
    assert len(list((tmp_path / "out").glob("part-*"))) == 1

    reloaded_df = training_rows(
        repeat_buyers.load_features(spark, str(tmp_path / "out"))
    )
    assert rows(reloaded_df.select("user_id", "truth")) == [
        (1, 1),
        (2, -1),
        (3, -1),
        (4, 1),
    ]
    assert rows(reloaded_df)[0][3] == [1, 0, 3, 2, 2, 2, 1, 0, 2, 0]


def test_missing_feature_table_reports_error(spark, tmp_path, capsys):
    assert (
        main(["select-forest", str(tmp_path / "features"), str(tmp_path / "out")]) == 1
    )
    assert "There is no feature table at" in capsys.readouterr().err


def test_load_features_rejects_mismatched_header(spark, tmp_path):
    header = ",".join(reversed(FEATURE_TABLE.names))
    path = write_text(tmp_path / "features", [header, *example.FEATURE_LINES])
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        repeat_buyers.load_features(spark, path).collect()


def test_resuming_after_each_stage_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    input_paths = write_synthetic_dataset(tmp_path)

    def run_pipeline(name: str) -> list[tuple]:
        output_path = str(tmp_path / name)
        return rows(
            repeat_buyers.predict_from_files(
                spark, *input_paths, output_path, SMALL_FOREST
            )
        )

    baseline = run_pipeline("unbroken")
    assert [user for user, *_ in baseline] == list(range(200, 241))
    assert all((prob > 0.5) == (user % 4 > 1) for user, _, _, prob in baseline)
    best_lines = [
        line
        for line in read_text(tmp_path / "unbroken" / "sweep")
        if line.endswith("true")
    ]
    assert {size for _, _, size, _ in baseline} == {
        int(line.split(",")[0]) for line in best_lines
    }

    published_stages = []

    @contextmanager
    def publish_then_interrupt(session, path):
        with publishing(session, path) as staging_path:
            yield staging_path
        published_stages.append(Path(path).name)
        raise Stopped

    monkeypatch.setattr(sinks, "publishing", publish_then_interrupt)
    monkeypatch.setattr(forest, "publishing", publish_then_interrupt)
    stages = ["features", "scoring_features", "sweep", "model", "predictions"]
    for _ in stages:
        with pytest.raises(Stopped):
            run_pipeline("resumed")
    assert run_pipeline("resumed") == baseline
    assert published_stages == stages


def test_predictions_are_empty_without_labelled_pairs(spark, tmp_path):
    log_path, profiles_path, pairs_dir = write_synthetic_dataset(tmp_path)
    assert (
        main(
            [
                "predict",
                log_path,
                profiles_path,
                f"{pairs_dir}/unlabelled.csv",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert read_text(tmp_path / "out" / "predictions") == ["user_id,merchant_id,prob"]


def test_resume_rejects_changed_settings(spark, tmp_path, capsys):
    command = ["predict", *example.write_input_files(tmp_path), str(tmp_path / "out")]
    assert [main([*command, "--trees", n_trees]) for n_trees in ("3", "3", "5")] == [
        0,
        0,
        1,
    ]
    assert "other inputs or settings" in capsys.readouterr().err


def test_resume_rejects_changed_input_files(spark, tmp_path):
    log_path, profiles_path, pairs_dir = write_synthetic_dataset(tmp_path)
    command = [
        "predict",
        log_path,
        profiles_path,
        pairs_dir,
        str(tmp_path / "out"),
        "--tune",
        "--max-bins",
        "8",
    ]
    assert main(command) == 0
    best_line = next(
        line for line in read_text(tmp_path / "out" / "sweep") if line.endswith("true")
    )
    model = forest.load_forest(spark, str(tmp_path / "out" / "model"))
    saved_params = (
        model.getMaxDepth(),
        model.getFeatureSubsetStrategy(),
        model.getNumTrees,
    )
    assert (
        list(map(str, saved_params)) == best_line.split(",")[:3]
        and model.getMaxBins() == 8
    )
    write_text(tmp_path / "pairs" / "more.csv", ["user_id,merchant_id", "7,500"])
    assert main(command) == 1


def test_downstream_commands_run_on_ingested_tables(spark, tmp_path):
    log_path, profiles_path, pairs_dir = write_synthetic_dataset(tmp_path)
    tables = Tables(spark, str(tmp_path / "tables"))
    out_dir = tmp_path / "out"
    commands = [
        ["quarantine", log_path, str(out_dir / "lines")],
        ["ingest-log", log_path, tables.path("user_log")],
        ["ingest-profiles", profiles_path, tables.path("user_info")],
        ["ingest-pairs", pairs_dir, tables.folder],
        [
            "item-ranking",
            tables.path("user_log"),
            str(out_dir / "ranks"),
            "--day",
            "1104",
        ],
        ["sketch-buyers", tables.path("user_log"), str(out_dir / "days")],
        ["score", tables.folder, str(out_dir / "scores"), "--max-depth", "4"],
        [
            "apply-forest",
            str(out_dir / "scores" / "model"),
            tables.folder,
            str(out_dir / "again"),
        ],
        ["rules", tables.folder, str(out_dir / "rules"), "--max-depth", "1"],
        [
            "backtest",
            tables.path("user_log"),
            tables.path("user_info"),
            str(out_dir / "months"),
        ],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert rows(spark.read.text(str(out_dir / "ranks"))) == [("1:3,60",)]
    assert rows(
        buyers_between(spark.read.parquet(str(out_dir / "days")), "1103", "1104")
    ) == [(120,)]
    scores_df = sinks.read_csv(
        spark, str(out_dir / "scores" / "predictions"), repeat_buyers.SCORES_SCHEMA
    )
    assert [prob > 0.5 for *_, prob in rows(scores_df)] == [
        user % 4 > 1 for user in range(200, 241)
    ]
    assert rows(
        sinks.read_csv(spark, str(out_dir / "again"), repeat_buyers.SCORES_SCHEMA)
    ) == rows(scores_df)


def test_large_dataset_forest_round_trips_through_save_and_load(spark, table, tmp_path):
    # Synthetic data: 40 repeat buyers, so rare that sampling would miss them.
    labelled_rows = [(1, 1, -1, [0.0] * 10, 10**12), (2, 1, 1, [1.0] * 9 + [0.0], 40)]
    examples = Examples.of(table(labelled_rows, WEIGHTED_TRAINING_SCHEMA))
    model_path = str(tmp_path / "model")
    fitted_model = repeat_buyers.train_forest(examples, model_path)
    pairs_df = table([(n, 1, *[n % 2] * 10) for n in (0, 1, 3)], SCORING_TABLE)
    for name, model in [
        ("fitted", fitted_model),
        ("loaded", forest.load_forest(spark, model_path)),
    ]:
        scores_df = repeat_buyers.write_scores(model, pairs_df, str(tmp_path / name))
        assert rows(scores_df) == [(0, 1, 0.0), (1, 1, 1.0), (3, 1, 1.0)]
    assert rows(forest.score_pairs(fitted_model, pairs_df.filter("user_id < 0"))) == []
