"""Shopper analytics for a marketplace's sale day. Run a command with --help for its arguments."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from pkgutil import iter_modules
from typing import TypeVar

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from shoptide import plans
from shoptide.codes import SALE_DAY
from shoptide.jobs import erasure, ingest, repeat_buyers, reports, sql_shares
from shoptide.ml import backtest, rules
from shoptide.ml.forest import ForestSettings, load_forest
from shoptide.operators.features import scoring_features
from shoptide.operators.popularity import DEFAULT_TOP_K
from shoptide.operators.sketches import daily_buyer_sketches
from shoptide.plans.models import load_examples
from shoptide.session import settings as session_settings
from shoptide.session import start_session
from shoptide.sources.catalog import FORMAT_OPTIONS
from shoptide.sources.folders import require_absent
from shoptide.sources.scratch import release
from shoptide.sources.sinks import write_csv, write_table
from shoptide.sources.tables import Tables, read_table
from shoptide.sources.text import LINE_SEP_SETTING
from shoptide.stores.activity import ActivityStore
from shoptide.stores.keyed_table import superseded_folders
from shoptide.stores.log_table import LogTable
from shoptide.stores.profiles import ProfileStore
from shoptide.streaming import activity, boards, buyers, carts, landing
from shoptide.streaming.feed import read_feed

T = TypeVar("T")

PATH_ARG_HELP = {
    "log_files": "delivered log files: a file, a folder or a pattern",
    "profile_files": "delivered profile files",
    "pair_files": "delivered pair files, each with a header",
    "log": "the typed log table",
    "profiles": "the typed profile table",
    "features": "a feature table written by export-features",
    "model": "a saved forest",
    "data_dir": "a folder of <table>.parquet",
    "feed": "a folder into which the collector delivers Parquet files",
    "updates": "a Parquet table of profile updates",
    "store": "the folder in which the table and its progress are kept",
    "output": "a folder to write, which must not exist yet",
    "workspace": "the folder for all stages; name it again to resume",
}
LINE_SEPARATORS = {"lf": "\n", "crlf": "\r\n"}
# Maps each streaming command to its job class and the inputs it needs besides the feed.
STREAMING_JOBS = {
    "stream-log": (landing.LogLanding, ()),
    "stream-hot-items": (boards.HotItemsBoard, ()),
    "stream-young-merchants": (boards.YoungMerchantsBoard, ("profiles",)),
    "stream-buyer-shares": (boards.BuyerSharesBoard, ("profiles",)),
    "stream-pair-activity": (activity.LivePairActivity, ()),
    "stream-merchant-hours": (activity.MerchantHours, ()),
    "stream-new-buyers": (buyers.LiveNewBuyers, ("log",)),
    "stream-carts": (carts.CartOutcomes, ()),
    "stream-scores": (buyers.LivePairScores, ("model", "log", "profiles")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exit with 2 on a usage error, and return 1 on rejected or invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoptide").setLevel(logging.INFO)
    spark = start_session(f"shoptide {args.command}")
    line_sep = LINE_SEPARATORS.get(vars(args).get("line_sep"))
    try:
        with session_settings(spark, {LINE_SEP_SETTING: line_sep} if line_sep else {}):
            args.run(spark, args)
    except (
        OSError,
        reports.ShortLinesError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        print(f"shoptide {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in :mod:`shoptide.plans`, keyed by name."""
    module_infos = iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [import_module(module.name) for module in module_infos]
    signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__annotations__ == signature
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoptide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str, description: str | None = None
    ) -> ArgumentParser:
        summary = (description or handler.__doc__).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        for path_arg in path_args:
            command.add_argument(path_arg, help=PATH_ARG_HELP[path_arg])
        if any(path_arg.endswith("_files") for path_arg in path_args):
            line_sep_help = "the only line ending (default: any of CR, LF and CRLF)"
            command.add_argument(
                "--line-sep", choices=list(LINE_SEPARATORS), help=line_sep_help
            )
        command.set_defaults(run=handler)
        return command

    items = add_command("hot-items", _hot_items, "log_files", "output")
    merchants = add_command(
        "young-merchants", _young_merchants, "log_files", "profile_files", "output"
    )
    shares = add_command(
        "buyer-shares", _buyer_shares, "log_files", "profile_files", "output"
    )
    shares_sql = add_command(
        "buyer-shares-sql", _buyer_shares_sql, "log", "profiles", "output"
    )
    ranking = add_command("item-ranking", _item_ranking, "log", "output")
    for command in (items, merchants, shares, shares_sql, ranking):
        command.add_argument(
            "--day", default=SALE_DAY, help="as MMdd (default: %(default)s)"
        )
    for command in (items, merchants):
        command.add_argument(
            "--top", dest="k", type=int, default=DEFAULT_TOP_K, help="lines kept"
        )
    for command in (items, merchants, shares):
        _add_report_options(command)
    shares_sql.add_argument("--format", choices=list(FORMAT_OPTIONS), default="parquet")

    file_args = "log_files", "profile_files", "pair_files"
    export = add_command("export-features", _export_features, *file_args, "output")
    export.add_argument(
        "--single-file", action="store_true", help="write one file from one task"
    )
    _add_forest_options(
        add_command("select-forest", _select_forest, "features", "output")
    )
    score = add_command("score", _score, "data_dir", "output")
    add_command("apply-forest", _apply_forest, "model", "data_dir", "output")
    predict = add_command("predict", _predict, *file_args, "workspace")
    for command in (score, predict):
        _add_forest_options(command)
        tune_help = "choose depth, features per split and size by cross-validation"
        command.add_argument("--tune", action="store_true", help=tune_help)
    backtest_command = add_command("backtest", _backtest, "log", "profiles", "output")
    backtest_command.add_argument(
        "--horizon", type=int, default=backtest.HORIZON_DAYS, help="in days"
    )
    _add_forest_options(backtest_command)
    rules_command = add_command("rules", _rules, "data_dir", "output")
    rules_command.add_argument(
        "--max-depth", type=int, default=rules.MAX_DEPTH, help="conditions per rule"
    )

    ingest_log = add_command("ingest-log", _ingest_log, "log_files", "store")
    ingest_log.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    add_command("ingest-profiles", _ingest_profiles, "profile_files", "output")
    add_command("ingest-pairs", _ingest_pairs, "pair_files", "data_dir")
    add_command("quarantine", _quarantine, "log_files", "output")
    add_command("sketch-buyers", _sketch_buyers, "log", "output")
    merge = add_command("merge-profiles", _merge_profiles, "updates", "store")
    merge.add_argument(
        "--profiles", help="the profile table that a new store starts from"
    )
    refresh = add_command("refresh-activity", _refresh_activity, "feed", "store")
    refresh.add_argument("--log", help="the log table that a new store starts from")
    refresh.add_argument(
        "--buckets", type=int, help="the folders a new store deals users into"
    )
    add_command("purge-erased", _purge_erased, "data_dir", "workspace")
    add_command("superseded", _superseded, "store")

    for name, (job_class, inputs) in STREAMING_JOBS.items():
        _add_stream_options(
            add_command(
                name, _stream, "feed", *inputs, "store", description=job_class.__doc__
            )
        )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    for path_arg in ("data_dir", "output"):
        query.add_argument(path_arg, help=PATH_ARG_HELP[path_arg])
    return parser


def _add_report_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--compress",
        dest="compression",
        nargs="?",
        const="gzip",
        help="gzip, or the named codec",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a short log line"
    )
    command.add_argument(
        "--short-lines", help="a folder to write the short log lines to"
    )


def _add_forest_options(command: ArgumentParser) -> None:
    for field in fields(ForestSettings):
        option = f"--{field.name.replace('_', '-')}"
        command.add_argument(
            option, type=int, default=field.default, help="(default: %(default)s)"
        )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", help='keep running, with a batch every "1 minute" or the like'
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )


def _options_from_args(options_class: type[T], args: Namespace) -> T:
    field_names = {field.name for field in fields(options_class)}
    return options_class(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def _hot_items(spark: SparkSession, args: Namespace) -> None:
    """Report the day's most carted, bought or favourited items."""
    options = _options_from_args(reports.ReportOptions, args)
    reports.write_hot_items(spark, args.log_files, args.output, options)


def _young_merchants(spark: SparkSession, args: Namespace) -> None:
    """Report the merchants most popular with young users."""
    options = _options_from_args(reports.ReportOptions, args)
    reports.write_young_merchants(
        spark, args.log_files, args.profile_files, args.output, options
    )


def _buyer_shares(spark: SparkSession, args: Namespace) -> None:
    """Report the gender and age shares of the day's buyers."""
    options = _options_from_args(reports.ReportOptions, args)
    files = args.log_files, args.profile_files
    release(reports.write_buyer_shares(spark, *files, args.output, options))


def _buyer_shares_sql(spark: SparkSession, args: Namespace) -> None:
    """Register the log and profile tables, compute buyer shares in SQL, and write them as CSV."""
    shares = sql_shares.query_buyer_shares(
        spark, args.log, args.profiles, args.format, args.day
    )
    write_csv(shares.orderBy(shares.dim.desc(), "bucket"), args.output)


def _item_ranking(spark: SparkSession, args: Namespace) -> None:
    """Write the day's full item ranking as gzipped text."""
    reports.write_item_ranking(
        read_table(spark, "user_log", args.log), args.output, args.day
    )


def _export_features(spark: SparkSession, args: Namespace) -> None:
    """Write the ten repeat-buyer features of the labelled pairs as CSV."""
    files = args.log_files, args.profile_files, args.pair_files
    repeat_buyers.export_features(spark, *files, args.output, args.single_file)


def _select_forest(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate forests with odd tree counts on saved features, and report the best."""
    settings = _options_from_args(ForestSettings, args)
    repeat_buyers.select_forest_size(spark, args.features, args.output, settings)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a forest from typed tables, and score the unlabelled pairs."""
    inputs = Tables(spark, args.data_dir).model_inputs
    job = repeat_buyers.tune_and_score if args.tune else repeat_buyers.train_and_score
    job(*inputs, args.output, _options_from_args(ForestSettings, args))


def _apply_forest(spark: SparkSession, args: Namespace) -> None:
    """Score the unlabelled pairs with a saved forest."""
    tables = Tables(spark, args.data_dir)
    features = scoring_features(tables.unlabelled_pairs, tables.log, tables.profiles)
    repeat_buyers.write_scores(load_forest(spark, args.model), features, args.output)


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Run the prediction pipeline on raw files, including forest size selection."""
    files = args.log_files, args.profile_files, args.pair_files
    settings = _options_from_args(ForestSettings, args)
    repeat_buyers.predict_from_files(spark, *files, args.workspace, settings, args.tune)


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest the forest on each past month's new buyers, and write the results as CSV."""
    require_absent(spark, args.output)
    history = read_table(spark, "user_log", args.log), read_table(
        spark, "user_info", args.profiles
    )
    monthly_results = backtest.backtest(
        *history, args.horizon, _options_from_args(ForestSettings, args)
    )
    write_csv(monthly_results.orderBy("month").coalesce(1), args.output)


def _rules(spark: SparkSession, args: Namespace) -> None:
    """Write human-readable decision rules for predicting repeat buyers."""
    rules.write_rules(load_examples(spark, args.data_dir), args.output, args.max_depth)


def _ingest_log(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load log files into a typed table partitioned by day."""
    LogTable(spark, args.store).load(args.log_files, args.strict)


def _ingest_profiles(spark: SparkSession, args: Namespace) -> None:
    """Load profile files into a typed table."""
    ingest.ingest_profiles(spark, args.profile_files, args.output)


def _ingest_pairs(spark: SparkSession, args: Namespace) -> None:
    """Load pair files into a labelled and an unlabelled table."""
    ingest.ingest_pairs(spark, args.pair_files, args.data_dir)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write invalid log lines, with their rejection reasons, separately from valid lines."""
    ingest.quarantine_log_files(spark, args.log_files, args.output)


def _sketch_buyers(spark: SparkSession, args: Namespace) -> None:
    """Write daily sketches for estimating distinct buyers over any date range."""
    write_table(
        daily_buyer_sketches(read_table(spark, "user_log", args.log)), args.output
    )


def _merge_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge updates, inserts and erasures into the profile store."""
    store = ProfileStore(spark, args.store)
    if args.profiles:
        store.initialise(read_table(spark, "user_info", args.profiles))
    store.merge(read_table(spark, "profile_updates", args.updates))


def _refresh_activity(spark: SparkSession, args: Namespace) -> None:
    """Merge actions from the feed into the pair activity store."""
    store = ActivityStore(spark, args.store, args.buckets)
    if args.log:
        store.initialise(read_table(spark, "user_log", args.log))
    store.merge(read_table(spark, "log_feed", args.feed))


def _purge_erased(spark: SparkSession, args: Namespace) -> None:
    """Copy the tables without erased users, and show purge statistics for each table."""
    report = erasure.purge_erased_users(Tables(spark, args.data_dir), args.workspace)
    report.orderBy("table_name").show()


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that a store or streaming job no longer needs, one per line."""
    for folder in superseded_folders(spark, args.store):
        print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    readers = {
        "model": lambda: args.model,
        "log": lambda: read_table(spark, "user_log", args.log),
        "profiles": lambda: read_table(spark, "user_info", args.profiles),
    }
    job_class, inputs = STREAMING_JOBS[args.command]
    job = job_class(spark, args.store, *(readers[name]() for name in inputs))
    job.run(
        read_feed(spark, args.feed, args.files_per_batch),
        args.every,
        args.state_partitions,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables, and write its result as Parquet."""
    require_absent(spark, args.output)
    write_table(get_named_queries()[args.name](spark, args.data_dir), args.output)
