"""Run a ready-made corpus query over a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from shoptide.llm import queries
from shoptide.session import start_session
from shoptide.sources.folders import require_absent
from shoptide.sources.sinks import write_table

QUERIES = {
    "extract": queries.page_texts,
    "score-quality": queries.quality_scores,
    "dedup-passages": queries.repeated_passages,
    "dedup-lines": queries.deduplicated_lines,
    "group-near-copies": queries.near_duplicates,
    "find-leaks": queries.benchmark_overlaps,
    "pseudonymise": queries.pseudonymised_texts,
    "count-tokens": queries.token_counts,
    "fingerprint": queries.document_fingerprints,
    "mix": queries.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m shoptide.llm", description=__doc__)
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("data_dir", help="a folder of <table>.parquet")
    parser.add_argument("output", help="a folder to write, which must not exist yet")
    args = parser.parse_args(argv)
    spark = start_session(f"shoptide.llm {args.query}")
    require_absent(spark, args.output)
    write_table(QUERIES[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
