"""Run a corpus plan from the command line: ``python -m tidehouse.llm PLAN DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tidehouse.llm import plans
from tidehouse.session import build_session

PLANS = (
    plans.language_id,
    plans.quality_rules,
    plans.quality_classifier,
    plans.toxicity,
    plans.lm_scoring,
    plans.near_duplicates,
    plans.suffix_dedup,
    plans.decontamination,
    plans.sequence_packing,
    plans.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its report as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tidehouse.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="plan", required=True)
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__.replace("_", "-"), help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the report, as Parquet")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(
        build_session(f"tidehouse {args.plan.__name__}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
