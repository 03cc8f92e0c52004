"""Run one of the corpus plans and save its result: ``python -m tillstream.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillstream.llm import plans
from tillstream.session import build_session
from tillstream.sources.files import write_parquet

PLANS = (
    plans.license_scan,
    plans.page_articles,
    plans.token_round_trip,
    plans.document_fingerprints,
    plans.near_duplicate_classes,
    plans.curriculum_mix,
    plans.predicted_languages,
    plans.ring_shards,
    plans.url_verdicts,
    plans.quality_ledger,
    plans.quality_ablations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan selected on the command line and write its result to Parquet."""
    parser = ArgumentParser(
        "tillstream.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="plan")
    for plan in PLANS:
        summary = plan.__doc__.splitlines()[0]
        command = commands.add_parser(
            plan.__name__, help=summary, description=plan.__doc__
        )
        command.add_argument(
            "data_dir", help="the folder with documents, pages and labels"
        )
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    spark = build_session(args.plan.__name__)
    write_parquet(args.plan(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
