"""CLI entry point for the corpus jobs: ``python -m weighbridge.llm JOB --data FOLDER --result FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from weighbridge.llm import jobs
from weighbridge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from :mod:`weighbridge.llm.jobs` and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="weighbridge.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--result", required=True, help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
