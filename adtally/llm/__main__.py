"""Run one corpus plan over a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from adtally.llm.plans import PLANS
from adtally.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named plan using ``spark``, or a new session if none is provided."""
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    parser = ArgumentParser(prog="adtally.llm", description=__doc__)
    parser.add_argument(
        "name", choices=plans_by_name, metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per table"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    with nullcontext(spark) if spark else build_session() as session:
        plans_by_name[args.name](session, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
