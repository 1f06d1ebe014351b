"""Run one of the ready-made training-data queries over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from plyworks.llm.queries import QUERIES
from plyworks.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    epilog = "queries:\n" + "\n".join(
        f"  {name:24}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="plyworks.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument("--result", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](
        build_session(f"plyworks-{args.name}"), args.tables
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
