"""Command-line interface for the corpus operators: ``python -m lauter.llm QUERY DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from lauter.llm.queries import QUERIES
from lauter.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a predefined query and write the result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "lauter.llm",
        description="\n".join(
            f"{name:26} {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of the above"
    )
    parser.add_argument("data_dir", help="the folder that holds the corpus tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
