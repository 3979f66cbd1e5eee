"""``python -m lakewright.llm QUERY DATA_DIR TARGET`` runs a predefined query and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from lakewright.llm import queries
from lakewright.session import get_job_session
from lakewright.sources.files import store_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write its result and show the first rows."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="lakewright.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="the folder that holds the tables of the corpus"
    )
    parser.add_argument("target", help="a new folder for the result")
    args = parser.parse_args(argv)
    store_parquet(
        queries_by_name[args.query](get_job_session(), args.data_dir), args.target
    ).show()


if __name__ == "__main__":
    main()
