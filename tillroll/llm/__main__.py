"""The command line of the corpus operators: ``python -m tillroll.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one operator to a corpus and write the full result to ``<output>/result``."""
    available_queries = inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    )
    summaries = [
        f"{name:24}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in available_queries
    ]
    parser = argparse.ArgumentParser(
        prog="tillroll.llm",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name",
        choices=dict(available_queries),
        metavar="name",
        help="one of the names below",
    )
    parser.add_argument("corpus", help="the folder that holds the corpus's tables")
    parser.add_argument(
        "output", help="a new folder for the result, and for any files written"
    )
    args = parser.parse_args(argv)

    query = dict(available_queries)[args.name]
    writes_files = "output" in inspect.signature(query).parameters
    options = {"output": f"{args.output}/files"} if writes_files else {}
    query(start_session(), args.corpus, **options).write.parquet(
        f"{args.output}/result"
    )


if __name__ == "__main__":
    main()
