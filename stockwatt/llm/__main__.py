"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from stockwatt.llm.queries import JOBS
from stockwatt.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m stockwatt.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("input", help="folder of the corpus tables")
    parser.add_argument(
        "output", help="folder for the result, which must not exist yet"
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.job), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
