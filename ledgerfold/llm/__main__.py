"""Write one of the ready-made corpus reports as Parquet."""

import argparse
from collections.abc import Sequence

from ledgerfold.llm import queries
from ledgerfold.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    reports = sorted(
        name for name in vars(queries) if name.endswith("_report") and name[0] != "_"
    )
    parser = argparse.ArgumentParser("python -m ledgerfold.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_dir", help="a new folder for the report")
    options = parser.parse_args(argv)
    report_df = getattr(queries, options.report)(build_session(), options.data_dir)
    report_df.write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
