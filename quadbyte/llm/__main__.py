"""Run a corpus job on a folder of tables: ``python -m quadbyte.llm JOB TABLES``."""

import argparse
from collections.abc import Sequence

from quadbyte.llm import jobs
from quadbyte.session import build_session
from quadbyte.sources.versions import write_table

# Writer jobs produce their own output files; reader jobs only return a DataFrame.
_WRITER_JOBS = (jobs.pack_token_files, jobs.archive_pages)
_READER_JOBS = (
    jobs.identify_languages,
    jobs.find_exact_copies,
    jobs.find_near_copies,
    jobs.mix_documents,
    jobs.encode_documents,
    jobs.search_embeddings,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows, and optionally save the full result as a table."""
    jobs_by_name = {job.__name__: job for job in (*_READER_JOBS, *_WRITER_JOBS)}
    parser = argparse.ArgumentParser(prog="quadbyte.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("tables", help="the folder that holds <table>.parquet")
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="where a job keeps the files it writes"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="publish the whole result as a table"
    )
    args = parser.parse_args(argv)

    job = jobs_by_name[args.job]
    if args.output and job not in _WRITER_JOBS:
        parser.error(
            f"{args.job} writes nothing but its result; use --save to keep that"
        )
    options = {"output": args.output} if args.output else {}
    result = job(build_session(args.master), args.tables, **options)
    (write_table(result, args.save) if args.save else result).show()


if __name__ == "__main__":
    main()
