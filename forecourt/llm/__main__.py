"""Run one corpus query over a folder of tables and store its result as Parquet."""

import argparse

from forecourt.llm import queries
from forecourt.session import get_session
from forecourt.sources.tables import table_path

JOBS = (
    queries.url_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_languages,
    queries.simhash_groups,
    queries.bpe_round_trip,
    queries.token_file_digests,
    queries.packed_pieces,
    queries.nearest_vectors,
)


def main(argv: list[str] | None = None) -> None:
    """Write a query's result and any token files to the output folder, without overwriting."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m forecourt.llm", description=__doc__
    )
    parser.add_argument("query", choices=jobs)
    parser.add_argument(
        "data", help="folder of documents, labels, pages and embeddings"
    )
    parser.add_argument("output", help="folder to store the result in")
    args = parser.parse_args(argv)

    job = jobs[args.query]
    options = {"output_dir": args.output} if job is queries.token_file_digests else {}
    result = job(get_session(f"forecourt {args.query}"), args.data, **options)
    result.write.parquet(table_path(args.output, args.query))


if __name__ == "__main__":
    main()
