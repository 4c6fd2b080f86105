"""`python -m plotveil.llm QUERY --tables FOLDER --output FOLDER` writes a query's result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from plotveil.llm import queries
from plotveil.session import build_session
from plotveil.storage import write_atomically

_QUERIES = (
    queries.quality_scores,
    queries.toxicity_grades,
    queries.simhash_groups,
    queries.repeat_removal,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.text_likelihoods,
    queries.main_texts,
    queries.url_verdicts,
    queries.archived_pages,
    queries.nearest_vectors,
    queries.vector_clusters,
    queries.vector_codes,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a corpus query and atomically write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser(prog="python -m plotveil.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--tables", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="left as it is if it exists")
    args = parser.parse_args(arguments)
    spark = build_session(f"plotveil {args.query}")
    query = queries_by_name[args.query]
    write_atomically(
        spark, args.output, lambda path: query(spark, args.tables).write.parquet(path)
    )


if __name__ == "__main__":
    main()
