"""Run one corpus query: ``python -m tillstream.llm <query> --data <folder> --output <folder>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.llm import queries

QUERIES = (
    queries.document_languages,
    queries.duplicate_classes,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillstream.llm")
    subparsers = parser.add_subparsers(dest="name", metavar="query", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillstream.llm {args.name}").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
