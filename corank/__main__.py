"""Command line: ``python -m corank`` with the job ``common-words``, ``pagerank`` or ``continue``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from corank.plans.continued import continue_pagerank_job
from corank.plans.files import common_words_files, pagerank_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corank")
    jobs = parser.add_subparsers(dest="job", required=True)
    cw = jobs.add_parser("common-words", help="rank the words two corpora share")
    cw.add_argument("left")
    cw.add_argument("right")
    cw.add_argument("counts_out")
    cw.add_argument("ranking_out")
    cw.add_argument("--stopwords", help="stopword file, one entry per line")
    pr = jobs.add_parser("pagerank", help="rank the pages of an adjacency list")
    pr.add_argument("adjacency")
    pr.add_argument("ranking_out")
    pr.add_argument("--states", help="folder for the rank state after every step")
    pr.add_argument("--quarantine", help="folder for the lines that cannot be used")
    pr.add_argument("--iterations", type=int, default=10)
    more = jobs.add_parser("continue", help="finish a stopped pagerank run from its states")
    more.add_argument("states")
    more.add_argument("ranking_out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"corank-{args.job}").getOrCreate()
    if args.job == "common-words":
        common_words_files(spark, args.left, args.right, args.counts_out, args.ranking_out, args.stopwords)
    elif args.job == "continue":
        continue_pagerank_job(spark, args.states, args.ranking_out)
    else:
        pagerank_files(spark, args.adjacency, args.ranking_out, args.states, args.quarantine, args.iterations)


if __name__ == "__main__":
    main()
