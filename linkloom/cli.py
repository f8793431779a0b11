"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from linkloom.jobs import loading, measured, ranking, upkeep, word_graph
from linkloom.queries.catalog import all_queries
from linkloom.session import build_session
from linkloom.sources.intake import MalformedInputError
from linkloom.streaming.base import StreamJob
from linkloom.streaming.follows import (
    EdgeStateStream,
    FollowBackStream,
    FollowWindowStream,
)
from linkloom.streaming.lines import DegreeStream, PageRankStream
from linkloom.streaming.words import (
    NeighborAverageStream,
    PopularVertexStream,
    WordGraphStream,
)

BATCH_JOBS = {
    "rank-links": ranking.rank_links,
    "rank-edges": ranking.rank_edge_list,
    "rank-edges-resumably": ranking.rank_edge_list_resumably,
    "bow-tie": ranking.map_bow_tie,
    "word-graph": word_graph.build_word_graph,
    "count-larger-source-edges": word_graph.report_larger_source_edges,
    "popular-vertices": word_graph.report_popular_vertices,
    "average-neighbor-words": word_graph.report_average_neighbor_words,
    "word-graph-report": word_graph.report_word_graph,
    "word-impact": word_graph.measure_word_impact,
    "select-documents": loading.stage_documents,
    "load-links": loading.load_link_pairs,
    "load-edges": loading.load_edge_list,
    "load-words": loading.load_word_files,
    "audit-edges": loading.audit_edge_list,
    "encode-links": loading.encode_link_ids,
    "merge-vertex-updates": upkeep.merge_vertex_updates,
    "merge-edge-changes": upkeep.merge_edge_changes,
    "merge-file-changes": upkeep.merge_file_changes,
}
MEASURED_JOBS = {
    "rank-to-convergence": measured.rank_to_convergence,
    "find-communities": measured.find_communities,
    "score-follow-offers": measured.score_follow_offers,
    "score-spam-accounts": measured.score_spam_accounts,
    "label-topics": measured.label_topics,
}
STREAM_JOBS = {
    "stream-degrees": DegreeStream,
    "stream-ranks": PageRankStream,
    "stream-word-graph": WordGraphStream,
    "stream-popular-vertices": PopularVertexStream,
    "stream-neighbor-averages": NeighborAverageStream,
    "stream-edge-state": EdgeStateStream,
    "stream-follow-windows": FollowWindowStream,
    "stream-follow-backs": FollowBackStream,
}
# Each job exposes the options that match its parameter names, with defaults from its signature.
OPTIONS = {
    "iterations": (
        "iterations",
        {"nargs": "?", "type": int, "help": "default: %(default)s"},
    ),
    "n": (
        "n",
        {"nargs": "?", "type": int, "help": "last file number (default: %(default)s)"},
    ),
    "reset_prob": ("--reset-prob", {"type": float, "help": "default: %(default)s"}),
    "strict": ("--strict", {"action": "store_true", "help": "fail on malformed input"}),
    "initial": ("--initial", {"help": "input to create the store from, if it is new"}),
    "text": (
        "--text",
        {"action": "store_true", "help": "the inbox holds plain text files"},
    ),
    "refresh_every": ("--refresh-every", {"type": int, "help": "batches per ranking"}),
}


def run_stream(
    job_type: type[StreamJob],
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
    **options,
) -> None:
    """Process the available input files, or run until stopped if a trigger ``interval`` is set."""
    job = job_type(spark, output, **options)
    if interval is None:
        job.catch_up(source, files_per_batch)
    else:
        job.start(source, files_per_batch, interval).awaitTermination()


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a named query on a directory of tables and write the result or show the first rows."""
    result = all_queries()[name](spark, data_dir)
    if output is None:
        result.show(truncate=80)
    else:
        result.write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``run``."""
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Graph jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "'")
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        return command

    def add_job(
        name: str, job: Callable, handler: Callable, source: str
    ) -> argparse.ArgumentParser:
        command = add_command(name, job, handler)
        command.add_argument("source", help=source)
        command.add_argument("output", help="folder for the results")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                flag, settings = OPTIONS[parameter.name]
                command.add_argument(flag, default=parameter.default, **settings)
        return command

    for name, job in BATCH_JOBS.items():
        add_job(name, job, job, "text file or folder, or a table named *.parquet")
    for name, job in MEASURED_JOBS.items():
        add_job(name, job, job, "folder of Parquet tables")
    for name, job in STREAM_JOBS.items():
        command = add_job(
            name, job, partial(run_stream, job), "folder in which files land"
        )
        command.add_argument(
            "--interval", help="keep running, with a batch every '30 seconds'"
        )
        command.add_argument("--files-per-batch", type=int)
    command = add_command("query", run_query, run_query)
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir", help="folder of Parquet tables")
    command.add_argument("--output", help="where to write the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    try:
        handler(SparkSession.getActiveSession() or build_session("linkloom"), **options)
    except MalformedInputError as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.error(error.getMessage().split(". ")[0])
    return 0
