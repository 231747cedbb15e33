"""Command-line interface with one subcommand per job. Arguments are derived from each job's function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from edgewise import commands
from edgewise.jobs import (
    answers,
    followers,
    inspection,
    paths,
    ranking,
    snapshots,
    triangles,
)
from edgewise.operators.triangles import HITS_PER_WALK
from edgewise.plans.joins import STRATEGIES
from edgewise.queries.catalog import QUERIES
from edgewise.session import build_session
from edgewise.sources import files
from edgewise.sources.quarantine import BadLinePolicy
from edgewise.streaming.runner import FileStreamSource

COMMANDS: dict[str, Callable] = {
    "count-followers": followers.count_followers,
    "count-walks": paths.count_walks,
    "list-paths": paths.list_paths,
    "count-triangles": triangles.count_triangles,
    "count-paths-and-triangles": triangles.count_paths_and_triangles,
    "count-triangles-staged": triangles.count_triangles_staged,
    "preview-csv": inspection.preview_csv,
    "rank-chains": ranking.rank_chains,
    "rank-chain-snapshots": snapshots.rank_chain_snapshots,
    "rank-adjacency-files": snapshots.rank_adjacency_files,
    "learn-answer-quality": answers.learn_answer_quality,
    "export-adjacency": commands.export_adjacency,
    "rank-links": commands.rank_links,
    "grade-answers": commands.grade_answers,
    "load-lines": commands.load_lines,
    "apply-changes": commands.apply_changes,
    "stream": commands.stream,
    "stream-closures": commands.stream_closures,
    "stream-grades": commands.stream_grades,
    "query": commands.query,
}

# argparse settings for each command parameter. Parameters without a default are positional; the rest are options.
PARAMETERS = {
    "source": {"help": "input file, folder or glob pattern"},
    "data": {"help": "folder of Parquet tables"},
    "output": {"help": "output folder, which must not exist"},
    "folder": {
        "help": "folder in which the job keeps its results; give it again to continue"
    },
    "path_folder": {"help": "folder for the two-hop paths; reused if it is complete"},
    "prediction_folder": {"help": "new folder for the (label,prediction) lines"},
    "model_folder": {"help": "folder of the saved tree"},
    "output_format": {"choices": list(followers.COUNT_WRITERS)},
    "tokenized": {
        "action": "store_true",
        "help": "allow several edges per line, separated by white space",
    },
    "max_id": {"type": int, "help": "keep only edges whose ids are at most this"},
    "below_id": {
        "type": int,
        "help": "keep only edges whose ids are strictly below this",
    },
    "rule": {
        "choices": list(HITS_PER_WALK),
        "help": "how repeated edges and self-loops count (%(default)s)",
    },
    "strategy": {
        "choices": STRATEGIES,
        "help": "how edges are joined; never changes the result",
    },
    "columns": {
        "type": int,
        "help": "number of columns, by default that of the first line",
    },
    "k": {"type": int, "help": "number of chains, and of pages in each"},
    "iterations": {"type": int, "help": "number of iterations"},
    "from_scores": {
        "action": "store_true",
        "help": "start from the stored scores instead of 1",
    },
    "train_share": {
        "type": float,
        "help": "chance that a line is used for training (%(default)s)",
    },
    "archive": {"choices": list(commands.LOADERS)},
    "result": {"choices": list(commands.STORED_RESULTS)},
    "job": {"choices": list(commands.STREAMS)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
}


def _summary(function: Callable) -> str:
    return " ".join(inspect.getdoc(function).split("\n\n")[0].replace("``", "").split())


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if name == "bad_lines":
        policy_group = parser.add_mutually_exclusive_group()
        policy_group.add_argument(
            "--quarantine", help="folder in which bad lines are set aside"
        )
        policy_group.add_argument(
            "--strict", action="store_true", help="fail on a bad line instead"
        )
    elif name == "feed":
        parser.add_argument("feed", help="folder in which the files arrive")
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one batch"
        )
        parser.add_argument(
            "--poll-interval",
            help="such as '1 minute'; without it, the job catches up and ends",
        )
    elif name in PARAMETERS and parameter.default is parameter.empty:
        parser.add_argument(name, **PARAMETERS[name])
    elif name in PARAMETERS:
        parser.add_argument(
            "--" + name.replace("_", "-"), default=parameter.default, **PARAMETERS[name]
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgewise", description="Graph jobs and decision trees on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_summary(function), description=_summary(function)
        )
        for parameter in inspect.signature(function).parameters.values():
            _add_cli_argument(subparser, parameter)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    if command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {_summary(query)}")
        return
    input_paths = [
        arguments[name] for name in ("source", "data", "feed") if name in arguments
    ]
    if "strict" in arguments:
        arguments["bad_lines"] = BadLinePolicy(
            arguments.pop("quarantine"), arguments.pop("strict")
        )
    if "feed" in arguments:
        arguments["feed"] = FileStreamSource(
            arguments["feed"],
            arguments.pop("files_per_batch"),
            arguments.pop("poll_interval"),
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("edgewise").setLevel(logging.INFO)
    spark = build_session(f"edgewise {command}", master)
    try:
        files.require_present(spark, *input_paths)
        COMMANDS[command](spark, **arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"edgewise {command}: {error}\n")
