"""Command-line interface to list jobs, land or load raw files, compact a warehouse, or run a job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from rookwork.plans import (
    browsing,
    chess,
    evaluation,
    events,
    fitting,
    loads,
    molecules,
    neural,
    preparation,
    students,
    trajectories,
)
from rookwork.session import build_session
from rookwork.sources.landing import land
from rookwork.warehouse.deliveries import load_folder
from rookwork.warehouse.store import Warehouse

Job = Callable[..., DataFrame]

_MODULES = (
    loads,
    chess,
    browsing,
    students,
    preparation,
    fitting,
    neural,
    evaluation,
    trajectories,
    molecules,
    events,
)
_OPTION_HELP = {
    "data": "folder of landed tables",
    "source": "folder of raw files",
    "manifest": "CSV file with the tournament_url of each file_name",
    "recheck": "read all files, to find changes that kept a file's size and time",
    "retry": "load the games that were refused for players who have been loaded since",
    "result": "new folder for the result as Parquet; without it, a preview is printed",
    "output": "location that the job writes under",
    "warehouse": "location of the loaded warehouse",
    "landing": "folder in which the deliveries are kept",
    "url_id": "url of one tournament",
    "game_id": "id of one game",
    "weights": "weights table written by a training job",
    "epochs": "number of passes over the rows",
    "updates_per_epoch": "number of batches that an epoch is divided into",
    "copy_every": "number of updates between copies of the target network",
    "steps": "number of full-batch updates",
    "count_rows": "count each table's rows before and after the load",
}


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the public functions defined in the given plan modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run an ingestion or maintenance command, or one of the `offered` jobs (all plan jobs by default)."""
    offered = offered or discover_jobs()
    parser = _build_parser(offered)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    result_path = options.pop("result", None)
    if command in offered and options["data"] is None and options["warehouse"] is None:
        parser.error("one of --data and --warehouse is required")
    spark = build_session()
    if command == "land":
        print(
            "Landed:",
            ", ".join(
                land(spark, options["source"], options["data"], options["recheck"])
            ),
        )
    elif command == "compact":
        Warehouse.existing(spark, options["warehouse"]).compact()
    elif command == "load_folder":
        _write_or_show(load_folder(spark, **options), result_path)
    else:
        _write_or_show(
            offered[command](spark, options.pop("data"), **options), result_path
        )


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rookwork", description="Run a Spark job over a folder of landed tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        function: Callable,
        required: Sequence[str] = (),
        flags: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for option in required:
            subparser.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        for flag in flags:
            subparser.add_argument(
                f"--{flag}", action="store_true", help=_OPTION_HELP[flag]
            )
        return subparser

    add_command("land", land, ["source", "data"], ["recheck"])
    add_command("compact", Warehouse.compact, ["warehouse"])
    load_parser = add_command(
        "load_folder", load_folder, ["source", "warehouse"], ["recheck", "retry"]
    )
    for option in ("manifest", "result"):
        load_parser.add_argument(f"--{option}", help=_OPTION_HELP[option])
    for name, job in offered.items():
        job_parser = add_command(name, job)
        parameters = inspect.signature(job).parameters
        job_parser.add_argument(
            "--data", required="warehouse" not in parameters, help=_OPTION_HELP["data"]
        )
        job_parser.add_argument("--result", help=_OPTION_HELP["result"])
        for option in list(parameters.values())[2:]:
            arg_type = int if option.annotation.startswith("int") else str
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if option.annotation == "bool"
                else {"type": arg_type}
            )
            flag = "--" + option.name.replace("_", "-")
            job_parser.add_argument(
                flag, default=option.default, help=_OPTION_HELP[option.name], **kwargs
            )
    return parser
