"""CLI entry point: ``python -m clickloom <job> <input folder> [--set name=value ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from clickloom.plans import (
    deliveries,
    experiment,
    hashing,
    ingest,
    live,
    onehot,
    profiling,
    scoring,
    selection,
    serving,
    sites,
    sketches,
    splits,
    stages,
    training,
    vectors,
)
from clickloom.session import build_session
from clickloom.sources.folder import Folder

Job = Callable[..., DataFrame]

_TOPICS = (
    experiment,
    stages,
    ingest,
    splits,
    profiling,
    sketches,
    onehot,
    hashing,
    vectors,
    training,
    selection,
    sites,
    scoring,
    serving,
    deliveries,
    live,
)


def all_jobs(topics: Sequence[ModuleType] = _TOPICS) -> dict[str, Job]:
    """Return the modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: member
        for module in topics
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def parse_job_kwargs(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` and ``name.field=value`` into kwargs. Values are JSON or plain text."""
    defaults = {
        p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]
    }
    kwargs, fields = {}, {}
    for assignment in assignments:
        target, _, raw_value = assignment.partition("=")
        name, _, field = target.partition(".")
        if name not in defaults or is_dataclass(defaults[name]) != bool(field):
            raise ValueError(
                f"{job.__name__} has no setting {target!r}; it has {defaults}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        if field:
            fields.setdefault(name, {})[field] = value
        else:
            kwargs[name] = value
    return kwargs | {
        name: replace(defaults[name], **changes) for name, changes in fields.items()
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="clickloom",
        description="Run one job.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("input", help="the folder of the input tables, or a text log")
    parser.add_argument(
        "--output", help="where the job stores its tables; repeat it to resume"
    )
    parser.add_argument(
        "--result", help="a new folder for the result, which is otherwise shown"
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job, such as width=1024 or descent.step=1",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, topics: Sequence[ModuleType] = _TOPICS
) -> None:
    """Run the job named on the command line, then show or write its result."""
    jobs = all_jobs(topics)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    output = [] if args.output is None else [f"output={json.dumps(args.output)}"]
    try:
        job_kwargs = parse_job_kwargs(job, [*args.set, *output])
        inspect.signature(job).bind(None, args.input, **job_kwargs)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = job(spark, args.input, **job_kwargs)
    if args.result is None:
        result.show(truncate=60)
    else:
        Folder(spark, args.result).write(result)
