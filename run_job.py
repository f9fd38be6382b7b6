"""Run one job by name: ``spark-submit run_job.py JOB FOLDER [--output PATH] [name=value ...]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from habitcast.plans import activity, erasure, forecast_choice, forecasts, probe, products, serving, tenants, times
from habitcast.session import build_session
from habitcast.sources.sinks import write_table
from habitcast.streaming import jobs as streams

MODULES = (products, times, activity, forecasts, forecast_choice, serving, tenants, probe, erasure, streams)


def all_jobs() -> dict[str, Callable]:
    """Every job of the library: the public functions that take a session and a folder."""
    return {
        name: f for module in MODULES for name, f in vars(module).items()
        if inspect.isfunction(f) and f.__module__ == module.__name__ and not name.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]}


def main(arguments: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="run_job.py", description="Run one job on the tables of a folder.")
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help=", ".join(sorted(jobs)))
    parser.add_argument("folder", help="folder that holds the input tables as <table>.parquet")
    parser.add_argument("--output", help="path or table to overwrite with the job's result; without it, 20 rows are shown")
    parser.add_argument("settings", nargs="*", metavar="name=value", help="text parameters of the job, such as sink=scores")
    given = parser.parse_args(arguments)
    settings = dict(s.partition("=")[::2] for s in given.settings)
    unknown = set(settings) - set(inspect.signature(jobs[given.job]).parameters)
    if unknown:
        parser.error(f"{given.job} has no parameter {', '.join(sorted(unknown))}")
    result = jobs[given.job](build_session(), given.folder, **settings)
    if result is None:
        return
    if given.output:
        write_table(result, given.output, "overwrite")
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
