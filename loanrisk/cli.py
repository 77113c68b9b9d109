"""The command line: run the steps from raw files to reports, or any one plan by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from loanrisk.jobs.outputs import Outputs
from loanrisk.jobs.scripts import run_script
from loanrisk.plans import (
    capital,
    credit,
    exports,
    ingest,
    modelling,
    portfolio,
    risk,
    streams,
    validation,
)
from loanrisk.plans.steps import STEPS, run_all_steps
from loanrisk.session import open_session

PLAN_MODULES = (
    ingest,
    portfolio,
    credit,
    risk,
    capital,
    modelling,
    validation,
    exports,
    streams,
)
LOAD_STEP = 1


def named_plans() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the plan modules, by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out a command and return the exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanrisk").setLevel(logging.INFO)
    return options.command(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanrisk", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser("run", help="run all steps, or some of them")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", required=True, help="folder for the loan table, models and reports"
    )
    choice = run.add_mutually_exclusive_group()
    choice.add_argument(
        "--step", type=int, nargs="+", choices=list(STEPS), help="only these steps"
    )
    choice.add_argument(
        "--skip-load", action="store_true", help="use the stored loan table"
    )
    run.set_defaults(command=_run)

    show = commands.add_parser(
        "show", help="run one plan and print the first rows of its result"
    )
    show.add_argument(
        "plan", choices=list(named_plans()), metavar="plan", help="see 'list'"
    )
    show.add_argument("--data", required=True, help="folder of the input tables")
    show.add_argument("--out", help="folder for what the plan writes, if anything")
    show.add_argument("--rows", type=int, default=50, help="how many rows to print")
    show.set_defaults(command=_show)

    watch = commands.add_parser(
        "watch", help="keep a stream running as files arrive or grow"
    )
    watched = [
        name
        for name, plan in named_plans().items()
        if plan.__module__ == streams.__name__
    ]
    watch.add_argument("stream", choices=watched)
    watch.add_argument("--data", required=True, help="folder of the input tables")
    watch.add_argument(
        "--out", required=True, help="folder for the stream's tables and progress"
    )
    watch.add_argument(
        "--every", type=int, default=300, help="seconds between two looks"
    )
    watch.set_defaults(command=_watch)

    sql = commands.add_parser(
        "sql", help="run a SQL script on the stored table loans_master"
    )
    sql.add_argument("script", type=Path, help="file of statements")
    sql.add_argument("--out", required=True, help="folder that holds the loan table")
    sql.set_defaults(command=_sql)

    commands.add_parser("list", help="list the steps and plans").set_defaults(
        command=_list
    )
    return parser


def _run(options: argparse.Namespace) -> int:
    steps = options.step or [
        step for step in STEPS if step != LOAD_STEP or not options.skip_load
    ]
    summary = run_all_steps(open_session(), options.data, options.out, steps)
    summary.show(truncate=80)
    return 0 if summary.filter("status != 'ok'").isEmpty() else 1


def _show(options: argparse.Namespace) -> int:
    plan = named_plans()[options.plan]
    output = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(plan).parameters
        else {}
    )
    plan(open_session(), options.data, **output).show(options.rows)
    return 0


def _watch(options: argparse.Namespace) -> int:
    stream = named_plans()[options.stream]
    stream(open_session(), options.data, options.out, every_seconds=options.every)
    return 0


def _sql(options: argparse.Namespace) -> int:
    script = options.script.read_text(encoding="utf-8")
    for result in run_script(
        script, Outputs.at(open_session(), options.out), options.script.stem
    ):
        result.show()
    return 0


def _list(_: argparse.Namespace) -> int:
    print("Steps")
    for number, step in STEPS.items():
        print(f"  {number} {step.job}")
    print("Plans")
    for name, plan in named_plans().items():
        print(f"  {name:<30}{inspect.getdoc(plan).splitlines()[0]}")
    return 0
