"""Command-line interface: ``backspool replay``, ``backspool tail`` and ``backspool job NAME``."""

from __future__ import annotations

import argparse
import dataclasses
import functools
import inspect
import logging
import pkgutil
import shlex
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import SparkSession

from backspool.jobs.catalog import JobFunction, all_jobs
from backspool.model import KINDS
from backspool.plans.deployment import DeploymentFailed
from backspool.plans.findings import Quarantine
from backspool.plans.options import DeliveryOptions
from backspool.plans.replay import Replay, ReplayFailed
from backspool.plans.session_order import SessionReplay
from backspool.processors import Processor
from backspool.processors.external import ExternalProcessor
from backspool.session import build_session
from backspool.settings import ReplaySettings, SettingsError
from backspool.sources.scratch import scratch_scope
from backspool.sources.store import RECORD_TABLES, Store
from backspool.streaming.tail import Tail

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Stopping for a new processor version is not a failure."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("backspool").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except SettingsError as error:
        parser.error(str(error))
    except (ReplayFailed, DeploymentFailed) as failure:
        logger.error("%s", failure)
        return 1
    return 0


def instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    if not text[-1:].isalpha():
        raise ValueError(f"{text!r} has no unit")
    return pd.Timedelta(text).to_pytimedelta()


_OPTION_TYPES = {datetime: instant, timedelta: duration, int: int, str: str}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="backspool",
        epilog="Instants are ISO-8601 and UTC unless they say otherwise; durations read 90s or PT1H.",
    )
    subparsers = parser.add_subparsers(required=True)

    replay = subparsers.add_parser(
        "replay", help="deliver all that a processor is owed, then end"
    )
    _add_replay_options(replay)
    replay.add_argument(
        "--end", type=instant, help="exclusive; without it, up to now minus the lag"
    )
    replay.add_argument(
        "--stale-after", type=duration, help="age at which to sweep an interval again"
    )
    replay.add_argument("--as-of", type=instant, help="the clock; now by default")
    replay.add_argument(
        "--max-intervals", type=int, help="commit after every so many intervals"
    )
    replay.add_argument(
        "--by-session",
        metavar="COLUMN",
        help="keep order and state per value of this column",
    )
    replay.set_defaults(run=_run_replay)

    tail = subparsers.add_parser(
        "tail", help="follow the store and deliver intervals as they mature"
    )
    _add_replay_options(tail)
    tail.add_argument("--delay", type=duration, help="pause between looks at the store")
    tail.add_argument("--once", action="store_true", help="catch up and end")
    tail.add_argument(
        "--since", type=instant, help="when a backfill was turned into this tail"
    )
    tail.add_argument(
        "--slice-records", type=int, help="how much of a backlog to admit at a time"
    )
    tail.set_defaults(run=_run_tail)

    job_subparsers = subparsers.add_parser(
        "job", help="run a ready-made job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        _add_job_options(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_replay_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--state", required=True, help="folder of the ledger and the delivery log"
    )
    processor_group = parser.add_mutually_exclusive_group(required=True)
    processor_group.add_argument(
        "--processor", help="module:name of a callable that makes a Processor"
    )
    processor_group.add_argument(
        "--program", help="command line of an external processor"
    )
    parser.add_argument("--job-name", required=True, help="the sender's name")
    parser.add_argument("--start", type=instant, required=True)
    parser.add_argument("--data-type", choices=list(KINDS))
    parser.add_argument("--length", type=duration, help="of an interval")
    parser.add_argument("--batch-size", type=int)
    parser.add_argument(
        "--lag", type=duration, help="how long to hold an ended interval back"
    )
    parser.add_argument(
        "--quarantine",
        type=Quarantine,
        help="set records aside here that fail the processor",
    )
    parser.add_argument(
        "--leg-records",
        type=int,
        help="the most records of an interval that one task delivers",
    )
    parser.add_argument(
        "--save-every",
        type=int,
        help="the same where tasks cannot save their own progress",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: JobFunction) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    parameters = inspect.signature(job).parameters
    if "output" in parameters:
        parser.add_argument(
            "--output", help="keep the tables that the job writes in this folder"
        )
    for name, parameter in parameters.items():
        if converter := _OPTION_TYPES.get(type(parameter.default)):
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=converter, help=f"default: {parameter.default}"
            )
    parser.set_defaults(run=_job, job=job)


def _provided_options(args: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: value
        for name, value in vars(args).items()
        if name in names and value is not None
    }


def _replay_settings(args: argparse.Namespace) -> ReplaySettings:
    return ReplaySettings(
        **_provided_options(
            args, [field.name for field in dataclasses.fields(ReplaySettings)]
        )
    )


def _delivery_options(args: argparse.Namespace) -> dict:
    return _provided_options(
        args, [field.name for field in dataclasses.fields(DeliveryOptions)]
    )


def _processor(args: argparse.Namespace) -> Processor:
    if args.program:
        return ExternalProcessor(shlex.split(args.program))
    return pkgutil.resolve_name(args.processor)()


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    replay_factory = (
        functools.partial(SessionReplay, session=args.by_session)
        if args.by_session
        else Replay
    )
    replay = replay_factory(
        spark,
        _replay_settings(args),
        _processor(args),
        args.state,
        **_delivery_options(args),
    )
    records = Store(spark, args.data).records(replay.kind)
    replay.run(records, args.as_of, max_intervals=args.max_intervals)


def _run_tail(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _replay_settings(args)
    stream = Store(spark, args.data).feed(RECORD_TABLES[KINDS[settings.data_type]])
    options = _delivery_options(args) | _provided_options(
        args, ["since", "slice_records"]
    )
    tail = Tail(stream, settings, _processor(args), args.state, **options)
    if args.once:
        tail.catch_up()
    else:
        tail.follow()


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _provided_options(args, list(inspect.signature(args.job).parameters))
    with scratch_scope(spark):
        result = args.job(spark, args.data, **options)
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show(truncate=40)
