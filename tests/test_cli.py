"""Tests for the command-line interface."""

import shlex
import sys

import pytest

from backspool import FunctionProcessor
from backspool.cli import main
from backspool.model import LEDGER_KEY
from backspool.processors import sample_program
from backspool.sources.revisions import KeyedTable
from backspool.sources.schemas import LEDGER
from tests.builders import values


def broken_processor() -> FunctionProcessor:
    return FunctionProcessor("audit", "1.0", lambda batch: 1 / 0)


@pytest.fixture
def options(awkward_dir, folder) -> list[str]:
    return [
        "--data",
        awkward_dir,
        "--state",
        folder,
        "--job-name",
        "cli",
        "--start",
        "2024-03-04T12:00Z",
    ]


def ledger(spark, folder):
    return KeyedTable(spark, f"{folder}/ledger", LEDGER, LEDGER_KEY).read()


def test_failed_replay_exits_with_code_one_and_rerun_completes(spark, folder, options):
    command = ["replay", *options, "--end", "2024-03-04T15:00", "--length", "PT90M"]
    assert main([*command, "--processor", "tests.test_cli:broken_processor"]) == 1
    assert values(ledger(spark, folder), "processed") == [False, False]

    program = shlex.join([sys.executable, sample_program.__file__, "audit", "1.0"])
    assert main([*command, "--program", program]) == 0
    assert values(ledger(spark, folder), "processed") == [True, True]


def test_replay_by_session_quarantines_rejected_messages(spark, folder, options):
    command = [
        "replay",
        *options,
        "--end",
        "2024-03-04T15:00",
        "--data-type",
        "MESSAGES",
    ]
    command += ["--by-session", "session_alias", "--quarantine", f"{folder}/rejected"]
    assert main([*command, "--processor", "tests.test_cli:broken_processor"]) == 0
    n_rejected = spark.read.parquet(f"{folder}/rejected/MESSAGES").count()
    assert n_rejected > 0
    assert values(ledger(spark, folder), "bool_and(processed)", "sum(n_messages)") == [
        (True, n_rejected)
    ]


def test_tail_once(spark, folder, options):
    command = [
        "tail",
        *options,
        "--data-type",
        "MESSAGES",
        "--length",
        "100d",
        "--once",
    ]
    assert main([*command, "--processor", "tests.builders:acknowledging"]) == 0
    assert values(
        ledger(spark, folder), "bool_and(processed)", "sum(n_messages) > 0"
    ) == [(True, True)]


@pytest.mark.parametrize(
    "bad", [["--batch-size", "0"], ["--lag", "5"], ["--end", "tomorrow"]]
)
def test_invalid_options_exit_with_usage_error(spark, options, bad):
    with pytest.raises(SystemExit, match="2"):
        main(["replay", *options, "--processor", "tests.builders:acknowledging", *bad])


def test_job_accepts_parameters_as_cli_options(spark, awkward_dir, folder):
    assert (
        main(
            [
                "job",
                "read_page",
                "--data",
                awkward_dir,
                "--limit",
                "4",
                "--result",
                folder,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(folder), "row_no") == [1, 2, 3, 4]
