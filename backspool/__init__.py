"""Resumable replay of timestamped records to processors on Spark."""

from backspool.model import EVENTS, MESSAGES, Consumer, RecordKind
from backspool.plans.any_table import replay_table
from backspool.plans.findings import FindingsTable, Quarantine
from backspool.plans.replay import Replay, ReplayFailed
from backspool.plans.retries import QuarantineRetries
from backspool.plans.session_order import SessionReplay
from backspool.processors import (
    Batch,
    FunctionProcessor,
    Identity,
    Processor,
    Response,
    StateError,
)
from backspool.settings import ReplaySettings, SettingsError
from backspool.sources.store import FileFeed
from backspool.streaming.tail import Tail

__all__ = [
    "EVENTS",
    "MESSAGES",
    "Batch",
    "Consumer",
    "FileFeed",
    "FindingsTable",
    "FunctionProcessor",
    "Identity",
    "Processor",
    "Quarantine",
    "QuarantineRetries",
    "RecordKind",
    "Replay",
    "ReplayFailed",
    "ReplaySettings",
    "Response",
    "SessionReplay",
    "SettingsError",
    "StateError",
    "Tail",
    "replay_table",
]
