"""Options that control how a pass delivers records and which outputs it writes besides the ledger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from backspool.model import RecordKind
from backspool.operators.delivery import response_schema
from backspool.operators.range_join import IntervalStats
from backspool.operators.waves import SplitSize
from backspool.plans.findings import FindingsTable, Quarantine
from backspool.processors.courier import DispatchOptions
from backspool.settings import SettingsError


@dataclass(frozen=True)
class DeliveryOptions:
    """Output, split size and checkpoint options. The size limits do not affect what a processor receives.

    Attributes:
        findings: Output table for the rows that the processor emits.
        quarantine: Table for records that make the processor fail. If unset, such a record stops its interval.
        leg_records: Maximum number of records per split, the part of an interval that a single task delivers.
        leg_bytes: Maximum number of bytes per split.
        durable_acks: Whether tasks checkpoint each batch before sending the next. If disabled, or if the tasks
            cannot access the folder, Spark writes the checkpoint at the end of each interval or split.
        save_every: Maximum number of records per split when Spark writes the checkpoints. This bounds the
            progress that an interval can lose in a crash.
        before_settling: Hook called with the number of running intervals before the pass commits its progress to
            the ledger. Raising aborts the pass like a crash, which is useful for a lost lease or fault injection.
    """

    findings: FindingsTable | None = None
    quarantine: Quarantine | None = None
    leg_records: int = SplitSize().records
    leg_bytes: int = SplitSize().bytes
    durable_acks: bool = True
    save_every: int = 300_000
    before_settling: Callable[[int], None] | None = None

    def __post_init__(self) -> None:
        if min(self.leg_records, self.leg_bytes, self.save_every) <= 0:
            raise SettingsError(
                "leg_records, leg_bytes and save_every must be positive"
            )

    @property
    def finding_columns(self) -> str | None:
        return self.findings and self.findings.columns

    @property
    def duties(self) -> DispatchOptions:
        return (
            DispatchOptions(isolate=True, outages=self.quarantine.outages)
            if self.quarantine
            else DispatchOptions()
        )

    def leg_size(self, saved_by_spark: bool = False) -> SplitSize:
        return SplitSize(
            (
                min(self.leg_records, self.save_every)
                if saved_by_spark
                else self.leg_records
            ),
            self.leg_bytes,
        )

    def log_schema(self, kind: RecordKind, record_schema: StructType) -> StructType:
        return response_schema(
            kind, record_schema, self.finding_columns, self.quarantine is not None
        )

    def store_outputs(
        self, responses: DataFrame, kind: RecordKind, stats: IntervalStats
    ) -> None:
        """Write the findings and rejected records in ``responses``. Idempotent; must run before checkpointing them."""
        if self.findings is not None:
            self.findings.add(responses, stats)
        if self.quarantine is not None:
            self.quarantine.add(responses, kind, stats)
