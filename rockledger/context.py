"""Run context: the constants a run stamps on its output.

Passing them in (rather than reading the clock inside operators) makes every
job reproducible: the same inputs and context give the same tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid


@dataclasses.dataclass(frozen=True)
class RunContext:
    batch_id: str
    run_ts: dt.datetime
    pipeline_version: str
    as_of_date: dt.date

    @staticmethod
    def new(pipeline_version: str = "1.0.0", as_of_date: dt.date | None = None) -> "RunContext":
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        return RunContext(
            batch_id=str(uuid.uuid4()),
            run_ts=now,
            pipeline_version=pipeline_version,
            as_of_date=as_of_date or now.date(),
        )

    @property
    def run_ts_naive_utc(self) -> dt.datetime:
        ts = self.run_ts
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ts
