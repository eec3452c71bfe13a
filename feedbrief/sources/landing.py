"""Incremental discovery of new snapshots in a landing area, without listing its full history."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract,
    struct,
    timestamp_seconds,
    when,
)

from feedbrief.functions.times import local_date
from feedbrief.settings import TIME_ZONE
from feedbrief.sources.feeds import RUN_FOLDER_PATTERN, scan_snapshots
from feedbrief.sources.folders import list_folder
from feedbrief.storage import Journal
from feedbrief.workspace import materialize


@dataclass(frozen=True)
class LandingArea:
    """A fetcher's ``run=<epoch seconds>/feed_pos=<n>/<any name>`` folder, listed incrementally from a checkpoint.

    Runs that started more than ``grace_seconds`` before the newest run listed so far are considered settled, and
    their contents are not listed. A late snapshot in a settled run is detected immediately if it changed the run
    folder's modification time. Object stores do not track that time, so each listing also rescans the next
    ``sweep_runs`` settled runs in round-robin order, newest to oldest. ``None`` rescans all of them.
    """

    root: str
    grace_seconds: int = 6 * 3600
    sweep_runs: int | None = 8

    @contextmanager
    def unsettled(
        self, checkpoint: Journal, until: date | None = None, tz: str = TIME_ZONE
    ) -> Iterator[DataFrame]:
        """Yield the snapshots that may be new, advancing ``checkpoint`` only after the caller has processed them.

        Runs dated after ``until`` are not scanned, and the checkpoint does not advance past them.
        """
        state = {"newest_run": 0, "modified": 0, "swept_to": 0} | checkpoint.read()
        run = col("run")
        entries = list_folder(checkpoint.spark, self.root)
        entries = entries.withColumn(
            "run",
            regexp_extract("path", rf"\A{RUN_FOLDER_PATTERN}\z", 1).try_cast("long"),
        )
        is_deferred = coalesce(
            local_date(timestamp_seconds(run), tz) > lit(until).cast("date"), lit(False)
        )
        is_old = run < state["newest_run"] - self.grace_seconds
        is_modified = col("modified") > state["modified"]
        is_settled = coalesce(is_old & ~is_modified, lit(False))

        sweep_order = [
            (run >= state["swept_to"]).alias("next_lap"),
            (-run).alias("age"),
        ]
        sweep_df = entries.filter(is_settled & ~is_deferred)
        if self.sweep_runs is not None:
            sweep_df = materialize(
                sweep_df.orderBy(*sweep_order).limit(self.sweep_runs)
            )
        yield scan_snapshots(
            checkpoint.spark,
            self.root,
            entries.filter(~is_settled & ~is_deferred).union(sweep_df).drop("run"),
        )

        # Ignore future-dated runs, which would otherwise cause current runs to be treated as settled.
        newest_run, max_modified, has_deferred_changes = entries.agg(
            F.max(when(~is_deferred & (run <= int(time.time())), run)),
            F.max(when(run.isNotNull(), col("modified"))),
            bool_or(is_deferred & is_old & is_modified),
        ).first()
        checkpoint.write(
            newest_run=max(state["newest_run"], newest_run or 0),
            modified=state["modified"] if has_deferred_changes else max_modified or 0,
            swept_to=sweep_df.agg(max_by(run, struct(*sweep_order))).first()[0]
            or state["swept_to"],
        )
