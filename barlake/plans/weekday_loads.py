"""Run the evening loads sequentially over a range of weekdays, for example to backfill after an outage."""

from __future__ import annotations

import logging
import time
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.defaults import LOAD_TIME
from barlake.functions.dates import timestamp_ntz_literal
from barlake.operators.calendar import SATURDAY
from barlake.plans.load import StepListener, log_step, run_load
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)


class InjectedFailure(RuntimeError):
    """Raised deliberately during a load to test failure recovery."""


def scheduled_run_times(start_date: date, end_date: date) -> list[datetime]:
    """Return the scheduled load time for each weekday from `start_date` through `end_date`."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        datetime.combine(day, LOAD_TIME) for day in days if day.weekday() < SATURDAY
    ]


def run_weekday_loads(
    warehouse: Warehouse,
    watchlist: DataFrame,
    landed: DataFrame,
    start_date: date,
    end_date: date,
    *,
    retry_delay: timedelta = RETRY_DELAY,
    on_step: StepListener = log_step,
) -> None:
    """Run each weekday's load on the rows landed by its run time. Abort if a load exhausts `MAX_RETRIES`."""
    for run_at in scheduled_run_times(start_date, end_date):
        available_rows = landed.filter(
            F.col("landed_at") <= timestamp_ntz_literal(run_at)
        )
        for retries_left in range(MAX_RETRIES, -1, -1):
            try:
                run_load(warehouse, watchlist, available_rows, run_at, on_step=on_step)
                break
            except Exception as error:
                if not retries_left:
                    raise
                log.warning(
                    "load of %s failed and is retried in %s: %s",
                    run_at,
                    retry_delay,
                    error,
                )
                time.sleep(retry_delay.total_seconds())


def fail_once(run_day: date, after_step: str) -> StepListener:
    """Return a listener that fails the first load attempt for `run_day` after `after_step`, to test recovery."""
    pending_failures = {(run_day, after_step)}

    def listener(run_at: datetime, step: str) -> None:
        log_step(run_at, step)
        if (run_at.date(), step) in pending_failures:
            pending_failures.clear()
            raise InjectedFailure(f"stopped after: {step}")

    return listener
