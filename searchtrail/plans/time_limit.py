"""Enforce a timeout on the Spark jobs submitted by the current thread."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CANCEL_INTERVAL_SECONDS = 0.5


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel this thread's Spark jobs and raise ``TimeoutError`` after ``seconds``, if not None."""
    if seconds is None:
        yield
        return
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # The timeout may expire between jobs, so keep cancelling until the block exits.
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"Cancelled after {seconds:g} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
