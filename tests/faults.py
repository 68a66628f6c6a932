"""Fault injection helpers that simulate node failures during a job."""

import itertools
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession


class InjectedFailure(Exception):
    """Raised by ``inject_failure`` to simulate a crash."""


def inject_failure(target: object, name: str, after_calls: int):
    """Return a patch that makes a function raise after completing call number ``after_calls``."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == after_calls:
            raise InjectedFailure("injected crash")
        return result

    return mock.patch.object(target, name, wrapper)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly drop all shuffle output within the context, with exponential backoff."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        delays = (0.2 * 1.15**i for i in itertools.count())
        while not stop_event.wait(next(delays)):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
