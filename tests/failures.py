"""Fault injection helpers: job failure at a given commit, and executor loss."""

import itertools
import threading
from contextlib import contextmanager
from unittest import mock

import pytest

from milepost.sources import files


class InjectedFailure(Exception):
    """The job was stopped by the test."""


@contextmanager
def fail_at_commit(number: int, after: bool = False):
    """Inject and expect a failure just before or after the block's n-th commit becomes visible."""
    original_create_text = files.create_text
    call_counter = itertools.count(1)

    def failing_create_text(*args):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_create_text(*args)
        if should_fail:
            raise InjectedFailure("stopped by the test")

    with mock.patch.object(files, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def simulate_executor_loss(spark):
    """Simulate executor loss by unregistering all shuffle output up to three times."""
    spark_env = spark.sparkContext._jsc.sc().env()
    finished = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(3):  # Spark aborts a stage on its fourth failure.
            if not finished.wait(1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        finished.set()
        thread.join()
