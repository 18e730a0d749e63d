"""Helpers for simulating job crashes between table writes."""

from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from meteoseries.sources.tables import Table


class SimulatedCrash(Exception):
    pass


def crash_after_writes(n_writes, job):
    """Run `job`, simulating a crash after `n_writes` table writes. Return whether the crash occurred."""
    original_write = Table._write
    write_counter = count(1)

    def write_then_crash(*args):
        original_write(*args)
        if next(write_counter) == n_writes:
            raise SimulatedCrash("stopped by the test")

    with patch.object(Table, "_write", write_then_crash):
        try:
            job()
        except (SimulatedCrash, StreamingQueryException) as error:
            assert "stopped by the test" in str(error), error
            return True
    return False


def run_with_restarts(job):
    """Restart `job` until it completes, allowing one more write per attempt. Return the number of crashes."""
    return (
        next(n_writes for n_writes in count(1) if not crash_after_writes(n_writes, job))
        - 1
    )
