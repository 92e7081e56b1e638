"""Fault injection that crashes a job after its data is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from clickmill.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_commit(path_part: str) -> Iterator[None]:
    """Raise `SimulatedCrash` instead of completing any commit whose path contains `path_part`."""
    original_write_bytes = files.write_bytes

    def write_or_crash(spark, path: str, content: bytes) -> None:
        if path.endswith(".done") and path_part in path:
            raise SimulatedCrash(path)
        original_write_bytes(spark, path, content)

    with patch.object(files, "write_bytes", write_or_crash):
        yield
