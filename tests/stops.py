"""Fault injection: fail a job immediately before or after a commit becomes visible."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillflow.sources import filesystem, store


@contextmanager
def stopped(when: str) -> Iterator[None]:
    """Make the next commit fail ``before`` or ``after`` its marker is created, and assert that the error is raised."""

    def fail_commit(spark, path):
        if when == "after":
            filesystem.create_marker(spark, path)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(store, "create_marker", fail_commit)
        yield
