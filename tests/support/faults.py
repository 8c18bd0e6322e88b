"""Inject job failures at commit boundaries."""

from contextlib import contextmanager

import pytest

from tilltrail.sources.store import Store


@contextmanager
def stop_at_commit(moment):
    """Inject a failure just ``before`` or just ``after`` the first commit and assert that the block raises it."""
    original_commit = Store.commit

    def fail_commit(*args):
        if moment == "after":
            original_commit(*args)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        monkeypatch.setattr(Store, "commit", fail_commit)
        yield
