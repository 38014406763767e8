"""Inject a failure at a chosen point in a job to simulate losing the cluster."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    """A simulated failure that interrupts a job."""


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the n-th ``owner.name`` call and assert it propagates."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
