"""Fault injection for simulating a crash or cluster loss at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Raise in place of the ``call``-th call to ``method`` and assert that the block fails."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError(_MESSAGE)
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(owner, method, fail_or_delegate)
        yield
