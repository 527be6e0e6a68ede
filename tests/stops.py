"""Fault injection helpers that simulate a job being killed at a chosen point."""

from itertools import count


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure_once(
    monkeypatch, target, name: str, call_no: int = 1, after: bool = False
) -> None:
    """Patch ``target.name`` to raise ``Stopped`` on call number ``call_no`` (1-based).

    On that call, the original function runs first only if ``after`` is true.
    """
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(name)

    monkeypatch.setattr(target, name, wrapper)
