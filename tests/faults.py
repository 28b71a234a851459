"""Fault injection helpers that make a job fail at a chosen point."""

from collections.abc import Callable


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends ``BaseException`` so retry handlers do not catch it."""


def fail_once(
    monkeypatch,
    target_cls: type,
    method_name: str,
    error: BaseException,
    when: Callable[..., bool] = lambda *_, **__: True,
    after: bool = False,
) -> None:
    """Patch a method to raise on its first matching call, before or after the original runs."""
    original = getattr(target_cls, method_name)

    def inject_fault(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        monkeypatch.setattr(target_cls, method_name, original)
        if after:
            original(*args, **kwargs)
        raise error

    monkeypatch.setattr(target_cls, method_name, inject_fault)


def table_named(name: str) -> Callable[..., bool]:
    """Return a :func:`fail_once` predicate that matches method calls on the named table."""
    return lambda table, *_, **__: table.location.path.endswith(f"/{name}")
