"""Progress reporting for long-running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Thread

_SECONDS_BETWEEN_REPORTS = 5.0


@contextmanager
def reporting(report: Callable[[], None]) -> Iterator[None]:
    """Call ``report`` every few seconds on a background thread until the context exits."""
    stop_event = Event()

    def report_periodically() -> None:
        while not stop_event.wait(_SECONDS_BETWEEN_REPORTS):
            report()

    reporter = Thread(target=report_periodically, daemon=True)
    reporter.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter.join()
