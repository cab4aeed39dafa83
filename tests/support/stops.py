"""Inject crashes at critical points: after data is written but before the commit, or partway through publishing."""

import itertools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from sensorgrid.sources.filesystem import FileSystem

_ORIGINAL_RENAME_METHODS = {
    name: getattr(FileSystem, name) for name in ("publish", "move")
}
_countdowns: dict[str, Iterator[int]] = {}
_lock = threading.Lock()


class Stopped(Exception):
    """Raised to simulate a node failure."""


def _with_crash_injection(rename: Callable) -> Callable:
    def wrapper(fs: FileSystem, *args: str) -> None:
        path = args[-1]
        with _lock:
            if any(
                path.startswith(folder) and next(countdown) == 1
                for folder, countdown in _countdowns.items()
            ):
                raise Stopped(path)
        rename(fs, *args)

    return wrapper


@contextmanager
def stop_before_commit(folder: Path, number: int) -> Iterator[None]:
    """Fail the `number`-th (1-based) commit or rename across all tables under `folder`. Thread-safe."""
    with _lock:
        _countdowns[str(folder)] = itertools.count(number, -1)
        for name, rename in _ORIGINAL_RENAME_METHODS.items():
            setattr(FileSystem, name, _with_crash_injection(rename))
    try:
        yield
    finally:
        with _lock:
            del _countdowns[str(folder)]
            for name, rename in (
                _ORIGINAL_RENAME_METHODS.items() if not _countdowns else ()
            ):
                setattr(FileSystem, name, rename)
