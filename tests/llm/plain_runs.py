"""Brute-force reference implementation of periodic run detection, which checks every period at every word."""

import re
from hashlib import sha256

import numpy as np


def runs(words: list[str], min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for index in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            min_periods.setdefault((int(starts[index]), int(lengths[index])), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def report(
    text: str | None, min_words: int = 12
) -> tuple[int, list[tuple[int, int, int]], str]:
    """Return the word count, the runs and the collapsed text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    periodic_runs = runs(words, min_words)
    dropped_positions = {
        position
        for start, length, period in periodic_runs
        for position in range(start + period, start + length)
    }
    return (
        len(words),
        periodic_runs,
        " ".join(
            word
            for position, word in enumerate(words)
            if position not in dropped_positions
        ),
    )


def summarize_text(text: str | None) -> tuple:
    """Return the summary report row for a text, without the ID column."""
    _, periodic_runs, collapsed = report(text)
    start, length, period = min(
        periodic_runs,
        key=lambda run: (-run[1], run[0], run[2]),
        default=(None, None, None),
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in periodic_runs)
    checksums = (
        sha256(value.encode()).hexdigest() for value in (serialized_runs, collapsed)
    )
    return (
        len(periodic_runs),
        start,
        length,
        period,
        period and 1000 * length // period,
        *checksums,
    )
