"""Runs of wanted characters in many texts at once, found on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from feedhouse.shipping import ship_by_value


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A table byte -> whether it lies in one of the spans, ends included."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


def runs_of(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the runs of true values begin and end, and which is the first of each text, with the end.

    Text i covers inside[at[i]:at[i + 1]]; no run crosses from one text into the next.
    """
    framed = np.zeros(len(inside) + 2, bool)
    framed[1:-1] = inside
    begins, ends = framed[1:] & ~framed[:-1], framed[:-1] & ~framed[1:]
    cut = at[(at > 0) & (at < len(inside))]
    begins[cut], ends[cut] = framed[cut + 1], framed[cut]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends), np.searchsorted(start, at)


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] of them), then the same for start[1], and so on."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)


ship_by_value(__name__)
