"""Periodic runs of words in texts: found as maximal stretches, and cut down to one period.

A run is a stretch of words that repeats with some smallest period at least ``REPEATS`` times, is at
least ``SHORTEST`` words long, and can't be extended to either side. Runs come from loops in generated
text, tables and other junk, and hold no more than their first period.

1. *Short periods* (below ``FIRST_SCALE``) are found by comparing the text with itself, shifted by
   each period.
2. *Longer periods* are sought scale by scale, each from ``P`` up to ``2 P``. Every run of ``2 P``
   words has a hash, and a position is a minimizer if it holds the smallest hash of some window of
   ``P`` positions. Windows one period apart in a run are alike, so they have equal minimizers one
   period apart; between them the hash can't recur, as it covers more than a period. So neighbouring
   equal minimizers at a distance of ``P`` to ``2 P`` hold every run of the scale.
3. Each such pair is extended both ways, word by word, which settles the exact run.

Work and memory grow with the text's length, times the number of scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.labelled import with_scores
from edgeloom.llm.text_arrays import mix

REPEATS, SHORTEST = 4, 6
#: Periods from here on are found by minimizers; a power of two.
FIRST_SCALE = 16
#: Words of several texts that are searched together.
GROUP_WORDS = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run has no smaller period; one would divide ``period``."""
    rest, factor = period, 2
    while rest > 1:
        if rest % factor:
            factor = factor + 1 if factor * factor <= rest else rest
            continue
        while rest % factor == 0:
            rest //= factor
        part = period // factor
        if np.array_equal(words[start : start + period], words[start + part : start + part + period]):
            return False
    return True


def _matching(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many positions from ``at`` on, in direction ``step``, equal those one period later."""
    found, size = 0, 64
    while True:
        a = at + found * step
        size = min(size, len(words) - period - a if step > 0 else a + 1)
        if size <= 0:
            return found
        own = slice(a, a + size) if step > 0 else slice(a - size + 1, a + 1)
        unlike = np.flatnonzero(words[own] != words[own.start + period : own.stop + period])
        if len(unlike):
            return found + int(unlike[0] if step > 0 else size - 1 - unlike[-1])
        found, size = found + size, size * 2


def _short_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    alike = np.flatnonzero(words[period:] == words[:-period])
    if not len(alike):
        return
    first = np.flatnonzero(np.append(True, np.diff(alike) > 1))
    length = np.diff(np.append(first, len(alike))) + period
    for k in np.flatnonzero(length >= max(SHORTEST, REPEATS * period)).tolist():
        yield int(alike[first[k]]), int(length[k]), period


def _spread(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``size`` values, a power of two."""
    step = 1
    while step < size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(hashes: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Position and distance of neighbouring equal minimizers, for distances of one scale."""
    lowest = _spread(hashes, scale, np.minimum)
    edge = np.zeros(scale - 1, np.uint64)
    places = np.flatnonzero(_spread(np.concatenate([edge, lowest, edge]), scale, np.maximum) == hashes)
    order = places[np.argsort(hashes[places], kind="stable")]
    apart = np.diff(order)
    near = (apart >= scale) & (apart < 2 * scale) & (hashes[order[1:]] == hashes[order[:-1]])
    yield from sorted(zip(order[:-1][near].tolist(), apart[near].tolist(), strict=True))


def word_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of an array of word numbers, by start, then period.

    Separate texts may stand in one array, with a number of its own between any two of them;
    ``longest`` is then the length of the longest.
    """
    longest = len(words) if longest is None else longest
    found = [run for period in range(1, min(FIRST_SCALE, longest // REPEATS + 1))
             for run in _short_runs(words, period) if _is_smallest(words, run[0], period)]
    scale, size = FIRST_SCALE, 1
    hashes = mix(words.astype(np.uint64) + _STEP)
    while REPEATS * scale <= longest:
        while size < 2 * scale:  # the hash of twice as many words
            hashes = mix(hashes[:-size] * _STEP + hashes[size:])
            size *= 2
        seen: dict[int, int] = {}  # by period, the end of the last stretch compared
        for at, period in _seeds(hashes, scale):
            if at < seen.get(period, 0):
                continue
            start = at - _matching(words, at - 1, period, -1)
            seen[period] = at + _matching(words, at, period, 1)
            length = seen[period] + period - start
            if length >= REPEATS * period and _is_smallest(words, start, period):
                found.append((start, length, period))
        scale *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, given as words. Texts of like length are searched together."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = [i for i in sorted(range(len(texts)), key=lambda i: len(texts[i])) if len(texts[i]) >= SHORTEST]
    a = 0
    while a < len(order):
        b, held, numbers, starts, known = a, 0, [], [], {}
        while b < len(order) and (b == a or held + len(texts[order[b]]) <= GROUP_WORDS):
            starts.append(held)
            numbers += [known.setdefault(word, len(known)) for word in texts[order[b]]]
            known[b] = len(known)  # stands between two texts
            numbers.append(known[b])
            held, b = len(numbers), b + 1
        runs = word_runs(np.array(numbers, np.int64), len(texts[order[b - 1]]))
        for (start, length, period), k in zip(runs, np.searchsorted(starts, [r[0] for r in runs], side="right") - 1, strict=True):
            found[order[a + k]].append((start - starts[k], length, period))
        a = b
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words outside runs and those of each run's first period, joined by a space."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def _columns(texts: pa.Array) -> list[pa.Array]:
    words = [(text or "").encode().split() for text in texts.to_pylist()]  # bytes split at ASCII white space only
    runs = _runs_of_texts(words)
    parts = [pa.array([[run[k] for run in own] for own in runs], pa.list_(pa.int64())) for k in range(3)]
    return [*parts, pa.array([_collapsed(*x) for x in zip(words, runs, strict=True)], pa.string())]


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``run_starts``, ``run_lengths``, ``run_periods`` (arrays) and ``collapsed_text``.

    Words are what ASCII white space separates, numbered from 0 within the whole text; runs are
    ordered by start, then period. ``collapsed_text`` keeps one period of each run, with single
    spaces between words. Null and empty texts have no runs and an empty ``collapsed_text``; rows
    are handled one by one, so repeated rows get equal results. Columns of ``docs`` with one of
    these names are replaced, all others stay. An empty table gives an empty result.
    """
    lists = "array<bigint>"
    return with_scores(
        docs, f"run_starts {lists}, run_lengths {lists}, run_periods {lists}, collapsed_text string", _columns
    )


def strongest_run(starts: Column, lengths: Column, periods: Column) -> Column:
    """``start, length, period`` of the run with the most repeats; of equal ones, the first. Null without runs."""
    runs = F.zip_with(F.arrays_zip(starts.alias("start"), lengths.alias("length")), periods,
                      lambda a, p: F.struct(a["start"].alias("start"), a["length"].alias("length"), p.alias("period")))
    better = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))), F.get(runs, F.lit(0)),
                       lambda a, b: F.when(better(a, b), b).otherwise(a))
