"""Find passages in which a stretch of words repeats over and over.

A run is a stretch of words with a smallest period, such as a line that a
broken generator wrote fifty times.  Any long run covers two neighbouring
multiples of its period, so it is enough to look at those: n/1 + n/2 + n/3 ..
places in all.  A few word comparisons dismiss nearly every place.  For the
others, how far the words stay periodic in both directions is the longest
common prefix of two suffixes, answered from an index of few suffixes:

* A difference cover picks a few of any ``COVER`` neighbouring positions so
  that for any two positions there is a small step after which both are picked.
* Only the picked suffixes are sorted, with the common prefixes of neighbours.
* A query compares words up to that step, and takes the rest as the minimum of
  a range of those prefixes, from a sparse table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from chorus.llm.common import judge_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COVER = 13
PICKED = np.array([0, 1, 3, 9])  # every number below 13 is a difference of two of these, modulo 13
GROUP_WORDS = 500_000  # words of short texts that are looked at together
QUERIES = 500_000  # places that are resolved together


class CommonPrefixes:
    """Longest common prefixes of any two suffixes of ``words``, which are numbers from 0 on."""

    def __init__(self, words: np.ndarray):
        self.n = n = len(words)
        # numbers below zero, all different, end every suffix
        self.words = np.concatenate([words.astype("int64"), -1 - np.arange(2 * COVER)])
        is_picked = np.zeros(COVER, bool)
        is_picked[PICKED] = True
        both = is_picked[(np.arange(COVER)[:, None] + np.arange(COVER)) % COVER]
        # step[a, b]: the least step after which positions of remainders a and b are both picked
        self.step = (both[:, None, :] & both[None, :, :]).argmax(axis=2)
        picked = np.flatnonzero(is_picked[np.arange(n + COVER) % COVER])
        self.place = np.zeros(n + COVER, "int64")
        order = self._sorted(picked)
        self.place[order] = np.arange(len(order))
        self._range_minima(self._neighbours(order))

    def _sorted(self, picked: np.ndarray) -> np.ndarray:
        """Picked suffixes in order: by their first words, then by twice as many until all differ."""
        windows = np.lib.stride_tricks.sliding_window_view(self.words, COVER)[picked]
        order = np.lexsort(windows.T[::-1])
        new = np.concatenate([[False], (windows[order[1:]] != windows[order[:-1]]).any(axis=1)])
        rank = np.full(self.n + COVER, -1, "int32")
        self.levels = []
        width = COVER
        while True:
            rank[picked[order]] = np.cumsum(new)
            self.levels.append((width, rank.copy()))
            if new[1:].all():
                return picked[order]
            # Only suffixes that go on for longer can still be equal, so what stands for the end doesn't matter.
            after = rank[np.minimum(picked + width, len(rank) - 1)]
            order = np.lexsort((after, rank[picked]))
            first, then = rank[picked][order], after[order]
            new = np.concatenate([[False], (first[1:] != first[:-1]) | (then[1:] != then[:-1])])
            width *= 2

    def _neighbours(self, order: np.ndarray) -> np.ndarray:
        """Common prefix of each picked suffix and the next: equal ranks stand for equal words, widest first."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), "int64")
        for width, rank in reversed(self.levels):
            same = rank[a] == rank[b]
            for x in (a, b, common):
                x[same] += width
        del self.levels
        return common + self._compare(a, b, np.full(len(a), COVER))

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``limit``."""
        common = np.zeros(len(a), "int64")
        going = np.arange(len(a))
        for k in range(COVER):
            going = going[(limit[going] > k) & (self.words[a[going] + k] == self.words[b[going] + k])]
            if not len(going):
                break
            common[going] += 1
        return common

    def _range_minima(self, values: np.ndarray) -> None:
        self.minima = [values]
        width = 1
        while 2 * width <= len(values):
            self.minima.append(np.minimum(self.minima[-1][:-width], self.minima[-1][width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at ``a`` and ``b``, which differ and lie in 0..n."""
        step = self.step[a % COVER, b % COVER]
        common = self._compare(a, b, step)
        on = np.flatnonzero(common == step)
        first, second = self.place[a[on] + step[on]], self.place[b[on] + step[on]]
        low, high = np.minimum(first, second), np.maximum(first, second)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            row = self.minima[k]
            common[on[here]] += np.minimum(row[low[here]], row[high[here] - (1 << int(k))])
        return common


def candidates(words: np.ndarray, longest: int, min_length: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``at`` and periods at which some words equal those one period later.

    All words of a run but those of its last period do, so that is the case at
    some neighbouring multiples of the period, and anywhere between them.
    """
    places, periods, size = [], [], 0
    for q in range(1, longest // repeats + 1):
        same = words[:-q:q] == words[q::q]
        for _ in range(max(min_length, repeats * q) // q - 2):
            same = same[:-1] & same[1:]
        found = np.flatnonzero(same) * q
        for between in (q // 2, q // 3, q - 1):
            found = found[words[found + between] == words[found + between + q]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), q))
            size += len(found)
        if size >= QUERIES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int, min_length: int, repeats: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least ``min_length`` words and ``repeats`` periods.

    ``words`` numbers the words from 0 on.  It may hold several texts with a
    number of its own after each; ``longest`` is the length of the longest.
    """
    found = np.zeros((0, 3), "int64")
    forward, backward = CommonPrefixes(words), CommonPrefixes(words[::-1])
    for at, period in candidates(words, longest, min_length, repeats):
        ahead = forward(at, at + period)
        back = backward(len(words) - at, len(words) - at - period)
        runs = np.stack([at - back, back + ahead + period, period], axis=1)
        found = np.concatenate([found, runs[runs[:, 1] >= np.maximum(min_length, repeats * period)]])
        # A multiple of the smallest period finds the same stretch.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[:len(found)]]
    return found


def runs_of_texts(texts: list[list[str]], min_length: int, repeats: int) -> list[np.ndarray]:
    """The runs of each text, given its words.  Only texts with a candidate are indexed."""
    sizes = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes, _ = pd.factorize(np.array([w for t in texts for w in (*t, None)], "object"))
    codes[np.cumsum(sizes) - 1] = codes.max(initial=-1) + 1 + np.arange(len(texts))
    wanted = np.zeros(len(texts), bool)
    for at, _ in candidates(codes, sizes.max() - 1, min_length, repeats):
        wanted[owner[at]] = True
    result = [np.zeros((0, 3), "int64")] * len(texts)
    if wanted.any():
        inside = wanted[owner]
        found = find_runs(codes[inside], sizes[wanted].max() - 1, min_length, repeats)
        firsts = np.concatenate([[0], np.cumsum(sizes[wanted])])
        which = np.searchsorted(firsts, found[:, 0], "right") - 1
        found[:, 0] -= firsts[which]
        for i, text in enumerate(np.flatnonzero(wanted)):
            runs = found[which == i]
            result[text] = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return result


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The text with the first period of each run only."""
    if not len(runs):
        return " ".join(words)
    depth = np.zeros(len(words) + 1, "int64")
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def strongest(runs: np.ndarray) -> dict[str, int] | None:
    """The run with the most repeats; of equal ones the first, then that of the shorter period."""
    best = None
    for start, length, period in runs.tolist():
        if best is None or length * best["period"] > best["length"] * period:
            best = {"start": start, "length": length, "period": period}
    return best


def periodic_runs(docs: DataFrame, carry: list[str], min_length: int = 24, repeats: int = 3) -> DataFrame:
    """Runs of every text, and the text without their repeats.

    ``docs`` needs ``text``; the columns in ``carry`` are returned in the
    struct ``doc``, so their names can't clash.  ``runs`` lists ``start,
    length, period`` in words by start, then period; ``strongest`` is the run
    with the most repeats, null without any; ``collapsed`` has the words that
    no run repeats, joined by spaces.  Every run counts that has at least
    ``min_length`` words and ``repeats`` periods (3 or more) and can't be
    extended.  Null and empty texts have no runs and collapse to an empty text;
    repeated rows are searched each on its own.
    """
    if repeats < 3:
        raise ValueError("a run needs at least three periods")
    struct = "struct<start: long, length: long, period: long>"

    def judge(batch: pd.DataFrame) -> pd.DataFrame:
        rows, group, size = [], [], 0
        for i, text in enumerate(batch.text):
            group.append(WORD.findall(text or ""))
            size += len(group[-1])
            if size >= GROUP_WORDS or i == len(batch) - 1:
                for words, runs in zip(group, runs_of_texts(group, min_length, repeats)):
                    listed = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
                    rows.append((listed, strongest(runs), collapse(words, runs)))
                group, size = [], 0
        return pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"])

    return judge_batches(docs, carry, ["text"], judge,
                         f"runs array<{struct}>, strongest {struct}, collapsed string")
