"""Periodic runs of words: passages in which a phrase repeats back to back.

A run is found from blocks of 8, 16, 32, ... words at multiples of their own
length.  Wherever a phrase of ``p`` words repeats three times or more, some block
of at most ``p`` words lies inside the run and occurs again ``p`` words later.
So each block asks for its occurrences in the neighbouring window ("internal
pattern matching", Kociumaka et al., SODA 2015): its suffixes form a range of the
suffix array, and a wavelet tree over that array gives the next occurrence after
any position.  Occurrences in a window as long as the block form an arithmetic
progression, of which the first, the last and the two shifts that bring its ends
in line are the only possible periods.  Each is checked by extending it to both
sides, which also gives the run's true ends.

Many texts are worked off together: words of different texts count as
different, and positions whose next words occur only once in their text drop
out early, so texts without repeats cost little more than reading them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: A run has at least this many words, and at least three periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Length of the shortest blocks, as a power of two.
FIRST_LEVEL = 3
#: Texts are worked off together until they reach about this size.
BYTES_AT_ONCE = 1 << 20
RUN_FIELDS = ["start", "length", "period"]


class WaveletTree:
    """Finds the next larger or smaller value within any range of an array of distinct numbers."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        bits = int(values.max(initial=0) + 1).bit_length()
        self.top = (1 << bits) - 1
        for bit in range(bits - 1, -1, -1):
            is_one = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~is_one)])
            self.levels.append((bit, zeros, zeros[-1]))
            values = np.concatenate([values[~is_one], values[is_one]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values at the places ``[low, high)`` are less than ``bound``."""
        bound, found = np.minimum(bound, self.top), np.zeros(len(low), np.int64)
        for bit, zeros, split in self.levels:
            left, right = zeros[low], zeros[high]
            up = (bound >> bit & 1).astype(bool)
            found += np.where(up, right - left, 0)
            low, high = np.where(up, split + low - left, left), np.where(up, split + high - right, right)
        return found

    def pick(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value at the places ``[low, high)`` that has ``rank`` smaller ones there; ``top`` if there is none."""
        missing = (rank < 0) | (rank >= high - low)
        value = np.zeros(len(low), np.int64)
        for bit, zeros, split in self.levels:
            left, right = zeros[low], zeros[high]
            up = rank >= right - left
            rank = np.where(up, rank - right + left, rank)
            value |= up.astype(np.int64) << bit
            low, high = np.where(up, split + low - left, left), np.where(up, split + high - right, right)
        return np.where(missing, self.top, value)

    def next(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least value from ``bound`` on; ``top``, which is above all values, if there is none."""
        return self.pick(low, high, self.count_below(low, high, bound))

    def previous(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The greatest value below ``bound``; ``top`` if there is none."""
        return self.pick(low, high, self.count_below(low, high, bound) - 1)


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """For each place of sorted keys, the first place that has the same keys."""
    is_new = np.zeros(len(keys[0]), bool)
    is_new[:1] = True
    for key in keys:
        is_new[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.where(is_new, np.arange(len(is_new)), 0))


def block_ranks(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... words at every position, and the suffix array.

    Equal blocks, and no others, have equal ranks; ranks follow the order of the
    blocks.  The last word must occur nowhere else.  The suffix array leaves out
    positions whose first ``2 ** FIRST_LEVEL`` words occur only once.
    """
    counts = np.bincount(words)
    rank = (np.cumsum(counts) - counts)[words]
    ranks, repeated, kept = [rank], np.flatnonzero(counts[words] > 1), np.empty(0, np.int64)
    while len(repeated):
        follows = rank[repeated + (1 << len(ranks) - 1)]
        place = np.argsort(rank[repeated] * len(words) + follows, kind="stable")
        suffixes, old, follows = repeated[place], rank[repeated[place]], follows[place]
        begin = _group_starts(old, follows)
        rank = rank.copy()
        rank[suffixes] = old + begin - _group_starts(old)
        ranks.append(rank)
        repeated = suffixes[np.bincount(begin)[begin] > 1]
        if len(ranks) == FIRST_LEVEL + 1:
            kept = repeated
    return ranks, kept[np.argsort(rank[kept], kind="stable")]


def extend(ranks: list[np.ndarray], at: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretches ``[start, end)`` around ``at`` whose words recur ``shift`` words later."""
    start, end = at, at
    for level in range(len(ranks) - 1, -1, -1):
        rank, step = ranks[level], 1 << level
        end = np.where(rank[end] == rank[end + shift], end + step, end)
        before = np.maximum(start - step, 0)
        start = np.where((start >= step) & (rank[before] == rank[before + shift]), before, start)
    return start, end


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of an array of word numbers, as rows ``start, length, period``, by start, then period.

    The last word must occur nowhere else.
    """
    ranks, suffixes = block_ranks(words)
    if not len(suffixes):
        return np.empty((0, 3), np.int64)
    tree, found = WaveletTree(suffixes), []
    levels = range(FIRST_LEVEL, len(ranks) - 1)
    for level, near, far in [(FIRST_LEVEL, 1, 1 << FIRST_LEVEL), *((k, 1 << k, 2 << k) for k in levels)]:
        at = suffixes[suffixes % (1 << level) == 0]
        keys = ranks[level][suffixes]
        low, high = (np.searchsorted(keys, ranks[level][at], side) for side in ("left", "right"))
        first = tree.next(low, high, at + near)
        met = first < at + far
        at, low, high, first = at[met], low[met], high[met], first[met]
        last = tree.previous(low, high, at + far)
        second = tree.next(low, high, first + 1)
        many = second < last
        step = (second - first)[many]
        here, there = extend(ranks, at[many], step), extend(ranks, first[many], step)
        places = np.concatenate([at, at, at[many], at[many]])
        periods = np.concatenate([first - at, last - at, there[0] - here[0], there[1] - here[1]])
        able = (periods > 0) & (places + periods < len(words))
        places, periods = places[able], periods[able]
        start, end = extend(ranks, places, periods)
        length = end + periods - start
        is_run = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
        found.append(np.stack([start, length, periods], axis=1)[is_run])
    # A multiple of a run's period has the same ends; the least one counts.
    runs = np.unique(np.concatenate(found), axis=0)
    _, least = np.unique(runs[:, :2], axis=0, return_index=True)
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text with every run cut to its first period."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    text_of, words = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    is_word = pc.not_equal(words, "")
    text_of, words = text_of[is_word.to_numpy(zero_copy_only=False)], words.filter(is_word)
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    codes = words.dictionary_encode()
    numbers, _ = pd.factorize(text_of * (len(codes.dictionary) + 1) + codes.indices.to_numpy())
    runs = find_runs(np.append(numbers, numbers.max(initial=-1) + 1))
    start, length, period = runs.T
    owner = np.searchsorted(bounds, start, side="right") - 1
    fields = [pa.array(start - bounds[owner]), pa.array(length), pa.array(period)]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, RUN_FIELDS))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
    return listed, pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept))), " ")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and cut each to its first period.

    ``docs`` holds ``doc_id, text``; other columns are ignored.  Words are runs of
    anything but ASCII white space.  A run is a stretch of at least ``LEAST_WORDS``
    words in which every word equals the one ``period`` words before it, at least
    three periods long; ``period`` is the smallest such number, and no
    neighbouring word continues the run.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (array of ``start``,
    the number of its first word from 0, ``length`` and ``period``, by start, then
    period) and ``text``: the words that no run holds after its first period,
    joined by one space.  A null or empty text has no runs and gives an empty
    text; repeated ids and ids that are null are kept; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // BYTES_AT_ONCE)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(begin, end - begin)
                runs, texts = collapse_texts(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), runs, texts], ["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
