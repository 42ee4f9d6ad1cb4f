"""Benchmark decontamination: find exact and near-exact passages of benchmark items in documents.

A window starts at every character of an item. By the q-gram lemma, a window of n characters that
matches with at most k edits shares at least n + 1 - q(k + 1) q-grams with the matched text, all on
k + 1 adjacent diagonals. As in SWIFT (Rasmussen, Stoye and Myers, 2006), an item's q-grams are
indexed once, and hits are counted in a sliding window over overlapping bands of diagonals, with no
false negatives. Windows that reach the threshold are verified by banded alignment.

The lemma also holds for each *phase*, i.e. for every q-th q-gram of an item. These do not overlap,
so an edit affects at most one of them, and every phase meets its share of the threshold. Most items
are therefore indexed only in their rarest phases, which avoids most hits without reducing recall.
By the same argument, a match is missing at most k of a sequence of non-overlapping shorter n-grams.
Counting these is much cheaper than alignment, and prunes most windows that only share a few words.

Items are sent to the tasks in blocks of bounded size, so the documents are never shuffled.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline
from pyspark.sql.types import StructType

from hearthlog.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    text_or_empty,
    apply_in_slices,
    concat_ranges,
    to_struct_array,
)
from hearthlog.llm.tables import exclude_doc_ids
from hearthlog.operators.frames import create_summary_table, union_all
from hearthlog.sources.scratch import materialize

log = logging.getLogger(__name__)

_IS_ALPHANUMERIC = np.char.isalnum(np.arange(0x110000, dtype="<u4").view("<U1"))
_MULTIPLIER = np.uint32(0x9E3779B1)
# Alignment encodes item characters in a compact alphabet, usually one byte each. 0 is padding.
_SPACE, _IN_NO_ITEM, _FIRST_LETTER = 1, 2, 3
_SLOTS_PER_GRAM = 16
_INDEXED_PHASES = 2
# A lower per-phase threshold gives too many false positives, so all phases are indexed instead.
_MIN_SHARED_PER_PHASE = 3
_SHORT_GRAM = 3
_HITS_AT_ONCE = 1 << 17
_WINDOWS_AT_ONCE = 1 << 12
_OCCURRENCE = "item_id: BIGINT, window_no: INT, edits: INT, start: BIGINT, end: BIGINT"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark items. Case, punctuation and spacing are always ignored.

    Attributes:
        window_chars: Length of the substring that must match, starting anywhere in the item.
            Shorter items must match in full.
        error_rate: Edits allowed per character of a window, with the total rounded down. The
            default allows for one replaced word.
        min_chars: Items shorter than this must match exactly and on word boundaries, since fuzzy
            matching would give false positives on ordinary text.
        q: Length of the q-grams. Affects performance only.
    """

    window_chars: int = 80
    error_rate: float = 0.15
    min_chars: int = 30
    q: int = 5

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.window_chars + 1)
        if not len(lengths) or self.min_shared(lengths).min() < 1:
            raise ValueError(
                "an occurrence might share no q-gram; lower q or the error rate"
            )

    def max_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each window length."""
        return (lengths * self.error_rate).astype(np.int64) * (
            lengths >= self.min_chars
        )

    def min_shared(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each window length."""
        return lengths + 1 - np.minimum(lengths, self.q) * (self.max_edits(lengths) + 1)


STANDARD_OVERLAP = OverlapConfig()


class _NormalisedTexts(NamedTuple):
    """Concatenated texts, stored in ``codes`` as code points of lowercase, single-spaced words.

    ``bounds`` holds the text offsets. ``places`` maps each code point to its position before
    normalisation, and ``old_bounds`` holds the text offsets before normalisation.
    """

    codes: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    old_bounds: np.ndarray


class _ItemChunk(NamedTuple):
    """A benchmark item, or a chunk of an oversized item starting at ``offset``."""

    item_id: int | None
    offset: int
    codes: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = STANDARD_OVERLAP,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains an item passage.

    ``n_windows`` counts the item's matching windows, and ``min_edits`` is their lowest edit
    distance. ``start`` and ``end`` span the matches in code points, to within the edit budget.

    Null and empty texts never match, on either side. Rows with the same id, including null, are
    aggregated together. The documents are scanned once per block of ``block_chars`` item
    characters, and each task holds that block's index in memory.
    """
    schema = StructType.fromDDL(f"STRUCT<{_OCCURRENCE}>").add(docs.schema["doc_id"])
    match_dfs = [create_summary_table(docs.sparkSession, [], schema)]
    for block in _iter_blocks(
        _iter_item_chunks(benchmark, overlap, block_chars), block_chars
    ):
        find_matches = _BlockMatcher(block, overlap).occurrences
        matches = apply_in_slices(
            find_matches, f"ARRAY<STRUCT<{_OCCURRENCE}>>", text_or_empty("text")
        )
        match_dfs.append(materialize(docs.select("doc_id", inline(matches))))
    return (
        union_all(match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(
            count_distinct("window_no").alias("n_windows"),
            F.min("edits").alias("min_edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = STANDARD_OVERLAP
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is flagged by ``find_contamination``.

    Rows with a null id are indistinguishable, so all are dropped if any of them is contaminated.
    """
    return exclude_doc_ids(docs, find_contamination(docs, benchmark, overlap))


class _BlockMatcher:
    """Matches texts against a block of concatenated items. Each task builds its indexes lazily.

    A window is identified by its start position in the block. A group of adjacent windows in one
    band is represented as (first window, window count, first diagonal of the band).
    """

    def __init__(self, items: list[_ItemChunk], overlap: OverlapConfig):
        self.overlap = overlap
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        self.offsets = np.array([item.offset for item in items])
        self.codes = np.concatenate([item.codes for item in items])
        self.bounds = sizes_to_offsets([len(item.codes) for item in items])
        self.widths = np.minimum(np.diff(self.bounds), overlap.window_chars)
        self.max_edits = overlap.max_edits(self.widths)
        min_total = overlap.min_shared(self.widths)
        min_per_phase = min_total // overlap.q
        is_subsampled = min_per_phase >= _MIN_SHARED_PER_PHASE
        self.n_phases = np.where(
            is_subsampled, min(_INDEXED_PHASES, overlap.q), overlap.q
        )
        self.min_shared = np.where(
            is_subsampled, self.n_phases * min_per_phase, min_total
        )
        # Bands overlap by half, so the diagonals of any match fit within a single band.
        self.band_width = 2 * (int(self.max_edits.max()) + 1)

    def occurrences(self, texts: pa.Array) -> pa.Array:
        """Return the matching windows for each text, each with the span of its best match."""
        text = _normalise(texts)
        encoded = text._replace(codes=self._as_letters(text.codes))
        verified = [np.zeros((4, 0), np.int64)]
        short_grams = _hash_short_grams(text.codes)
        candidates = (
            self._plausible(short_grams, g)
            for g in _batch_windows(self._candidates(text))
        )
        for groups in _batch_windows(candidates):
            verified += self._verified(encoded, self._in_texts(text, groups))
        text_indices, windows, edits, ends = self._best(np.hstack(verified))
        items = self._items_at(windows)
        starts = np.maximum(ends - self.widths[items], text.bounds[text_indices])
        rows = to_struct_array(
            item_id=self.item_ids.take(items),
            window_no=(windows - self.bounds[items] + self.offsets[items]).astype(
                np.int32
            ),
            edits=edits.astype(np.int32),
            start=text.places[starts] - text.old_bounds[text_indices],
            end=text.places[ends - 1] + 1 - text.old_bounds[text_indices],
        )
        return to_list_array(
            rows, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    @cached_property
    def _indexes(self) -> list["_GramIndex"]:
        """One index per q-gram length, since an item shorter than q is indexed as a single gram."""
        lengths = np.minimum(self.widths, self.overlap.q)
        items = np.array([self.bounds[:-1], self.bounds[1:], self.n_phases])
        return [
            _GramIndex(
                self.codes,
                _select_rarest_phase_positions(self.codes, *items[:, lengths == q], q),
                q,
            )
            for q in set(lengths.tolist())
        ]

    @cached_property
    def _alphabet(self) -> np.ndarray:
        """Lookup table from code point to symbol. The last entry covers all higher code points."""
        used_codes = np.union1d(self.codes, [ord(" ")])
        lookup = np.full(
            used_codes[-1] + 2,
            _IN_NO_ITEM,
            np.min_scalar_type(_FIRST_LETTER + len(used_codes)),
        )
        lookup[used_codes] = _FIRST_LETTER + np.arange(len(used_codes))
        lookup[ord(" ")] = _SPACE
        return lookup

    @cached_property
    def _letters(self) -> np.ndarray:
        return self._as_letters(self.codes)

    @cached_property
    def _item_grams(self) -> np.ndarray:
        return _hash_short_grams(self.codes)

    def _as_letters(self, codes: np.ndarray) -> np.ndarray:
        return self._alphabet.take(codes, mode="clip")

    def _items_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _best(self, matches: np.ndarray) -> np.ndarray:
        """Deduplicate matches by text and window, preferring fewest edits, then earliest end."""
        matches = matches[:, np.lexsort(matches[::-1])]
        return matches[
            :, np.diff(matches[0] * len(self.codes) + matches[1], prepend=-1) > 0
        ]

    def _candidates(self, text: _NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield all groups of candidate windows."""
        for index in self._indexes:
            for positions, gram_ids in self._shared_grams(text, index):
                yield from self._promising_windows(index, positions, gram_ids)

    def _shared_grams(
        self, text: _NormalisedTexts, index: "_GramIndex"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and ids of indexed q-grams, in batches with bounded hit counts.

        Batches overlap by the length of a match, so every match is fully counted in one of them.
        """
        positions, gram_ids = index.look_up(_hash_qgrams(text.codes, index.q))
        hit_offsets = sizes_to_offsets(index.sizes.take(gram_ids))
        start = 0
        while start < len(positions):
            end = min(
                np.searchsorted(hit_offsets, hit_offsets[start] + _HITS_AT_ONCE),
                len(positions),
            )
            overlap_end = (
                positions[end - 1] + self.overlap.window_chars + self.band_width
            )
            batch = slice(start, np.searchsorted(positions, overlap_end))
            yield positions[batch], gram_ids[batch]
            start = end

    def _promising_windows(
        self, index: "_GramIndex", positions: np.ndarray, gram_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the groups of windows that meet the q-gram threshold within a band."""
        min_diagonal = int(positions[0]) - len(self.codes)
        stride = len(self.codes) + self.overlap.window_chars
        n_bands = (int(positions[-1]) - min_diagonal) // self.band_width + 2
        key_type = np.int32 if n_bands * stride < 1 << 31 else np.int64
        sizes = index.sizes.take(gram_ids)
        block_positions = index.places.take(
            concat_ranges(index.starts.take(gram_ids), sizes)
        )
        diagonals = (
            np.repeat((positions - min_diagonal).astype(key_type), sizes)
            - block_positions
        )
        for shift in (0, self.band_width // 2):
            keys = (diagonals + shift) // self.band_width * stride + block_positions
            keys.sort()
            start_keys, counts = self._full_windows(keys, stride, index.q)
            bands, windows = np.divmod(start_keys, stride)
            yield np.array(
                [windows, counts, bands * self.band_width - shift + min_diagonal]
            )

    def _full_windows(
        self, keys: np.ndarray, stride: int, q: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window and window count of each group of windows with enough hits.

        Windows, like the sorted hits in ``keys``, are encoded as ``band * stride + position``.
        """
        lead_keys = keys[int(self.min_shared.min()) - 1 :]
        first_hits = np.flatnonzero(
            lead_keys - keys[: len(lead_keys)] <= self.overlap.window_chars - q
        )
        positions = keys[first_hits] % stride
        items = self._items_at(positions)
        band_keys = keys[first_hits] - positions
        last_hits = first_hits + self.min_shared[items] - 1
        widths = self.widths[items]
        # A window must lie within its item and cover both the first and the last hit.
        hit_ends = keys.take(last_hits, mode="clip") + q
        min_starts = np.maximum(hit_ends - widths, band_keys + self.bounds[items])
        max_starts = np.minimum(
            keys[first_hits], band_keys + self.bounds[items + 1] - widths
        )
        has_enough_hits = (last_hits < len(keys)) & (min_starts <= max_starts)
        min_starts = min_starts[has_enough_hits]
        ends = max_starts[has_enough_hits] + 1
        items = items[has_enough_hits]

        is_group_start = np.ones(len(min_starts), bool)
        is_group_start[1:] = (min_starts[1:] > ends[:-1]) | (items[1:] != items[:-1])
        # Cap the group size so that its windows share at least half of their characters.
        max_count = self.overlap.window_chars // 2 + 1
        return _split_ranges_evenly(
            min_starts[is_group_start], ends[np.roll(is_group_start, -1)], max_count
        )

    def _plausible(self, text_grams: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Keep groups where some window has at most ``max_edits`` short n-grams missing in its band.

        Each group is split into non-overlapping short n-grams, so every missing one implies a
        separate edit. Only n-grams fully contained in a window count against it.
        """
        windows, counts, diagonals = groups
        items, step = self._items_at(windows), _SHORT_GRAM
        grams_per_window = max((self.overlap.window_chars + 1) // step - 1, 0)
        n_starts = -((1 - counts) // step) + 1
        size = (n_starts.max() - 1 + grams_per_window) * step + 1
        expected_grams = _build_window_matrix(
            self._item_grams, windows, size, 0, len(self._item_grams), step
        )
        origins = windows + diagonals
        band_width = self.band_width
        regions = _build_window_matrix(
            text_grams, origins, size + band_width - 1, 0, len(text_grams)
        )

        is_missing = (
            np.arange(len(expected_grams))[:, None]
            < (counts - 1 + self.widths[items]) // step
        )
        for diagonal in range(band_width):
            is_missing &= regions[diagonal : diagonal + size : step] != expected_grams
        remaining_edits = self.max_edits[items] - is_missing[:grams_per_window].sum(
            axis=0
        )
        is_candidate = remaining_edits >= 0
        for start in range(1, n_starts.max()):
            remaining_edits += is_missing[start - 1]
            remaining_edits -= is_missing[start - 1 + grams_per_window]
            is_candidate |= (remaining_edits >= 0) & (start < n_starts)
        return groups[:, is_candidate]

    def _in_texts(self, text: _NormalisedTexts, groups: np.ndarray) -> np.ndarray:
        """Repeat each group for every text that its band overlaps, prepending the text index."""
        windows, counts, diagonals = groups
        non_empty = np.flatnonzero(np.diff(text.bounds))
        origins = windows + diagonals
        band_ends = (
            origins + counts + self.band_width + self.widths[self._items_at(windows)]
        )
        first_texts = np.searchsorted(text.bounds[non_empty + 1], origins, "right")
        n_texts = np.searchsorted(text.bounds[non_empty], band_ends) - first_texts
        return np.vstack(
            [
                non_empty[concat_ranges(first_texts, n_texts)],
                groups.repeat(n_texts, axis=1),
            ]
        )

    def _verified(
        self, text: _NormalisedTexts, groups: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidate groups, yielding each match's text index, window, edit distance and end.

        A window's edit distance is at least that of any of its substrings, so aligning the
        substring shared by a group's windows prunes most groups.
        """
        text_indices, windows, counts, diagonals = groups
        items = self._items_at(windows)
        shared_spans = windows + counts - 1, self.widths[items] - counts + 1
        edits, _ = self._align(text, text_indices, *shared_spans, diagonals)
        groups = groups[:, edits <= self.max_edits[items]]
        exploded = groups.repeat(groups[2], axis=1)
        exploded[1] = concat_ranges(groups[1], groups[2])
        for start in range(0, exploded.shape[1], _WINDOWS_AT_ONCE):
            text_indices, windows, _, diagonals = exploded[
                :, start : start + _WINDOWS_AT_ONCE
            ]
            items = self._items_at(windows)
            edits, ends = self._align(
                text, text_indices, windows, self.widths[items], diagonals
            )
            matches = np.array([text_indices, windows, edits, ends])
            yield self._best(matches[:, edits <= self.max_edits[items]])

    def _align(
        self,
        text: _NormalisedTexts,
        text_indices: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance of each block substring and its end position in the text.

        The alignment is vectorised across bands, with one cost per diagonal. ``text`` must be
        encoded in the block's alphabet.
        """
        origins = starts + diagonals
        band_width = self.band_width
        max_length = lengths.max(initial=0)
        text_starts = text.bounds[text_indices]
        text_ends = text.bounds[text_indices + 1]
        regions = _build_window_matrix(
            text.codes, origins - 1, max_length + band_width + 1, text_starts, text_ends
        )
        patterns = _build_window_matrix(
            self._letters, starts, max_length, 0, len(self.codes)
        )
        # Short items allow no edits, so a one-edit penalty rejects a mid-word start or end.
        is_short = self.widths[self._items_at(starts)] < self.overlap.min_chars
        splits_word = (regions > _SPACE) & is_short

        costs = splits_word[:band_width].astype(
            np.min_scalar_type(max_length + band_width + 2)
        )
        final_costs = costs.copy()
        for i, pattern_chars in enumerate(patterns, 1):
            prev_costs = costs
            costs = costs + (regions[i : i + band_width] != pattern_chars).view(
                np.uint8
            )
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            # A gap of half the band width already exceeds every edit budget.
            for power in range((band_width // 2).bit_length()):
                gap = 1 << power
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            finished = np.flatnonzero(lengths == i)
            final_costs[:, finished] = (
                costs[:, finished] + splits_word[i + 1 : i + 1 + band_width, finished]
            )
        ends = np.minimum(origins + final_costs.argmin(axis=0) + lengths, text_ends)
        return final_costs.min(axis=0), ends


class _GramIndex:
    """Inverted index of the q-grams at selected block positions, with posting lists in ``places``.

    Q-grams are keyed by the high bits of their hash. Collisions only add hits, which is harmless.
    """

    def __init__(self, codes: np.ndarray, positions: np.ndarray, q: int):
        hashes = _hash_qgrams(codes, q)[positions]
        n_bits = min(32, (len(np.unique(hashes)) * _SLOTS_PER_GRAM).bit_length())
        self.q, self.shift = q, 32 - n_bits
        slots, self.sizes = np.unique(hashes >> self.shift, return_counts=True)
        self.starts = sizes_to_offsets(self.sizes)
        self.places = positions[hashes.argsort()].astype(np.int32)
        self.gram_in_slot = np.full(1 << n_bits, -1, np.int32)
        self.gram_in_slot[slots] = np.arange(len(slots))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index, and their q-gram ids."""
        gram_ids = self.gram_in_slot.take(hashes >> self.shift)
        positions = np.flatnonzero(gram_ids >= 0)
        return positions, gram_ids[positions]


def _select_rarest_phase_positions(
    codes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    n_phases: np.ndarray,
    q: int,
) -> np.ndarray:
    """Return the q-gram positions in each item's ``n_phases`` phases that are rarest across items."""
    n_grams = ends - starts - q + 1
    positions = concat_ranges(starts, n_grams)
    hashes = _hash_qgrams(codes, q)[positions]
    _, gram_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    phases = np.arange(len(starts)).repeat(n_grams) * q + positions % q
    phase_frequencies = np.bincount(phases, counts[gram_ids], len(starts) * q).reshape(
        -1, q
    )
    is_rarest = phase_frequencies.argsort(stable=True).argsort() < n_phases[:, None]
    return positions[is_rarest.take(phases)]


def _split_ranges_evenly(
    starts: np.ndarray, ends: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each range into the fewest parts of at most ``max_size``, returning starts and sizes."""
    n_parts = (ends - starts - 1) // max_size + 1
    sizes = ((ends - starts - 1) // n_parts + 1).repeat(n_parts)
    part_starts = starts.repeat(n_parts) + sizes * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    return part_starts, np.minimum(sizes, ends.repeat(n_parts) - part_starts)


def _batch_windows(groups: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch window groups for vectorised processing. Never yields an empty batch."""
    buffer = np.zeros((3, 0), np.int64)
    for new_groups in groups:
        buffer = np.hstack([buffer, new_groups])
        while buffer.shape[1] >= _WINDOWS_AT_ONCE:
            batch, buffer = np.hsplit(buffer, [_WINDOWS_AT_ONCE])
            yield batch
    if buffer.size:
        yield buffer


def _build_window_matrix(
    codes: np.ndarray,
    starts: np.ndarray,
    size: int,
    lower_bounds: np.ndarray | int,
    upper_bounds: np.ndarray | int,
    step: int = 1,
) -> np.ndarray:
    """Build one column of ``size`` codes per start, zeroed outside [lower bound, upper bound).

    Only every ``step``-th row is returned.
    """
    needs_padding = (starts < lower_bounds) | (starts + size > upper_bounds)
    rows = np.zeros((len(starts), size), codes.dtype)
    if not needs_padding.all():
        rows = sliding_window_view(codes, size)[np.where(needs_padding, 0, starts)]
    starts, lower_bounds, upper_bounds = (
        arr[needs_padding, None]
        for arr in np.broadcast_arrays(starts, lower_bounds, upper_bounds)
    )
    positions = starts + np.arange(size)
    rows[needs_padding] = codes.take(positions, mode="clip") * (
        (positions >= lower_bounds) & (positions < upper_bounds)
    )
    return np.ascontiguousarray(rows.T[::step])


def _iter_item_chunks(
    benchmark: DataFrame, overlap: OverlapConfig, max_windows: int
) -> Iterator[_ItemChunk]:
    """Yield item chunks, fetching one partition at a time. Each window is in exactly one chunk."""
    items = benchmark.select(col("item_id").cast("long"), text_or_empty("text"))
    n_short = 0
    max_chars = max_windows + overlap.window_chars - 1
    for item_id, text in items.toLocalIterator():
        codes = _normalise(pa.array([text])).codes
        codes = codes[:-1] if len(codes) and codes[-1] == ord(" ") else codes
        if not len(codes):
            continue
        n_short += len(codes) < overlap.min_chars
        for start in range(
            0, max(len(codes) - overlap.window_chars, 0) + 1, max_windows
        ):
            yield _ItemChunk(item_id, start, codes[start : start + max_chars])
    if n_short:
        log.warning(
            "%d items are so short that ordinary text may hold them by chance", n_short
        )


def _iter_blocks(
    chunks: Iterator[_ItemChunk], block_chars: int
) -> Iterator[list[_ItemChunk]]:
    block, n_chars = [], 0
    for chunk in chunks:
        if block and n_chars + len(chunk.codes) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append(chunk)
        n_chars += len(chunk.codes)
    if block:
        yield block


def _normalise(texts: pa.Array) -> _NormalisedTexts:
    data, _ = flatten_bytes(pc.utf8_lower(texts))
    codes = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    original_bounds = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    in_word = _IS_ALPHANUMERIC.take(codes)
    follows_word = np.concatenate([[False], in_word])
    follows_word[original_bounds] = False
    positions = np.flatnonzero(in_word | follows_word[:-1])
    cleaned = np.where(in_word, codes, np.uint32(ord(" ")))
    return _NormalisedTexts(
        cleaned.take(positions),
        np.searchsorted(positions, original_bounds),
        positions,
        original_bounds,
    )


def _hash_short_grams(codes: np.ndarray) -> np.ndarray:
    """Hash the short n-gram at each position to one byte. Collisions only add candidate windows."""
    hashes = _hash_qgrams(np.pad(codes, (0, _SHORT_GRAM - 1)), _SHORT_GRAM)
    return (hashes >> 24).astype(np.uint8)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes
