"""Executor-side steps of suffix deduplication: splitting texts into suffix runs and sorting each bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from orderflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    splitmix64,
    batch_slices_by_size,
)

# A run is consecutive suffixes sharing an anchor. ``start`` is its offset in the text; ``anchor`` indexes ``bytes``.
# If ``bytes`` is null, the row is a confirmed duplicate span of ``anchor`` bytes beginning at ``start``.
RUN_SCHEMA = (
    "doc_id long, text_key long, start int, anchor int, range_no int, bytes binary"
)
# A duplicate span [``start``, ``end``). If ``unsettled`` is set, it is a duplicate only if those bytes occur earlier.
REPEAT_SCHEMA = "doc_id long, text_key long, start int, end int, unsettled binary"

SYMBOL_BYTES = 8
_SEGMENT_BYTES = 1 << 21
# Anchors are computed in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15
_POSITION_BITS = 24
_ROWS_PER_BATCH = 1 << 16


def multikey_quicksort(
    read_symbols: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_symbols: int,
    groups: np.ndarray,
) -> np.ndarray:
    """Rank strings by group, then by symbols. A string's rank is the number of strings that sort before it.

    ``read_symbols(indices, depths)`` returns one symbol per selected string. This is the three-way radix quicksort
    of Bentley and Sedgewick (1997), vectorized to split all unsorted partitions in each iteration.
    """
    ranks = np.searchsorted(np.sort(groups), groups)
    n_strings = len(ranks)
    indices = np.random.default_rng(0).permutation(
        np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    )
    depths = np.zeros(len(indices), np.int64)
    pivots = np.empty(n_strings, np.uint64)
    while len(indices):
        partitions, symbols = ranks[indices], read_symbols(indices, depths)
        pivots[partitions] = symbols
        not_less, greater = symbols >= pivots[partitions], symbols > pivots[partitions]
        equal = not_less & ~greater
        n_less, n_equal = (
            np.bincount(partitions[mask], minlength=n_strings)
            for mask in (~not_less, equal)
        )
        ranks[indices] = new_ranks = (
            partitions + not_less * n_less[partitions] + greater * n_equal[partitions]
        )
        depths += equal
        is_active = (np.bincount(new_ranks)[new_ranks] > 1) & (depths < n_symbols)
        indices = indices[is_active]
        depths = depths[is_active]
    return ranks


class _Runs(NamedTuple):
    """Suffix runs as offsets into a text batch's byte buffer, with their anchor token hashes."""

    texts: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class SuffixSorter:
    """Compares suffixes on their first ``depth`` bytes, keyed by an anchor token of ``token_bytes`` in that prefix."""

    depth: int
    token_bytes: int

    def cut(
        self,
        batches: Iterator[pa.RecordBatch],
        splitters: np.ndarray,
        part: int,
        n_parts: int,
    ) -> Iterator[pa.RecordBatch]:
        """Split batches of ``doc_id``, ``text_key`` and ``bytes`` into the runs whose tokens hash to ``part``.

        A run that duplicates an earlier one in the same batch of runs is resolved here to avoid shuffling its bytes.
        """
        for batch, runs in self._all_runs(batches, part, n_parts):
            data, offsets = _binary_array_buffers(batch["bytes"])
            starts = runs.firsts - offsets[runs.texts]
            anchor_offsets = runs.anchors - runs.firsts
            range_ids = np.searchsorted(splitters, self._sort_keys(batch, runs))
            group_keys = (
                runs.hashes * self.depth + anchor_offsets
            ) * 2 * self.depth + runs.lengths
            positions = _rank_documents(batch)[runs.texts] << 32 | starts
            dup_idx, first_idx = _find_duplicate_and_first_indices(
                data, runs.firsts, runs.lengths, group_keys, positions
            )
            columns = {
                "start": starts[first_idx],
                "anchor": anchor_offsets[first_idx],
                "range_no": range_ids[first_idx],
            }
            run_bytes = _gather(data, runs.firsts[first_idx], runs.lengths[first_idx])
            yield _rows(batch, runs.texts[first_idx], columns, bytes=run_bytes)

            span_idx, lengths = _merge_adjacent_spans(
                runs.texts[dup_idx], starts[dup_idx], runs.lengths[dup_idx]
            )
            columns = {
                "start": starts[dup_idx[span_idx]],
                "anchor": lengths,
                "range_no": range_ids[dup_idx[span_idx]],
            }
            yield _rows(
                batch,
                runs.texts[dup_idx[span_idx]],
                columns,
                bytes=pa.nulls(len(span_idx), pa.binary()),
            )

    def sort_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the range-partitioning ``key`` of each run in the input texts."""
        for batch, runs in self._all_runs(batches, 0, 1):
            yield pa.record_batch(
                {"key": pa.array(self._sort_keys(batch, runs).tolist(), pa.binary())}
            )

    def _sort_keys(self, batch: pa.RecordBatch, runs: _Runs) -> np.ndarray:
        """Return each anchor token salted with a position hash, so that a hot token can be split across ranges."""
        data, offsets = _binary_array_buffers(batch["bytes"])
        id_hashes = splitmix64(batch["doc_id"].fill_null(0).to_numpy()).view(np.int64)
        salts = (
            splitmix64(id_hashes[runs.texts] + runs.anchors - offsets[runs.texts])
            .view(np.uint8)
            .reshape(-1, SYMBOL_BYTES)
        )
        keys = np.hstack(
            [sliding_window_view(data, self.token_bytes)[runs.anchors], salts]
        )
        return keys.view(f"S{self.token_bytes + SYMBOL_BYTES}")[:, 0]

    def _all_runs(
        self, batches: Iterator[pa.RecordBatch], part: int, n_parts: int
    ) -> Iterator[tuple[pa.RecordBatch, _Runs]]:
        for batch in batches:
            data, offsets = _binary_array_buffers(batch["bytes"])
            for segment_start in range(offsets[0], offsets[-1], _SEGMENT_BYTES):
                chunk_starts = range(
                    segment_start,
                    min(segment_start + _SEGMENT_BYTES, offsets[-1]),
                    _CHUNK_BYTES,
                )
                chunks = (
                    self._runs(data, start, min(_CHUNK_BYTES, offsets[-1] - start))
                    for start in chunk_starts
                )
                buffer_starts, stops, anchors, hashes = map(
                    np.concatenate, zip(*chunks)
                )
                # A valid suffix lies in the same text as its anchor, so clipping to it drops cross-text suffixes.
                text_idx = np.minimum(
                    np.searchsorted(offsets, anchors, "right") - 1, len(batch) - 1
                )
                buffer_starts = np.maximum(buffer_starts, offsets[text_idx])
                lengths = (
                    np.minimum(stops - 1 + self.depth, offsets[text_idx + 1])
                    - buffer_starts
                )
                for rows in _split_batches(
                    np.flatnonzero((lengths >= self.depth) & (hashes % n_parts == part))
                ):
                    yield batch, _Runs(
                        text_idx[rows],
                        buffer_starts[rows],
                        lengths[rows],
                        anchors[rows],
                        hashes[rows],
                    )

    def _runs(
        self, data: np.ndarray, chunk_start: int, n_suffixes: int
    ) -> tuple[np.ndarray, ...]:
        """Return run starts, stops, anchors and hashes. An anchor is a minimizer: the leftmost lowest-hash token."""
        window_size = self.depth - self.token_bytes + 1
        n_tokens = n_suffixes + window_size - 1
        chunk = np.zeros(n_suffixes + self.depth, np.uint8)
        available = data[chunk_start : chunk_start + len(chunk)]
        chunk[: len(available)] = available
        symbols = _symbol_view(chunk).astype(np.uint64)
        minimizers = np.zeros(n_tokens, np.uint64)
        for offset in _symbol_offsets(self.token_bytes):
            minimizers ^= minimizers >> 32
            minimizers += symbols[offset : offset + n_tokens]
            minimizers *= np.uint64(0x9E3779B97F4A7C15)
        minimizers = (minimizers >> _POSITION_BITS << _POSITION_BITS) | np.arange(
            n_tokens, dtype=np.uint64
        )
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        bounds = np.concatenate(
            ([0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [n_suffixes])
        )
        hashes = minimizers[bounds[:-1]] >> _POSITION_BITS
        anchors = minimizers[bounds[:-1]] & ((1 << _POSITION_BITS) - 1)
        return (
            chunk_start + bounds[:-1],
            chunk_start + bounds[1:],
            chunk_start + anchors.view(np.int64),
            hashes.view(np.int64),
        )

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch], bucket_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicate spans in runs sorted by token, processing one size-bounded bucket at a time."""
        bucket: list[pa.RecordBatch] = []
        for batch in batches:
            resolved = batch[: batch["bytes"].null_count]
            pending = batch[batch["bytes"].null_count :]
            if len(resolved):
                starts = resolved["start"].to_numpy()
                lengths = resolved["anchor"].to_numpy()
                yield _build_repeat_batch(
                    resolved, np.arange(len(resolved)), starts, lengths
                )
            for rows in batch_slices_by_size(
                pc.binary_length(pending["bytes"]).to_numpy(), bucket_bytes
            ):
                bucket.append(pending[rows])
                if sum(buffered.nbytes for buffered in bucket) >= bucket_bytes:
                    yield from self._sort_bucket(pa.concat_batches(bucket))
                    bucket = []
        if bucket:
            yield from self._sort_bucket(pa.concat_batches(bucket))

    def _sort_bucket(self, runs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, sorting whole runs first to avoid expanding long copied passages into suffixes."""
        token_ids = self._token_numbers(runs)
        at_boundary = (token_ids == 0) | (token_ids == token_ids[-1])
        is_candidate = at_boundary | (np.bincount(token_ids)[token_ids] > 1)
        runs = runs.filter(is_candidate)
        token_ids = token_ids[is_candidate]
        at_boundary = at_boundary[is_candidate]
        data, offsets = _binary_array_buffers(runs["bytes"])
        buffer_starts = offsets[:-1]
        lengths = np.diff(offsets)
        starts = runs["start"].to_numpy()
        anchors = runs["anchor"].to_numpy()
        positions = _rank_documents(runs) << 32 | starts

        anchor_keys = token_ids * self.depth + anchors
        dup_idx, first_idx = _find_duplicate_and_first_indices(
            data,
            buffer_starts,
            lengths,
            anchor_keys * 2 * self.depth + lengths,
            positions,
        )
        yield _build_repeat_batch(runs, dup_idx, starts[dup_idx], lengths[dup_idx])

        first_idx = first_idx[
            at_boundary[first_idx]
            | (np.bincount(token_ids[first_idx])[token_ids[first_idx]] > 1)
        ]
        n_suffixes = lengths[first_idx] - self.depth + 1
        run_idx = first_idx[lengths_to_row_indices(n_suffixes)]
        shifts = concat_ranges(0, n_suffixes)
        buffer_starts = buffer_starts[run_idx] + shifts
        starts = starts[run_idx] + shifts
        lengths = np.full(len(run_idx), self.depth)
        dup_idx, first_idx = _find_duplicate_and_first_indices(
            data,
            buffer_starts,
            lengths,
            anchor_keys[run_idx] - shifts,
            positions[run_idx] + shifts,
        )
        span_idx, merged_lengths = _merge_adjacent_spans(
            run_idx[dup_idx], starts[dup_idx], lengths[dup_idx]
        )
        yield _build_repeat_batch(
            runs, run_idx[dup_idx[span_idx]], starts[dup_idx[span_idx]], merged_lengths
        )

        unresolved_idx = first_idx[at_boundary[run_idx[first_idx]]]
        for rows in _split_batches(unresolved_idx):
            yield _build_repeat_batch(
                runs,
                run_idx[rows],
                starts[rows],
                lengths[rows],
                _gather(data, buffer_starts[rows], lengths[rows]),
            )

    def _token_numbers(self, runs: pa.RecordBatch) -> np.ndarray:
        data, offsets = _binary_array_buffers(runs["bytes"])
        tokens = _symbol_view(data)[
            (offsets[:-1] + runs["anchor"].to_numpy())[:, None]
            + _symbol_offsets(self.token_bytes)
        ]
        return lengths_to_offsets((tokens[1:] != tokens[:-1]).any(axis=1))


def _find_duplicate_and_first_indices(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of later duplicates and of one first occurrence per distinct string, both in input order."""
    symbols = _symbol_view(data)
    last_offsets = lengths - SYMBOL_BYTES

    def read_symbols(indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return symbols[
            starts[indices] + np.minimum(depths * SYMBOL_BYTES, last_offsets[indices])
        ].astype(np.uint64)

    ranks = multikey_quicksort(read_symbols, -(-lengths.max() // SYMBOL_BYTES), groups)
    min_positions = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, ranks, positions)
    is_duplicate = positions > min_positions[ranks]
    first_idx = np.full(len(ranks), -1)
    first_idx[ranks[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return np.flatnonzero(is_duplicate), np.sort(first_idx[first_idx >= 0])


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    ]


def _merge_adjacent_spans(
    groups: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted spans where they touch or overlap. Return each result's first index and length."""
    is_first = np.ones(len(starts), bool)
    ends = starts + lengths
    is_first[1:] = (groups[1:] != groups[:-1]) | (starts[1:] > ends[:-1])
    return np.flatnonzero(is_first), ends[np.roll(is_first, -1)] - starts[is_first]


def _rank_documents(runs: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each run's document in corpus order."""
    doc_ids = runs["doc_id"]
    keys = np.array(
        [runs["text_key"], doc_ids.fill_null(0), doc_ids.is_valid().cast(pa.int64())]
    )
    order = np.lexsort(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = lengths_to_offsets(
        (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _symbol_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian integer, which preserves lexicographic order."""
    return sliding_window_view(data, SYMBOL_BYTES).view(">u8")[:, 0]


def _symbol_offsets(length: int) -> np.ndarray:
    """Return a string's symbol offsets. The last symbol may overlap the previous one to stay in bounds."""
    return np.minimum(np.arange(0, length, SYMBOL_BYTES), length - SYMBOL_BYTES)


def _binary_array_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(
        offsets, np.int64, len(values) + 1, 8 * values.offset
    )


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy possibly overlapping slices of ``data`` into a binary array."""
    min_start, width = starts.min(), lengths.max()
    windows = sliding_window_view(
        np.pad(data[min_start : starts.max() + width], (0, width)), width
    )[starts - min_start]
    values = windows[
        np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    ]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _rows(
    source: pa.RecordBatch,
    indices: np.ndarray,
    int_columns: dict[str, np.ndarray],
    **extra_columns: pa.Array,
) -> pa.RecordBatch:
    keys = {name: source[name].take(indices) for name in ("doc_id", "text_key")}
    return pa.record_batch(
        keys
        | {name: values.astype(np.int32) for name, values in int_columns.items()}
        | extra_columns
    )


def _build_repeat_batch(
    runs: pa.RecordBatch,
    indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    unresolved: pa.Array | None = None,
) -> pa.RecordBatch:
    unresolved = (
        pa.nulls(len(indices), pa.binary()) if unresolved is None else unresolved
    )
    return _rows(
        runs, indices, {"start": starts, "end": starts + lengths}, unsettled=unresolved
    )
