"""Exact substring deduplication using a distributed suffix sort.

Shuffling every suffix with its comparison bytes would move about 100 times the corpus size. Instead, each suffix is
keyed by an anchor (minimizer): the token with the smallest hash in its leading bytes. Equal suffixes have the same
anchor at the same offset, and adjacent suffixes usually share one, so they are shuffled together as a single run.

1. Range-partition the runs on sampled boundaries, by anchor token and then by a salt that splits hot tokens.
2. Sort each bucket's suffixes with multikey quicksort. Among equal suffixes, all but the earliest are duplicates.
3. A bucket's first and last tokens may span adjacent buckets, so compare their earliest suffixes across buckets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    length,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from orderflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    key_columns,
    settle,
    text_bytes,
)
from orderflow.llm.suffix_sort import (
    REPEAT_SCHEMA,
    RUN_SCHEMA,
    SYMBOL_BYTES,
    SuffixSorter,
)
from orderflow.operators.joins import union_all

_TOKEN_BYTES = 24
# Approximate ratio of total run size to input size, caused by overlap between runs.
_RUN_GROWTH = 4
_BUCKETS_PER_RANGE = 8
# Once this limit is reached, each range holds more buckets.
_MAX_RANGES = 50_000
_KEYS_PER_RANGE = 40
_SAMPLED_SHARE = 0.01
_MIN_SAMPLED_BYTES = 4 << 20
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    n_passes: int = 2,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Matches never cross document boundaries, may self-overlap, and are computed on the original input. Adds a
    ``deduped`` struct with ``spans`` (maximal removed ranges as end-exclusive byte offsets) and ``kept`` (the
    remaining bytes). ``kept`` is binary because a span boundary may split a multibyte character. Null and empty
    texts have no spans and no bytes. Duplicate rows count as one document and are not matched against each other.
    See the package docstring for the handling of null ids, ties, extra columns and empty tables.

    Two settings affect only resource usage: ``n_passes`` splits the sort into passes to reduce peak disk usage,
    and ``bucket_bytes`` is the approximate amount a task sorts at once, which limits its memory use.
    """
    if min_bytes < SYMBOL_BYTES:
        raise ValueError(f"min_bytes must be at least {SYMBOL_BYTES}")
    sorter = SuffixSorter(
        min_bytes, max(SYMBOL_BYTES, min(_TOKEN_BYTES, min_bytes // 4))
    )
    texts = docs.select(*key_columns(), text_bytes().alias("bytes")).filter(
        length("bytes") >= min_bytes
    )
    boundaries = _sample_range_boundaries(
        texts, sorter, n_passes * _BUCKETS_PER_RANGE * bucket_bytes // _RUN_GROWTH
    )

    token = substring("bytes", col("anchor") + 1, sorter.token_bytes)
    pass_results = []
    for pass_index in range(n_passes):
        runs = texts.mapInArrow(
            partial(
                sorter.cut, splitters=boundaries, part=pass_index, n_parts=n_passes
            ),
            RUN_SCHEMA,
        )
        buckets = (
            runs.repartitionById(len(boundaries) + 1, "range_no")
            .drop("range_no")
            .sortWithinPartitions(token)
        )
        repeats = buckets.mapInArrow(
            partial(sorter.find_repeats, bucket_bytes=bucket_bytes), REPEAT_SCHEMA
        )
        pass_results.append(settle(repeats, "repeats"))

    spans = _compare_across_boundaries(union_all(pass_results)).groupBy(
        *DOC_KEY_COLUMNS
    )
    spans = settle(
        spans.agg(sort_array(collect_set(struct("start", "end"))).alias("covers")),
        "covers",
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "spans array<struct<start: int, end: int>>, kept binary"
    )
    return join_doc_results(
        docs,
        spans,
        {
            "deduped": remove_spans_udf(
                text_bytes(), col("found.covers.start"), col("found.covers.end")
            )
        },
    )


def _sample_range_boundaries(
    texts: DataFrame, sorter: SuffixSorter, text_bytes_per_range: int
) -> np.ndarray:
    """Sample boundary keys that split the runs into balanced ranges. They affect only partitioning, not the result."""
    n_bytes = texts.agg(F.sum(length("bytes"))).first()[0] or 1
    n_ranges = min(n_bytes // text_bytes_per_range + 1, _MAX_RANGES)
    n_keys = n_ranges * _KEYS_PER_RANGE
    fraction = min(1.0, max(_SAMPLED_SHARE, _MIN_SAMPLED_BYTES / n_bytes))
    keys = texts.sample(fraction, seed=0).mapInArrow(sorter.sort_keys, "key binary")
    sampled_keys = keys.sample(
        min(1.0, n_keys * sorter.depth / (fraction * n_bytes)), seed=0
    )
    sample = np.sort(
        np.array(
            [row.key for row in sampled_keys.orderBy(xxhash64("key")).take(n_keys)],
            bytes,
        )
    )
    return (
        sample[np.arange(1, n_ranges) * len(sample) // n_ranges]
        if len(sample)
        else sample
    )


def _compare_across_boundaries(repeats: DataFrame) -> DataFrame:
    """Resolve duplicates across bucket boundaries and return all duplicate spans.

    Each ``unsettled`` value appears at most once per bucket, so window partition size is bounded by the bucket count.
    """
    rank = F.rank().over(
        Window.partitionBy("unsettled").orderBy(*DOC_KEY_COLUMNS, "start")
    )
    boundary_repeats = (
        repeats.filter("unsettled IS NOT NULL")
        .withColumn("turn", rank)
        .filter("turn > 1")
        .drop("turn")
    )
    return repeats.filter("unsettled IS NULL").union(boundary_repeats).drop("unsettled")


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or are adjacent, and concatenate the bytes outside them."""
    all_spans, deduped_texts = [], []
    for text, text_starts, text_ends in zip(texts, starts, ends):
        bounds: list[int] = []
        for start, end in zip(text_starts.as_py() or (), text_ends.as_py() or ()):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        data = text.as_py()
        all_spans.append(list(zip(bounds[::2], bounds[1::2])))
        deduped_texts.append(
            b"".join(
                data[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(data)])
            )
        )
    columns = [
        pa.array(all_spans, pa.list_(_SPAN_TYPE)),
        pa.array(deduped_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
