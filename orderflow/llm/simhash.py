"""Group near-duplicates by SimHash fingerprint, using a meet-in-the-middle search over Hamming balls.

Two fingerprints are within distance d if and only if some variant is within floor(d / 2) bits of one and
ceil(d / 2) bits of the other. Distance 3 gives 2,081 variants per fingerprint, so they are shuffled by prefix:
one row represents all variants of a fingerprint with the same leading bits, and the receiving task expands it.
Oversized buckets are split by lengthening the prefix, down to individual variants if necessary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from orderflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    key_columns,
    join_distinct_doc_results,
    settle,
    map_text_batches,
)
from orderflow.operators.components import connected_components
from orderflow.operators.joins import lookup, union_all

_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
# Size the initial buckets below the limit by this factor, so that only skewed buckets need splitting.
_HEADROOM = 4
_BUCKET_SPLIT_BITS = 8
_MAX_BUCKET_VARIANTS = 1 << 22
_BUCKETS_PER_PARTITION = 16
# Once this limit is reached, each partition holds more buckets.
_MAX_PARTITIONS = 50_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_variants: int = _MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Add each document's 64-bit ``fingerprint``, ``component_id``, ``component_rows`` and ``is_representative``.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than ``shingle_words`` is a
    single shingle. Texts that are null or have no words get fingerprint zero, which is matched like any other.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component id is its
    smallest ``doc_id``, and is null only if all its ids are null. That document, including any duplicate rows, is
    the representative. See the package docstring for the handling of ties, extra columns and empty tables.

    ``max_bucket_variants`` limits memory use per task and does not affect the result.
    """
    return join_doc_results(
        docs,
        _assign_components(docs, shingle_words, max_distance, max_bucket_variants),
        _output_columns(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_variants: int = _MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Keep one representative row per component, with the columns added by ``group_near_duplicates``."""
    members = _assign_components(docs, shingle_words, max_distance, max_bucket_variants)
    return join_distinct_doc_results(
        docs, members.where("is_representative"), _output_columns()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_variants: int
) -> DataFrame:
    """Return each document's fingerprint (``node``) with its component's representative (``leader``) and ``n_rows``."""
    hash_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = settle(
        map_text_batches(
            docs.select(*key_columns(), "text"), hash_batch, "node long"
        ).drop("text"),
        "prints",
    )
    min_doc_key = F.min(struct(isnull("doc_id"), *DOC_KEY_COLUMNS)).alias("first")
    nodes = settle(
        fingerprints.groupBy("node").agg(min_doc_key, count("*").alias("n")),
        "distinct-prints",
    )

    components = settle(
        connected_components(
            link_fingerprints(nodes, max_distance, max_bucket_variants)
        ),
        "components",
    )
    nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    nodes = settle(nodes, "grouped-prints")
    representatives = nodes.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("n").alias("n_rows")
    )
    labeled_nodes = settle(
        lookup(nodes.select("node", "component"), representatives, "component").drop(
            "component"
        ),
        "leaders",
    )
    results = lookup(
        fingerprints.distinct(), labeled_nodes, "node", keys_like=fingerprints
    )
    return results.withColumn(
        "is_representative",
        expr("leader.doc_id <=> doc_id AND leader.text_key = text_key"),
    )


def _output_columns() -> dict[str, Column]:
    return {
        "fingerprint": col("found.node"),
        "component_id": col("found.leader.doc_id"),
        "component_rows": col("found.n_rows"),
        "is_representative": col("found.is_representative"),
    }


def _compute_fingerprints(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    bits = np.zeros((len(texts), _BITS), bool)
    for text_index, text in enumerate(texts):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            hash_bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += hash_bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        bits[text_index] = 2 * bit_counts > len(hashes)
    return [np.packbits(bits).view("<i8")]


def link_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket_variants: int
) -> DataFrame:
    """Build edges (``src``, ``dst``) between distinct ``node`` values.

    The edges yield the same connected components as linking every pair within ``max_distance``.
    """
    radius = (max_distance + 1) // 2
    n_buckets = (
        nodes.count()
        * _hamming_ball_size(_BITS, radius)
        * _HEADROOM
        // max_bucket_variants
    )
    suffix_bits = max(_BITS - n_buckets.bit_length(), 0)
    prefixes = _split_buckets(
        nodes.select("node", lit(0).cast("long").alias("flips")),
        _BITS,
        suffix_bits,
        radius,
    )
    finalized = []
    while (
        suffix_bits
        and not (
            oversized := _find_oversized_buckets(
                prefixes, suffix_bits, radius, max_bucket_variants
            )
        ).isEmpty()
    ):
        finalized.append(prefixes.join(oversized, "bucket", "left_anti"))
        to_split = settle(
            prefixes.join(oversized, "bucket", "left_semi"), "crowded-bundles"
        )
        prev_suffix_bits = suffix_bits
        suffix_bits = max(suffix_bits - _BUCKET_SPLIT_BITS, 0)
        prefixes = _split_buckets(to_split, prev_suffix_bits, suffix_bits, radius)

    def link_bucket(bucket: pa.Table) -> pa.Table:
        return _link_bucket_collisions(bucket, max_distance)

    # Prefix rows are cheap to shuffle but expensive to expand, so size partitions by variant count, not bytes.
    n_partitions = min(n_buckets // _BUCKETS_PER_PARTITION + 1, _MAX_PARTITIONS)
    partitioned = (
        union_all([*finalized, prefixes])
        .drop("flips")
        .repartition(n_partitions, "bucket")
    )
    return partitioned.groupBy("bucket", "free").applyInArrow(
        link_bucket, "src long, dst long"
    )


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _hamming_ball_masks(bits: range, radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` of the given bits set."""
    values = [1 << bit for bit in bits]
    masks = [
        sum(subset)
        for n_flips in range(radius + 1)
        for subset in combinations(values, n_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _split_buckets(
    prefixes: DataFrame, prev_suffix_bits: int, suffix_bits: int, radius: int
) -> DataFrame:
    """Extend prefixes to all but the lowest ``suffix_bits`` bits. ``bucket`` is the prefix, ``flips`` its XOR mask."""
    mask_lists = [
        ",".join(
            f"{mask}L"
            for mask in _hamming_ball_masks(
                range(suffix_bits, prev_suffix_bits), remaining
            )
        )
        for remaining in range(radius, -1, -1)
    ]
    flip_masks = expr(
        "array(" + ",".join(f"array({masks})" for masks in mask_lists) + ")"
    )[bit_count("flips")]
    expanded = prefixes.withColumn("more", explode(flip_masks)).selectExpr(
        "node", "flips | more AS flips"
    )
    prefix_mask = -(1 << suffix_bits) if suffix_bits < _BITS else 0
    return expanded.withColumns(
        {
            "bucket": expr("node ^ flips").bitwiseAND(lit(prefix_mask)),
            "free": lit(suffix_bits),
        }
    )


def _find_oversized_buckets(
    prefixes: DataFrame, suffix_bits: int, radius: int, max_variants: int
) -> DataFrame:
    n_variants = lit(
        [
            _hamming_ball_size(suffix_bits, remaining)
            for remaining in range(radius, -1, -1)
        ]
    )[bit_count("flips")]
    bucket_sizes = prefixes.groupBy("bucket").agg(F.sum(n_variants).alias("n_variants"))
    return settle(
        bucket_sizes.where(col("n_variants") > max_variants).select("bucket"),
        "crowded-buckets",
    )


def _link_bucket_collisions(bucket: pa.Table, max_distance: int) -> pa.Table:
    """Build edges between fingerprints whose variants collide within one bucket.

    All fingerprints sharing a variant are within ``max_distance`` of any fingerprint inside that variant's inner
    radius (``max_distance // 2``), so they are linked to one such hub instead of pairwise. The candidate pairs are
    deduplicated, verified and reduced to a forest.
    """
    nodes = np.sort(bucket["node"].to_numpy())
    suffix_bits = bucket["free"][0].as_py()
    suffix_mask = np.uint64((1 << suffix_bits) - 1).view(np.int64)
    prefix_flips = np.bitwise_count(
        ((nodes ^ bucket["bucket"][0].as_py()) & ~suffix_mask).view(np.uint64)
    )

    def expand_variants(radius: int) -> tuple[np.ndarray, np.ndarray]:
        groups = [
            (
                np.flatnonzero(prefix_flips == n_flips),
                _hamming_ball_masks(range(suffix_bits), radius - n_flips),
            )
            for n_flips in range(radius + 1)
        ]
        variants = [
            ((nodes[members, None] & suffix_mask) ^ masks).ravel()
            for members, masks in groups
        ]
        return np.concatenate(variants), np.concatenate(
            [members.repeat(len(masks)) for members, masks in groups]
        )

    inner_variants, inner_owners = expand_variants(max_distance // 2)
    unique_variants, first_indices = np.unique(inner_variants, return_index=True)
    variants, owners = expand_variants((max_distance + 1) // 2)
    match_indices = pd.Index(unique_variants).get_indexer(variants)
    matched = match_indices >= 0
    members, hubs = np.divmod(
        np.unique(
            owners[matched] * len(nodes)
            + inner_owners[first_indices[match_indices[matched]]]
        ),
        len(nodes),
    )
    verified = (
        np.bitwise_count((nodes[members] ^ nodes[hubs]).view(np.uint64)) <= max_distance
    )
    roots = nodes[_find_component_roots(len(nodes), members[verified], hubs[verified])]
    return pa.table({"src": nodes[roots != nodes], "dst": roots[roots != nodes]})


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a small in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
