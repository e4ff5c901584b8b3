"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from orderflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    join_doc_results,
    key_columns,
    settle,
    uniform,
)
from orderflow.operators.joins import null_safe_join, lookup
from orderflow.operators.ordered import OrderedGroups, top_per_group

_SAMPLING_KEY = (*DOC_KEY_COLUMNS, "source")
_RANK_COLUMNS = ("pareto", *DOC_KEY_COLUMNS)
# Maximum number of documents past the sampling cutoff to consider when filling a source's remaining quota.
_MAX_RESERVE_DOCS = 200


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    numbered = (
        OrderedGroups.of(sources, [], ["is_null", "source"])
        .with_running_sum("turn", lit(1))
        .rows()
    )
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[((col("turn") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    odds: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with ``size``, ``source_size`` and ``target``.

    Sizes are word counts. The total budget is ``share`` times the corpus size, allocated across sources according
    to the ``weights`` table (``source``, ``weight``). Each target is capped at ``max_copies`` times its source size,
    and the excess is redistributed to the other sources by weight. Null is treated as a regular source. Sources
    without a positive weight get a target of zero.

    Every document gets at least ``floor(target / source_size)`` copies. The remaining word quota is sampled:
    documents are ranked by random odds divided by their inclusion ``odds`` and selected in that order until the
    quota is filled. Only relative odds within a source matter. They default to the document size; pass a constant
    for uniform sampling, or a quality score. Null and non-positive odds rank last.

    Sampling is deterministic given the documents and ``seed``. Texts that are null or have no words get size 0 and
    no copies. Duplicate rows all count towards their source size and are sampled together. See the package
    docstring for the handling of null ids, ties, extra columns and empty tables.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sized_docs = docs.select(
        *key_columns(),
        "source",
        size.alias("size"),
        (size if odds is None else odds).alias("odds"),
    )
    units = sized_docs.groupBy(*_SAMPLING_KEY, "size").agg(
        F.sum("size").alias("words"), F.max("odds").alias("odds")
    )
    units = settle(units, "sizes")
    sources = settle(
        _allocate_source_quotas(units, weights, share, max_copies), "targets"
    )

    random_value = uniform(*DOC_KEY_COLUMNS, lit(seed))
    pareto = when(
        col("odds") > 0, random_value / (1 - random_value) / col("odds")
    ).otherwise(float("inf"))
    ranked = settle(
        _with_source_columns(units, sources).withColumn("pareto", pareto), "ranked"
    )
    sampled = _sample_to_quota(
        ranked.filter("words > 0 AND quota > 0").select(
            *_SAMPLING_KEY, "words", "pareto", "quota"
        )
    )
    results = settle(
        null_safe_join(
            ranked, sampled.withColumn("drawn", lit(1)), _SAMPLING_KEY, "left"
        ),
        "mix",
    )
    outputs = {name: col(f"found.{name}") for name in ("size", "source_size", "target")}
    copies = expr(
        "IF(found.size > 0, found.whole_copies + coalesce(found.drawn, 0), 0)"
    )
    return join_doc_results(
        docs, results, outputs | {"copies": copies}, also_on=["source"]
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode each document into one row per copy, with a 1-based ``copy_no``."""
    return mixed.filter("copies > 0").withColumn(
        "copy_no", explode(sequence(lit(1), "copies"))
    )


def _allocate_source_quotas(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` and split it into ``whole_copies`` and a ``quota`` of words to sample."""
    sizes = units.groupBy("source").agg(F.sum("words").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = settle(
        null_safe_join(sizes, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        ),
        "sources",
    )
    size = col("source_size")
    weight = col("weight")
    cap = col("source_size") * max_copies

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        remaining_words = F.sum(size) * share - F.sum(when(is_capped, cap).otherwise(0))
        uncapped_weight = F.sum(when(~is_capped, weight))
        n_capped, new_level = sources.agg(
            count_if(is_capped), try_divide(remaining_words, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or new_level is None:
            break
        level = max(level, new_level)
        prev_n_capped = n_capped

    target = least(weight * level, cap.cast("double"))
    copies = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.withColumns(
        {"target": target, "whole_copies": copies, "quota": target - copies * size}
    ).drop("weight")


def _with_source_columns(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on ``source``, salting skewed keys. The key is wrapped in an array to make the join null-safe."""
    join_key = array("source")
    joined = lookup(
        units.withColumn("boxed", join_key),
        sources.withColumn("boxed", join_key).drop("source"),
        "boxed",
    )
    return joined.drop("boxed")


def _sample_to_quota(ranked: DataFrame) -> DataFrame:
    """Sample documents to fill each quota. The running sum is partitioned so no task processes an entire source."""
    totals = (
        OrderedGroups.of(ranked, ["source"], _RANK_COLUMNS)
        .with_running_sum("so_far", col("words"))
        .rows()
    )
    totals = settle(
        totals.withColumn("gap", expr("quota - so_far + words")), "running-sums"
    )
    candidates = top_per_group(
        totals.filter("words > gap"),
        ["source"],
        [col(name) for name in _RANK_COLUMNS],
        _MAX_RESERVE_DOCS,
    )
    return (
        totals.filter("words <= gap")
        .select(*_SAMPLING_KEY)
        .union(_fill_remaining_quota(candidates).select(*_SAMPLING_KEY))
    )


def _fill_remaining_quota(candidates: DataFrame) -> DataFrame:
    """Greedily select candidates that fit, then add the shortest remaining one if that gets closer to the quota."""
    queue = sort_array(collect_list(struct("place", "words"))).alias("queue")
    greedy_fill = expr("""aggregate(
            queue,
            struct(gap, slice(queue, 1, 0) AS taken),
            (state, next) -> IF(
                next.words <= state.gap,
                struct(state.gap - next.words AS gap, array_append(state.taken, next) AS taken),
                state
            )
        )""")
    queues = (
        candidates.groupBy("source")
        .agg(queue, F.max("gap").alias("gap"))
        .withColumn("filled", greedy_fill)
    )
    shortest = "array_min(transform(array_except(queue, filled.taken), rest -> struct(rest.words, rest.place)))"
    ranks = "array_append(filled.taken.place, IF(shortest.words < 2 * filled.gap, shortest.place, NULL))"
    selected = queues.withColumn("shortest", expr(shortest)).select(
        "source", explode(expr(ranks)).alias("place")
    )
    return null_safe_join(candidates, selected, ["source", "place"])
