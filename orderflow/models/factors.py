"""Alternating least squares for implicit feedback, without shuffling the customer factors.

Customer factors depend only on the customer's basket and the item factors, so the item factors are broadcast and each
task solves its customers locally. Tasks shuffle one compact summary per item, regardless of its number of buyers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

_PURCHASES_PER_SUMMARY = 1 << 20
# Summary size barely depends on the purchase count, so give each task roughly this many purchases or more.
_MIN_PURCHASES_PER_TASK = 1 << 19
_CELLS_PER_BATCH = 1 << 20
# Item indices start at 1. Index 0 is reserved for the aggregate over all customers.
_GLOBAL_GROUP = 0
_SCORE_SCALE = 10**6

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ImplicitALS:
    """Equivalent of Spark's ``ALS`` with ``implicitPrefs`` and all ratings 1, over baskets of sorted ``items``."""

    n_items: int
    rank: int
    alpha: float
    penalty: float

    def fit(self, baskets: DataFrame, n_purchases: int, n_iterations: int) -> Broadcast:
        """Fit and broadcast the item factors, one row per item index. ``features`` initializes the customer factors."""
        baskets = baskets.coalesce(n_purchases // _MIN_PURCHASES_PER_TASK + 1)
        item_factors = self._solve_items(
            self._summaries(baskets.select("items", "features"), None)
        )
        for _ in range(n_iterations - 1):
            previous_factors = item_factors
            item_factors = self._solve_items(
                self._summaries(baskets.select("items"), previous_factors)
            )
            previous_factors.unpersist()
        return item_factors

    def best_new_items(
        self, baskets: DataFrame, item_factors: Broadcast, size: int
    ) -> DataFrame:
        """Return the top ``size`` unpurchased items per ``customer_id``, breaking ties by lowest item index."""
        top_k = min(size, self.n_items)
        item_indices = np.arange(self.n_items + 1)

        def recommend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, basket_sizes, items in self._parts(batches):
                for rows, purchased, factors in self._solve_customers(
                    basket_sizes, items, item_factors.value, len(item_indices)
                ):
                    scores = np.rint(
                        factors.astype(float) @ item_factors.value.T * _SCORE_SCALE
                    )
                    scores[:, _GLOBAL_GROUP] = -np.inf
                    np.put_along_axis(scores, purchased, -np.inf, 1)
                    sort_keys = item_indices - scores * len(item_indices)
                    top_items = np.argpartition(sort_keys, top_k, 1)[:, :top_k]
                    top_items = np.take_along_axis(
                        top_items,
                        np.take_along_axis(sort_keys, top_items, 1).argsort(1),
                        1,
                    )
                    row, position = np.nonzero(
                        np.isfinite(np.take_along_axis(scores, top_items, 1))
                    )
                    item = top_items[row, position]
                    yield from pa.table(
                        {
                            "customer_id": chunk["customer_id"].take(rows[row]),
                            "place": (position + 1).astype(np.int32),
                            "item": item.astype(np.int32),
                            "score": scores[row, item].astype(np.int64) / _SCORE_SCALE,
                        }
                    ).to_batches()

        schema = "customer_id string, place int, item int, score double"
        return baskets.select("customer_id", "items").mapInArrow(recommend, schema)

    def _summaries(
        self, baskets: DataFrame, item_factors: Broadcast | None
    ) -> DataFrame:
        """Compute a ``summary`` of the buyers' factors for each ``item`` in each chunk of baskets."""

        def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, basket_sizes, items in self._parts(batches):
                # A trailing column of ones makes the Gram matrix also hold the factor sums and the row count.
                factors = np.ones((len(chunk), self.rank + 1), np.float32)
                if item_factors is None:
                    factors[:, :-1] = (
                        chunk["features"]
                        .combine_chunks()
                        .flatten()
                        .to_numpy()
                        .reshape(-1, self.rank)
                    )
                else:
                    for rows, _, solved in self._solve_customers(
                        basket_sizes, items, item_factors.value
                    ):
                        factors[rows, :-1] = solved
                item_order = items.argsort(kind="stable")
                unique_items, offsets = np.unique(items[item_order], return_index=True)
                buyer_rows = np.split(
                    np.repeat(np.arange(len(chunk)), basket_sizes)[item_order],
                    offsets[1:],
                )
                summaries = [
                    self._summary(factors),
                    *(self._summary(factors[rows]) for rows in buyer_rows),
                ]
                yield pa.record_batch(
                    {
                        "item": pa.array([_GLOBAL_GROUP, *unique_items], pa.int32()),
                        "summary": summaries,
                    }
                )

        return baskets.mapInArrow(summarize, "item int, summary binary")

    def _summary(self, factors: np.ndarray) -> bytes:
        """Serialize ``factors`` as at most ``rank + 1`` rows with the same Gram matrix, using QR decomposition."""
        rows = np.empty((0, self.rank + 1))
        batch_size = _CELLS_PER_BATCH // self.rank**2 + 1
        for start in range(0, len(factors), batch_size):
            rows = np.vstack([rows, factors[start : start + batch_size]])
            if len(rows) > self.rank + 1:
                rows = np.linalg.qr(rows, mode="r")
        return rows.tobytes()

    def _cross_products(self, summaries: Iterable[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(summaries)).reshape(-1, self.rank + 1)
        return rows.T @ rows

    def _solve_items(self, summaries: DataFrame) -> Broadcast:
        def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grams = (
                    self._cross_products(item_summaries.as_py())
                    for item_summaries in batch["summaries"]
                )
                solved = [
                    self._solve(
                        global_gram, gram[:-1, :-1], gram[-1, :-1], gram[-1, -1]
                    )
                    for gram in grams
                ]
                yield pa.record_batch(
                    {
                        "item": batch["item"],
                        "factors": pa.array(solved, pa.list_(pa.float32())),
                    }
                )

        is_global = col("item") == _GLOBAL_GROUP
        summaries.persist()
        try:
            global_gram = self._cross_products(
                row.summary for row in summaries.filter(is_global).collect()
            )[:-1, :-1]
            grouped = (
                summaries.filter(~is_global)
                .groupBy("item")
                .agg(collect_list("summary").alias("summaries"))
            )
            factor_table = grouped.mapInArrow(
                solve, "item int, factors array<float>"
            ).toArrow()
        finally:
            summaries.unpersist()
        factors = np.zeros((self.n_items + 1, self.rank))
        factors[factor_table["item"].to_numpy()] = np.stack(
            factor_table["factors"].to_numpy()
        )
        return summaries.sparkSession.sparkContext.broadcast(factors)

    def _solve_customers(
        self,
        basket_sizes: np.ndarray,
        items: np.ndarray,
        item_factors: np.ndarray,
        n_scores: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, items and customer factors per batch of equal-sized baskets, leaving memory for scores."""
        global_gram = item_factors.T @ item_factors
        offsets = np.cumsum(basket_sizes) - basket_sizes
        for basket_size in np.unique(basket_sizes).tolist():
            matching_rows = np.flatnonzero(basket_sizes == basket_size)
            batch_size = (
                _CELLS_PER_BATCH
                // max(max(basket_size, self.rank) * self.rank, n_scores)
                + 1
            )
            for rows in np.split(
                matching_rows, range(batch_size, len(matching_rows), batch_size)
            ):
                purchased = items[offsets[rows, None] + np.arange(basket_size)]
                vectors = item_factors[purchased]
                yield rows, purchased, self._solve(
                    global_gram, vectors.mT @ vectors, vectors.sum(1), basket_size
                )

    def _solve(
        self,
        global_gram: np.ndarray,
        observed_gram: np.ndarray,
        factor_sum: np.ndarray,
        n_observed: float,
    ) -> np.ndarray:
        """Solve the regularized normal equations, given the Gram matrices of all and of the observed fixed factors."""
        lhs = self.alpha * observed_gram + (
            global_gram + self.penalty * n_observed * np.eye(self.rank)
        )
        return np.linalg.solve(lhs, (1 + self.alpha) * factor_sum[..., None])[
            ..., 0
        ].astype(np.float32)

    @staticmethod
    def _parts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield a partition's baskets in bounded chunks, each with its basket sizes and flattened items."""
        batches = iter(batches)
        for first_batch in batches:
            buffer = [first_batch]
            n_purchases = len(first_batch["items"].flatten())
            while (
                n_purchases < _PURCHASES_PER_SUMMARY
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                n_purchases += len(batch["items"].flatten())
            chunk = pa.Table.from_batches(buffer)
            item_lists = chunk["items"].combine_chunks()
            yield chunk, item_lists.value_lengths().to_numpy(), item_lists.flatten().to_numpy()
