"""Upsert flattened order lines into the three keyed tables.

The latest version of a key overwrites the whole row, including nulls, and rows are never deleted.
As a result, a product repeated in an order keeps only its last line, and a line omitted from a re-sent
order is retained. Each line's version is stored in the ``schema.VERSION`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, row_number, struct, when

from orderflow.functions.versions import line_version, message_version
from orderflow.operators.flatten import flatten_customer, flatten_orders
from orderflow.operators.joins import (
    fits_broadcast,
    sized_join,
    union_all,
    null_safe_semi_join,
    null_safe_anti_join,
)
from orderflow.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, SHOP_TABLES, VERSION, Table


def latest_by_key(
    df: DataFrame, keys: Sequence[str], with_ties: bool = False
) -> DataFrame:
    """Return the row with the highest version for each key, or all such rows if ``with_ties``.

    Spark applies a rank limit within each input partition before the shuffle, so a hot key
    contributes at most one version per partition.
    """
    latest_first = Window.partitionBy(*keys).orderBy(col(VERSION).desc_nulls_last())
    rank = F.rank() if with_ties else row_number()
    return (
        df.withColumn("_rank", rank.over(latest_first))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def with_line_version(batch_lines_df: DataFrame) -> DataFrame:
    """Add a version column to flattened lines, derived from ``batch_id``, ``arrival_no`` and ``item_pos``."""
    return batch_lines_df.withColumn(VERSION, line_version())


def project(lines_df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and the version, dropping rows with a null in any key column."""
    df = lines_df.withColumnRenamed("customer_country", "country").select(
        *table.columns, VERSION
    )
    for key in table.keys:
        df = df.filter(col(key).isNotNull())
    return df


def dedupe(lines_df: DataFrame, table: Table) -> DataFrame:
    """Project lines onto the table's schema and keep the latest row for each key."""
    return latest_by_key(project(lines_df, table), table.keys)


def merge_versions(
    base_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Merge ``changes_df`` into ``base_df``, which has one version per key, keeping the latest rows.

    If the changed keys can be broadcast, only the base rows with matching keys are shuffled.
    Otherwise all rows are shuffled once, by the table's ``dealt_by`` columns if it has any.
    """
    if not fits_broadcast(changes_df.select(*table.keys)):
        union_df = union_all([changes_df, base_df])
        return latest_by_key(
            union_df.repartition(*table.dealt_by) if table.dealt_by else union_df,
            table.keys,
            table.grouped,
        )
    candidates_df = union_all(
        [changes_df, null_safe_semi_join(base_df, changes_df, table.keys)]
    )
    return union_all(
        [
            null_safe_anti_join(base_df, changes_df, table.keys),
            latest_by_key(candidates_df, table.keys, table.grouped),
        ]
    )


def merge_changes(
    current_df: DataFrame, changes_df: DataFrame, table: Table, n_rows: int
) -> DataFrame:
    """Merge changes into a table and label each row's ``effect``: inserted, changed, confirmed or untouched.

    Both inputs have one version per key and ``n_rows`` rows in total. A stale change is labelled confirmed.
    """
    value_cols = [column for column in table.columns if column not in table.keys]

    def pack_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.keys, struct(*value_cols, VERSION).alias(name))

    old, new = col("old"), col("new")
    joined_df = sized_join(
        pack_struct(current_df, "old"),
        pack_struct(changes_df, "new"),
        table.keys,
        n_rows,
        "full",
    )
    is_newer = new.isNotNull() & (old[VERSION].isNull() | (new[VERSION] > old[VERSION]))
    effect = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(
            is_newer & (new.dropFields(VERSION) != old.dropFields(VERSION)), "changed"
        )
        .otherwise("confirmed")
    )
    merged_df = joined_df.select(
        *table.keys,
        when(is_newer, new).otherwise(old).alias("row"),
        effect.alias("effect"),
    )
    return merged_df.select(*table.keys, "row.*", "effect")


def upsert(current_df: DataFrame, lines_df: DataFrame, table: Table) -> DataFrame:
    """Upsert lines into ``current_df``. Matching rows are overwritten regardless of their version."""
    unmatched_df = current_df.select(*table.columns).join(
        lines_df.select(*table.keys).distinct(), list(table.keys), "left_anti"
    )
    return unmatched_df.unionByName(dedupe(lines_df, table).drop(VERSION))


def changes_from_lines(lines_df: DataFrame) -> dict[Table, DataFrame]:
    """Derive deduplicated changes for each of the three tables from versioned, flattened lines."""
    return {table: dedupe(lines_df, table) for table in SHOP_TABLES}


def versioned_headers(documents_df: DataFrame) -> DataFrame:
    """Return one flattened, versioned row per message, for tables that need no item fields."""
    return flatten_customer(documents_df).withColumn(VERSION, message_version())


def versioned_lines(documents_df: DataFrame) -> DataFrame:
    """Return one flattened, versioned row per item in each message."""
    return flatten_orders(documents_df).withColumn(
        VERSION, message_version(col("item_pos"))
    )


def changes_from_documents(documents_df: DataFrame) -> dict[Table, DataFrame]:
    """Derive deduplicated changes for each of the three tables from accepted orders."""
    headers_df = versioned_headers(documents_df)
    return {
        CUSTOMERS: dedupe(headers_df, CUSTOMERS),
        ORDERS: dedupe(headers_df, ORDERS),
        ORDER_ITEMS: dedupe(versioned_lines(documents_df), ORDER_ITEMS),
    }


def signed_revisions(
    changes_df: DataFrame, previous_df: DataFrame, table: Table
) -> DataFrame:
    """Build a signed changelog from ``changes_df`` and ``previous_df``, the stored rows for the same keys.

    Each applied change is emitted with ``sign`` 1 and the row it replaces is retracted with ``sign`` -1, so
    summing signed values incrementally updates any sum or count over the table. Stale changes emit no rows.
    """

    def pack_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.keys, struct(*table.columns, VERSION).alias(name))

    old, new = col("old"), col("new")
    joined_df = pack_struct(changes_df, "new").join(
        pack_struct(previous_df, "old"), list(table.keys), "left"
    )
    applied_df = joined_df.filter(old[VERSION].isNull() | (new[VERSION] > old[VERSION]))
    signed_rows = array(new.withField("sign", lit(1)), old.withField("sign", lit(-1)))
    return (
        applied_df.select(inline(signed_rows))
        .filter(col("sign").isNotNull())
        .drop(VERSION)
    )
