"""Open-order backlog: cleaning, classification and every backlog report.

Every report is grouped by ``keys`` (by default the site). The reports are
derived from one small aggregate, the *backlog cube*: open rows counted and
their pieces summed per key, deadline, item type and status. Building it is
the only step that touches order rows; the cube has at most a few hundred rows
per site, so each report after it is cheap and its shuffles are tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import (
    DEFAULT_DELIVERY,
    DEFAULT_PIECES,
    INTERNAL_CHANNELS,
    NO_FILTER,
    OPEN_STAGE,
    ORDER_FIELD_NAMES,
    OTHER_STAGE,
    TOP_K,
)
from orderpulse.functions import deadline_rank, to_number

SITE_KEYS = ("site_id",)
CUBE_DIMENSIONS = ("deadline", "item_type", "status")
OPEN_ORDER_COLUMNS = (
    "site_id",
    "snapshot_ts",
    "fetch_id",
    "row_no",
    "delivery",
    "pieces",
    "status",
    "deadline",
    "item_type",
    "channel",
)
PASS_THROUGH_COLUMNS = ("carrier", "note", "order_ref", "due_text", "postal_code", "weight_text")


def conform_columns(df: DataFrame, names=ORDER_FIELD_NAMES) -> DataFrame:
    """Give order feed fields their engine names; other columns pass through.

    Source names match case-insensitively, so both the landed lower-case
    fields and the upper-case keys of a raw answer are accepted. Values are
    not touched.
    """
    by_lower = {c.lower(): c for c in df.columns}
    mapping = {by_lower[raw]: new for raw, new in names if raw in by_lower and by_lower[raw] != new}
    return df.withColumnsRenamed(mapping) if mapping else df


def coerce_order_measures(df: DataFrame) -> DataFrame:
    """Delivery and pieces as numbers: 1 for an unusable delivery, 0 for pieces.

    A feed that lacks one of the fields gets its default in every row.
    """
    present = set(df.columns)
    return df.withColumns(
        {
            name: to_number(name, default) if name in present else F.lit(default)
            for name, default in (("delivery", DEFAULT_DELIVERY), ("pieces", DEFAULT_PIECES))
        }
    )


def exclude_channels(df: DataFrame, channels: Sequence[str] = INTERNAL_CHANNELS, column: str = "channel") -> DataFrame:
    """Drop rows whose channel exactly equals one of ``channels``.

    Rows without a channel are kept (a bare NOT IN would drop them), matching
    is exact ('trf' and ' DIST' stay), and a feed without the column is
    returned unchanged.
    """
    if column not in df.columns:
        return df
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(channels)))


def classify_status(df: DataFrame, stages: DataFrame) -> DataFrame:
    """Add ``stage``: the stage of the exactly matching status, else 'OUTROS'.

    The status lookup is a small dimension table: Spark broadcasts it when its
    size estimate is under the broadcast threshold (and adaptive execution
    re-checks measured sizes), else it falls back to a sort-merge join.
    """
    lookup = stages.select("status", "stage")
    return df.join(lookup, "status", "left").withColumn("stage", F.coalesce(F.col("stage"), F.lit(OTHER_STAGE)))


def open_statuses(stages: DataFrame) -> DataFrame:
    """Statuses of the open stage."""
    return stages.where(F.col("stage") == OPEN_STAGE).select("status")


def open_orders(rows: DataFrame, stages: DataFrame, channels: Sequence[str] = INTERNAL_CHANNELS) -> DataFrame:
    """Open rows of conformed order rows, with delivery and pieces as numbers.

    A row is open when its channel is not internal and its status exactly
    equals a status of the open stage. Each row counts: repeated deliveries
    are not merged.
    """
    kept = exclude_channels(rows, channels)
    opened = kept.join(open_statuses(stages), "status", "left_semi")
    return coerce_order_measures(opened)


def backlog_cube(open_rows: DataFrame, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Open rows and pieces per key, deadline, item type and status."""
    return open_rows.groupBy(*keys, *CUBE_DIMENSIONS).agg(
        F.count("*").alias("orders"), F.sum("pieces").alias("pieces")
    )


def kpis(cube: DataFrame, keys: Sequence[str] = SITE_KEYS, backlogs: DataFrame | None = None) -> DataFrame:
    """Open-order count, piece total, pieces per order and distinct statuses.

    ``backlogs`` lists every key that has a backlog (with its ``snapshot_ts``)
    so that a backlog without open rows still gets a row of zeros.
    """
    agg = cube.groupBy(*keys).agg(
        F.sum("orders").alias("open_orders"),
        F.sum("pieces").alias("open_pieces"),
        F.count_distinct("status").alias("distinct_statuses"),
    )
    if backlogs is not None:
        agg = backlogs.join(agg, list(keys), "left")
    orders = F.coalesce(F.col("open_orders"), F.lit(0)).cast("bigint")
    pieces = F.coalesce(F.col("open_pieces"), F.lit(0.0)).cast("double")
    return agg.withColumns(
        {
            "open_orders": orders,
            "open_pieces": pieces,
            "pieces_per_order": F.when(orders > 0, pieces / orders).otherwise(F.lit(0.0)),
            "distinct_statuses": F.coalesce(F.col("distinct_statuses"), F.lit(0)).cast("bigint"),
        }
    )


def round_half_even_1(c) -> F.Column:
    """Round to one decimal, ties to even on the value scaled by ten."""
    return F.rint(c * 10) / 10


def deadline_summary(cube: DataFrame, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Orders, pieces and rounded pieces per order for each observed deadline.

    A null deadline is its own bucket and ranks last, with unknown labels.
    """
    g = cube.groupBy(*keys, "deadline").agg(F.sum("orders").alias("orders"), F.sum("pieces").alias("pieces"))
    return g.withColumns(
        {
            "rank": deadline_rank("deadline"),
            "pieces_per_order": F.when(
                F.col("orders") > 0, round_half_even_1(F.col("pieces") / F.col("orders"))
            ).otherwise(F.lit(0.0)),
        }
    )


def crosstab(cube: DataFrame, keys: Sequence[str] = SITE_KEYS, measure: str = "orders") -> DataFrame:
    """Dense deadline x item-type matrix of ``measure`` per key, long format.

    Rows with a null deadline or item type are left out. Every deadline seen
    at a key is paired with every item type seen there, and empty cells are 0.
    The grid joins the distinct labels of each key on the key itself; its size
    is that of the result.
    """
    if not keys:
        raise ValueError("crosstab needs at least one grouping key")
    cells = (
        cube.where(F.col("deadline").isNotNull() & F.col("item_type").isNotNull())
        .groupBy(*keys, "deadline", "item_type")
        .agg(F.sum(measure).alias(measure))
    )
    deadlines = cells.select(*keys, "deadline").distinct()
    item_types = cells.select(*keys, "item_type").distinct()
    grid = deadlines.join(item_types, list(keys), "inner")
    zero = F.lit(0).cast("bigint") if measure == "orders" else F.lit(0.0)
    return (
        grid.join(cells, [*keys, "deadline", "item_type"], "left")
        .withColumn(measure, F.coalesce(F.col(measure), zero))
        .withColumn("rank", deadline_rank("deadline"))
    )


def item_type_totals(cube: DataFrame, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Orders and pieces per non-null item type, with shares of the key's totals.

    ``position`` ranks item types by orders, most first, ties by label. A
    share is null when the key's total is 0.
    """
    g = (
        cube.where(F.col("item_type").isNotNull())
        .groupBy(*keys, "item_type")
        .agg(F.sum("orders").alias("orders"), F.sum("pieces").alias("pieces"))
    )
    per_key = Window.partitionBy(*keys)
    total_orders = F.sum("orders").over(per_key)
    total_pieces = F.sum("pieces").over(per_key)
    return g.withColumns(
        {
            "position": F.row_number().over(per_key.orderBy(F.desc("orders"), F.asc("item_type"))),
            "order_share": F.when(total_orders != 0, F.col("orders") / total_orders),
            "piece_share": F.when(total_pieces != 0, F.col("pieces") / total_pieces),
        }
    )


def top_statuses(cube: DataFrame, keys: Sequence[str] = SITE_KEYS, k: int = TOP_K, by: str = "orders") -> DataFrame:
    """The ``k`` statuses per key with the most open rows or the highest mean pieces.

    ``by`` is 'orders' or 'mean_pieces'. Ties are broken by status text; rows
    whose pieces defaulted to 0 count in the mean. Spark keeps only the top
    ``k`` per key while sorting (window group limit).
    """
    g = cube.groupBy(*keys, "status").agg(F.sum("orders").alias("orders"), F.sum("pieces").alias("pieces"))
    g = g.withColumn("mean_pieces", F.col("pieces") / F.col("orders"))
    order = Window.partitionBy(*keys).orderBy(F.desc(by), F.asc("status"))
    return g.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def filter_domains(cube: DataFrame, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Distinct non-null deadlines, item types and statuses per key, in display order.

    Deadlines follow business order, then text; item types and statuses
    follow text (binary order).
    """
    values = cube.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                    for d in CUBE_DIMENSIONS
                ]
            )
        ).alias("v"),
    ).select(*keys, "v.dimension", "v.value")
    values = values.where(F.col("value").isNotNull()).distinct()
    sort_rank = F.when(F.col("dimension") == "deadline", deadline_rank("value")).otherwise(F.lit(0))
    order = Window.partitionBy(*keys, "dimension").orderBy(sort_rank, F.col("value"))
    return values.withColumn("position", F.row_number().over(order))


def drilldown(
    open_rows: DataFrame,
    deadline: str | None = None,
    item_type: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Open rows matching every given filter; None or 'Todos' means no filter.

    Filters compare exactly and a null field never matches a given value.
    """
    out = open_rows
    for column, value in (("deadline", deadline), ("item_type", item_type), ("status", status)):
        if value is not None and value != NO_FILTER:
            out = out.where(F.col(column) == F.lit(value))
    return out


def stage_mix(rows: DataFrame, stages: DataFrame, keys: Sequence[str], channels: Sequence[str] = INTERNAL_CHANNELS) -> DataFrame:
    """Rows and pieces per key and stage, after dropping internal channels."""
    classified = classify_status(exclude_channels(rows, channels), stages)
    return coerce_order_measures(classified).groupBy(*keys, "stage").agg(
        F.count("*").alias("orders"), F.sum("pieces").alias("pieces")
    )
