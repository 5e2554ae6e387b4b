"""Interleaving sources in the proportions of target weights.

Each source is cut into blocks of about equal text. With weights as whole
shares ``a`` of a cycle of ``P`` slots, block ``i`` of a source may start at
slot ``floor(i * P / a)`` and must be placed before ``ceil((i + 1) * P / a)``.
Placing the released block with the earliest deadline in every slot meets all
of these windows, so at every point each source is less than one block away
from its share. Releases and deadlines repeat every ``P`` slots, so one cycle
is scheduled once and every block finds its slot by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table

CYCLE = 1000
BLOCK_CHARS = 100_000
TEMPERATURE = 0.5
ROWS_PER_RANGE = 20_000
# Columns that hold the place of a row in the mix.
PLACE = ("mix_slot", "mix_offset")


def temperature_weights(docs: DataFrame, source: str = "source", text: str = "text",
                        temperature: float = TEMPERATURE) -> DataFrame:
    """One row per source with its characters raised to ``temperature`` as ``weight``.

    Below 1, small sources weigh more than their size. A null source is a
    source of its own.
    """
    size = F.sum(F.coalesce(F.length(text), F.lit(0)) + 1)
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size.cast("double"), temperature).alias("weight"))


def source_shares(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """``weights`` (``source``, ``weight``) with the ``cycle``'s length and each source's whole ``share`` of it.

    Every source has one slot or more, so the cycle has at least two for each;
    the rest is dealt in proportion and rounded by largest remainder. Sources
    with equal shares are numbered by ``member``. One task sees all sources, but
    only a few numbers of each.
    """
    every = Window.partitionBy()
    listed = weights.withColumn("sources", F.count("*").over(every)).withColumn("total", F.sum("weight").over(every))
    listed = listed.withColumn("cycle", F.greatest(F.lit(cycle), 2 * F.col("sources")))
    listed = listed.withColumn("exact", F.col("weight") / F.col("total") * (F.col("cycle") - F.col("sources")))
    listed = listed.withColumn("whole", F.floor("exact"))
    left = F.col("cycle") - F.col("sources") - F.sum("whole").over(every)
    by_weight = [F.desc("weight"), F.desc("source")]
    turn = F.row_number().over(Window.orderBy(F.col("whole") - F.col("exact"), *by_weight))
    share = F.col("whole") + 1 + (turn <= left).cast("bigint")
    listed = listed.select("source", "cycle", "weight", share.alias("share"))
    member = F.row_number().over(Window.partitionBy("share").orderBy(*by_weight)) - 1
    return listed.withColumn("member", member)


def cycle_schedule(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """For each source its ``share`` of a ``cycle`` and the ``slots`` its blocks take in it.

    ``weights`` has one row per source (``source``, ``weight``) with positive
    weights. Sources with equal shares have equal release times and deadlines
    and take turns, so only the distinct shares compete for a slot; a cycle of
    ``P`` slots has fewer than ``sqrt(2 * P)`` of them.
    """
    shares = source_shares(weights, cycle)
    sizes = shares.groupBy("cycle", "share").agg(F.count("*").alias("members"))
    listed = sizes.groupBy("cycle").agg(
        F.sort_array(F.collect_list(F.struct("share", "members")), asc=False).alias("classes"))
    length = F.col("cycle")

    def place(state: Column, slot: Column) -> Column:
        """The released block with the earliest deadline takes ``slot``; of equal ones, that of the largest share."""

        def offer(members: Column, i: Column) -> Column:
            block, share = F.floor(state["placed"][i] / members["members"]), members["share"]
            released = (block < share) & (F.floor(block * length / share) <= slot)
            return F.when(released, F.struct(F.ceil((block + 1) * length / share).alias("deadline"), i.alias("i")))

        first = F.array_min(F.filter(F.transform("classes", offer), lambda o: o.isNotNull()))["i"]
        # An array of one, so that the choice is made once and not for every place it is used in.
        return F.transform(F.array(first), lambda chosen: F.struct(
            F.transform(state["placed"], lambda n, i: n + (i == chosen).cast("bigint")).alias("placed"),
            F.concat(state["order"], F.array(F.struct(chosen.alias("i"), state["placed"][chosen].alias("turn")))).alias("order"),
        ))[0]

    start = F.struct(F.transform("classes", lambda _: F.lit(0).cast("bigint")).alias("placed"),
                     F.expr("cast(array() as array<struct<i:int,turn:bigint>>)").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("bigint"), length - 1), start, place)["order"]
    taken = listed.select("classes", F.posexplode(order).alias("slot", "taken")).select(
        "slot", F.col("classes")[F.col("taken.i")].alias("class"), "taken.turn")
    slots = taken.groupBy(F.col("class.share").alias("share"), (F.col("turn") % F.col("class.members")).alias("member")).agg(
        F.sort_array(F.collect_list("slot")).alias("slots"))
    return shares.join(slots, ["share", "member"]).select("source", "cycle", F.col("share").cast("int"), "slots")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
    cycle: int = CYCLE,
) -> DataFrame:
    """The place of every row in the mixed order: sort by ``slot``, then ``offset``.

    Returns ``key``, ``source``, ``n_chars``, ``offset`` (characters of the
    source before the row), ``block`` and ``slot``. Within a source rows follow
    the hash of their key. Nothing is dropped or repeated: once a source has run
    out its slots stay empty and the others keep their relative shares.

    ``weights`` (``source``, ``weight``) defaults to `temperature_weights`; a
    source without a weight there is placed after all others (null ``slot``).
    Null sources are one source. Null or empty texts count one character, as
    every row does. Rows that repeat a key each get a place, side by side.

    Rows are numbered in ranges of hashed keys, so even a source that holds most
    rows is summed in many tasks.
    """
    schedule = cycle_schedule(temperature_weights(docs, source, text) if weights is None else weights, cycle)
    ranges = docs.count() // ROWS_PER_RANGE + 1
    hashed = F.xxhash64(docs[key])
    rows = docs.select(
        docs[key].alias("k"), docs[source].alias("s"), (F.coalesce(F.length(docs[text]), F.lit(0)) + 1).alias("n"),
        hashed.alias("h"), F.pmod(hashed, F.lit(ranges)).alias("r"),
    )
    sums = rows.groupBy("s", "r").agg(F.sum("n").alias("total"))
    before = Window.partitionBy("s").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("s", "r", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    # A source is known by its schedule from here on.
    starts = starts.join(schedule, F.col("s").eqNullSafe(F.col("source")), "left").select(
        F.col("s").alias("s1"), F.col("r").alias("r1"), "start", "cycle", "share", "slots")

    inside = Window.partitionBy("s", "r").orderBy("h", "k", "n").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(
        starts, F.col("s").eqNullSafe(F.col("s1")) & (F.col("r") == F.col("r1"))
    )
    placed = placed.withColumn("offset", F.col("start") + F.col("inside"))
    placed = placed.withColumn("block", F.floor(F.col("offset") / block_chars))
    turn = F.floor(F.col("block") / F.col("share")) * F.col("cycle")
    return placed.select(
        F.col("k").alias(key), F.col("s").alias("source"), (F.col("n") - 1).alias("n_chars"), "offset", "block",
        (turn + F.col("slots")[(F.col("block") % F.col("share")).cast("int")]).alias("slot"),
    )


def with_places(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """All rows and columns of ``docs`` and their places, as ``mix_slot`` and ``mix_offset``.

    Sorted by both, the sources are at their target weights. Rows with a null
    key have no place.
    """
    place = mix_sources(docs, key=key, **options).groupBy(F.col(key).alias("k")).agg(
        F.min(F.struct("slot", "offset")).alias("place"))
    rows = docs.select(docs[key].alias("k"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    placed = rows.join(place, "k", "left")
    return placed.select("row.*", *(F.col("place")[p].alias(c) for p, c in zip(("slot", "offset"), PLACE)))


def sorted_by_place(placed: DataFrame) -> DataFrame:
    """Rows that `with_places` returns, sorted over the partitions; those without a place come last."""
    order = [F.col(c).asc_nulls_last() for c in PLACE]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def in_mixed_order(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """All rows and columns of ``docs``, laid out in mixed order over the partitions.

    Readers that keep the order of files and rows get the sources at their
    target weights; for others keep the places of `with_places`. Rows with a
    null key come last.
    """
    return sorted_by_place(with_places(docs, key, **options)).drop(*PLACE)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in a mix of the sources."""
    return mix_sources(corpus_table(spark, base, "documents"))
