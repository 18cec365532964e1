"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  Of all rates that meet a
source's target number of tokens, entropy balancing takes those closest to one copy of everything
(least relative entropy).  The convex dual of that problem has one unknown per source, and the
rates it gives are exponential in a document's size: ``min(most, exp(tilt * size))``.

Newton's method finds all tilts at once.  Each iteration is one aggregation over the table of sizes
per source, which Spark has summed up beforehand, and one row per source carries the state.  Rates
are then rounded to whole copies.  The fractions decide which documents get one more copy, with a
hash as the lot; a threshold per source on that lot is narrowed down over the cluster until the
tokens taken are as close to the target as whole documents allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 4096
#: Up to this many bytes, the table with one row per source is sent to all tasks.
SENT_BYTES = 64 << 20


def _sender(totals: DataFrame):
    """Marks tables with one row per source for sending to all tasks, if they are measured to be small.

    Rows then stay where they are, however many a source has.  Otherwise they are shuffled by source.
    """
    row = F.coalesce(F.octet_length("source"), F.lit(0)) + 200
    small = (totals.agg(F.sum(row.cast("long"))).first()[0] or 0) <= SENT_BYTES
    return F.broadcast if small else lambda table: table


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Target tokens per source, from rows (source, source_size).

    Sources in code point order, null last, have the weights in turn, and share all tokens by
    weight.  No target exceeds ``most`` times its source's size; what is beyond goes to the others by
    weight.  The table has one row per source, which the windows below order in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # Sources reach their limit in the order of limit / weight.  The level is the tokens per weight
    # that the others get; before the last of those that are full it is still rising.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    full = most * F.coalesce(F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("open", most * F.col("source_size") > F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .select(
            *sizes.columns,
            F.least(most * F.col("source_size"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"),
        )
    )


def _rate(size: Column | str, tilt: Column | str, most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.col(tilt) * F.col(size)))


def _tilts(sizes: DataFrame, wanted: DataFrame, most: int, send, tolerance: float = 1e-4) -> DataFrame:
    """``wanted`` with each source's ``tilt``, from rows (source, size, n)."""
    state = wanted.select(
        "*",
        F.lit(0.0).alias("tilt"),
        F.lit(float("-inf")).alias("low"),
        F.lit(float("inf")).alias("high"),
        (F.col("target") <= 0).alias("done"),
    ).checkpoint()
    # Whole numbers are summed, so the order of summing can't change a result.
    def whole(x: Column) -> Column:
        return F.sum(F.round(x * 1024).cast("decimal(38,0)")).cast("double") / 1024

    while state.filter("not done").limit(1).count():
        rate = _rate("size", "tilt", most)
        tokens = F.col("n") * F.col("size") * rate
        sums = (
            sizes.withColumnRenamed("source", "s")
            .join(send(state.filter("not done")), F.col("source").eqNullSafe(F.col("s")))
            .groupBy("s", "target")
            .agg(whole(tokens).alias("taken"), whole(F.when(rate < most, tokens * F.col("size")).otherwise(0)).alias("slope"))
        )
        sums = sums.drop("target")
        off = F.log(F.try_divide(F.greatest("taken", F.lit(2.0**-10)), "target"))
        step = F.col("tilt") - off * F.try_divide("taken", "slope")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        # A step beyond the known bounds is replaced by their middle, or by a doubling where one is open.
        middle = (
            F.when(F.col("low") == float("-inf"), F.least(F.col("tilt") * 2, F.lit(-1e-6)))
            .when(F.col("high") == float("inf"), F.greatest(F.col("tilt") * 2, F.lit(1e-6)))
            .otherwise((F.col("low") + F.col("high")) / 2)
        )
        met = (F.abs(off) < tolerance) | (F.col("high") - F.col("low") < 1e-12) | (F.abs("tilt") > 1e3)
        state = (
            state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumns({"low": F.when(F.col("done"), F.col("low")).otherwise(low), "high": F.when(F.col("done"), F.col("high")).otherwise(high)})
            .withColumn("next", F.when((F.col("slope") > 0) & (step > F.col("low")) & (step < F.col("high")), step).otherwise(middle))
            .withColumn("met", F.col("done") | F.coalesce(met, F.lit(True)))
            .select(*wanted.columns, F.when(F.col("met"), F.col("tilt")).otherwise(F.col("next")).alias("tilt"), "low", "high", F.col("met").alias("done"))
            .checkpoint()
        )
    return state.select(*wanted.columns, "tilt")


def _thresholds(rows: DataFrame, state: DataFrame, most: int, send, passes: int = 3) -> DataFrame:
    """``state`` with ``limit``: documents whose ``lot`` is below it get one more copy.

    A pass sums the documents' sizes in cells of their lot, and the next looks only into the cell in
    which the target is reached.
    """
    state = state.select("*", F.lit(0.0).alias("low"), F.lit(2.0).alias("width"), F.lit(0.0).alias("before"))
    lots = rows.join(send(state.select(F.col("source").alias("s"), "tilt", "large")), F.col("source").eqNullSafe(F.col("s")))
    rate = _rate("size", "tilt", most)
    lots = lots.select("source", "size", _certain(rate, most).alias("copies"), _lot(rate, most).alias("lot")).filter("size > 0").checkpoint()
    whole = lots.groupBy(F.col("source").alias("s")).agg(F.sum(F.col("copies") * F.col("size")).alias("certain"))
    state = state.join(whole, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    state = state.withColumn("before", F.coalesce("certain", F.lit(0)).cast("double")).drop("certain").checkpoint()
    for _ in range(passes):
        here = state.select(F.col("source").alias("s"), "low", "width", "before", "target")
        cell = F.floor((F.col("lot") - F.col("low")) / F.col("width") * CELLS)
        cells = (
            lots.join(send(here), F.col("source").eqNullSafe(F.col("s")))
            .filter((F.col("lot") >= F.col("low")) & (F.col("lot") < F.col("low") + F.col("width")))
            .groupBy("s", "before", "target", cell.alias("cell"))
            .agg(F.sum("size").alias("tokens"))
        )
        so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy("s").orderBy("cell"))
        reached = (
            cells.withColumn("after", so_far)
            .filter(F.col("after") >= F.col("target"))
            .groupBy("s")
            .agg(F.min(F.struct("cell", (F.col("after") - F.col("tokens")).alias("before"), "tokens")).alias("hit"))
        )
        state = (
            state.join(reached, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(
                *[c for c in state.columns if c not in ("low", "width", "before", "tokens")],
                # Where the target is never reached, every document below the top gets its copy.
                F.when(F.col("hit").isNull(), F.col("low") + F.col("width")).otherwise(F.col("low") + F.col("hit.cell") * F.col("width") / CELLS).alias("low"),
                F.when(F.col("hit").isNull(), 0.0).otherwise(F.col("width") / CELLS).alias("width"),
                F.coalesce("hit.before", "before").alias("before"),
                F.coalesce("hit.tokens", F.lit(0)).alias("tokens"),
            )
            .checkpoint()
        )
    nearer_with = F.col("before") + F.col("tokens") - F.col("target") < F.col("target") - F.col("before")
    return state.select(
        "source", "source_size", "target", "tilt", "large", (F.col("low") + F.when(nearer_with, F.col("width")).otherwise(0.0)).alias("limit")
    )


def _certain(rate: Column, most: int) -> Column:
    """Copies that don't depend on the threshold; a large document draws its last one by its own luck."""
    drawn = (F.col("size") > F.col("large")) & (rate < most) & (F.col("luck") < rate - F.floor(rate))
    return F.floor(rate) + drawn.cast("long")


def _lot(rate: Column, most: int) -> Column:
    """From 0 to 2, in the order in which the other documents get one more copy, up to ``most``."""
    open_to_more = (F.col("size") <= F.col("large")) & (rate < most)
    return F.when(open_to_more, 1 + F.col("luck") - (rate - F.floor(rate))).otherwise(F.lit(9.0))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

    All rows and columns stay; columns of those names are replaced.  A null or empty text has size 0
    and takes nothing from its source's target.  Null is a source of its own.  Equal rows draw the
    same lot, so a rerun gives the same copies.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    luck = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(source_col).alias("source"), size.alias("size"), luck.alias("luck")).checkpoint()
    sizes = rows.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean")).checkpoint()
    send = _sender(totals)
    wanted = targets(totals, weights, most)
    # Documents above both the mean size and a fiftieth of the target are rounded first, the others make up for them.
    wanted = wanted.select("source", "source_size", "target", F.greatest("mean", F.col("target") / 50).alias("large"))
    plan = _thresholds(rows, _tilts(sizes, wanted, most, send), most, send)
    plan = send(plan.withColumnRenamed("source", "s"))
    rate = _rate("size", "tilt", most)
    copies = _certain(rate, most) + (_lot(rate, most) < F.col("limit")).cast("long")
    added = {"size": "size", "source_size": "source_size", "target": "target", "copies": "copies", "taken": F.col("copies") * F.col("size")}
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size.alias("size"), luck.alias("luck"))
        .join(plan, F.col(f"row.`{source_col}`").eqNullSafe(F.col("s")))
        .withColumn("copies", copies)
        .select(*kept, *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in added.items()])
    )
