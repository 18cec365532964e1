"""Document fingerprints by winnowing.

A text is cut into words.  A word of up to eight characters is one piece; a longer one, such as a
sentence in a script without spaces, has a piece of eight characters from each of its characters on,
so its pieces don't depend on where it starts.  Every ``gram`` successive pieces are hashed together,
from the pieces' own hashes.  From each ``window`` successive hashes the smallest is chosen, the
rightmost where it occurs twice, and kept with its position.  Any passage of ``gram + window - 1``
pieces that two texts share therefore puts a common hash into both fingerprints, and its positions
say where.  Within a long word that is any passage of ``gram + window + 6`` characters.

A chosen hash and its position share one number: 40 bits of hash, then 24 bits that count down with
the position (and start again after 16,777,216 pieces).  The smallest such number of a window is its
smallest hash at its rightmost place.  Everything is a column expression over built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = 1 << 24
#: A piece is the group; the match goes on by one character while more than eight are left of the word.
PIECE = r"(?=(W{1,8}+))(?:W(?=W{8})|W{1,8}+)".replace("W", r"[^\x20\x09-\x0D]")


def fingerprint(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The chosen hashes with their positions as an array of numbers, in order of position.

    A text with fewer pieces or hashes than asked for has one; a null or blank text has none.
    """

    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(1))
    hashes = F.transform(pieces, lambda piece: F.xxhash64(piece))

    def grams(h: Column) -> Column:
        def at(first: Column, i: Column) -> Column:
            joined = F.xxhash64(first, *[F.get(h, i + k) for k in range(1, gram)])
            return joined.bitwiseAND(F.lit(-PLACES)).bitwiseOR(F.lit(PLACES - 1) - (i + 1) % PLACES)

        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - gram + 1, F.lit(1))), at)

    def smallest(g: Column, reach: int) -> Column:
        """From the smallest of ``reach`` successive numbers to that of twice as many, up to the window."""
        if reach == window:
            return g
        step = min(reach, window - reach)
        rest = F.size(g) - step
        return _with(
            F.zip_with(F.slice(g, 1, rest), F.slice(g, 1 + step, rest), lambda a, b: F.least(a, b)),
            lambda wider: smallest(wider, reach + step),
        )

    def chosen(g: Column) -> Column:
        return F.when(F.size(g) < window, F.array(F.array_min(g))).otherwise(F.array_distinct(smallest(g, 1)))

    return F.when(F.size(hashes) > 0, _with(hashes, lambda h: _with(grams(h), chosen))).otherwise(
        F.array().cast("array<bigint>")
    )


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a part of all hashes of two fingerprints, wherever they stand; 1 if both are empty."""
    x, y = (F.array_distinct(F.transform(f, lambda v: F.shiftright(v, 24))) for f in (a, b))
    shared = F.size(F.array_intersect(x, y))
    return F.coalesce(F.try_divide(shared, F.size(x) + F.size(y) - shared), F.lit(1.0)).cast("double")


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lower(F.lpad(F.hex(v), 16, "0"))), "")


def with_next(rows: DataFrame, id_col: str, tie_col: str, next_col: str, derived: dict[str, Column] | None = None) -> DataFrame:
    """Each row with struct ``next_col``: the row that follows it in descending order of id.

    After the last row comes the first.  Null ids come last; equal ids, and rows without one, are in
    the order of ``tie_col``, a 64-bit hash.  The rows are divided into ranges of ids of about equal
    size, eight times as many as the session has shuffle partitions, so that each task gets about as many
    as the others; only one row of each is handed to the range before.

    ``derived`` adds columns, by name, to each row and to ``next_col``.  They are worked out once for each
    row, after the shuffle.
    """
    derived = derived or {}
    ranges = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.agg(F.percentile_approx(id_col, shares, 10 * ranges)).first()[0] or []))
    by_id = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col(id_col))) if cuts else F.lit(0)
    by_tie = F.lit(len(cuts) + 129) + F.shiftright(tie_col, 56)
    order = Window.partitionBy("range").orderBy(F.col(id_col).desc_nulls_last(), tie_col)
    place = F.when(F.col(id_col).isNull(), by_tie).otherwise(by_id).cast("int")
    columns = [*rows.columns, *derived]
    # The texts that follow are found first, as nothing derived is needed for them.
    placed = rows.withColumn("range", place)
    placed = placed.select("*", *[F.lead(F.struct(c)).over(order).alias(f"next {c}") for c in rows.columns])
    placed = placed.withColumns(derived)
    placed = placed.select("*", *[F.lead(F.struct(c)).over(order).alias(f"next {c}") for c in derived])
    keys = rows.select(place.alias("range"), id_col, tie_col).withColumn("nth", F.row_number().over(order)).filter("nth = 1")
    keys = keys.select("range", F.col(id_col).alias("i"), F.col(tie_col).alias("t"))  # one row per range
    heads = rows.join(F.broadcast(keys), F.col(id_col).eqNullSafe(F.col("i")) & (F.col(tie_col) == F.col("t")))
    heads = heads.dropDuplicates(["range"]).withColumns(derived).select("range", F.struct(*columns).alias("head"))
    in_turn = Window.orderBy("range")
    onward = heads.select(
        F.col("range").alias("r"), F.coalesce(F.lead("head").over(in_turn), F.first("head").over(in_turn)).alias("head")
    )
    return placed.join(onward, F.col("range") == F.col("r")).select(*columns, F.struct(*[
        F.when(F.col(f"next {c}").isNull(), F.col(f"head.{c}")).otherwise(F.col(f"next {c}.{c}")).alias(c) for c in columns
    ]).alias(next_col))
