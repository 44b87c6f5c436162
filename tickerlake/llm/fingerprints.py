"""Document fingerprints by winnowing.

A text is cut into units (words; longer ones into pieces of ``UNIT``
characters, so text without spaces is covered too). Every run of ``GRAM``
units is hashed, and of every ``WINDOW`` neighbouring hashes the smallest is
kept, the rightmost on ties, with its position. Two texts that share a run of
``GRAM + WINDOW - 1`` units therefore always share a fingerprint entry.
All of it is built-in column functions.

A text with fewer than ``GRAM`` units is hashed as one run. A null text, or one
without words, has an empty fingerprint, which is like another empty one
(likeness 1) and unlike any other (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.quality import bound

UNIT, GRAM, WINDOW = 16, 5, 8  # WINDOW is a power of two
#: Text in one range of ids at most, which one task sorts.
RANGE_BYTES = 128 << 20


def winnow(text: Column) -> Column:
    """The fingerprint: an array of ``(hash, position)`` in text order."""
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[^ \\t-\\r]{1,%d}" % UNIT), F.lit(0))

    def grams(u: Column) -> Column:
        whole = F.filter(F.array(F.xxhash64(u)), lambda _: F.size(u) > 0)
        runs = F.transform(
            F.slice(u, GRAM, F.greatest(F.size(u) - (GRAM - 1), F.lit(0))),
            lambda last, i: F.xxhash64(*(F.get(u, i + k) for k in range(GRAM - 1)), last),
        )
        return F.when(F.size(u) < GRAM, whole).otherwise(runs)

    return bound(bound(units, grams), _smallest)


def _smallest(hashes: Column) -> Column:
    """Each window's smallest hash. The order compares a hash's upper half,
    then prefers the later position, both packed into one long."""
    low = (1 << 32) - 1
    least = F.transform(hashes, lambda h, i: F.shiftrightunsigned(h, 33) * F.lit(low + 1) + (F.lit(low) - i))
    reach = 1
    while reach < WINDOW:
        least = _least_pairs(least, reach)
        reach *= 2
    windows = F.slice(least, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(1)))
    places = F.transform(F.array_distinct(windows), lambda x: (F.lit(low) - x.bitwiseAND(F.lit(low))).cast("int"))
    return F.transform(places, lambda p: F.struct(F.get(hashes, p).alias("hash"), p.alias("position")))


def _least_pairs(values: Column, distance: int) -> Column:
    """Each value, or the one ``distance`` places on if that is smaller."""
    return bound(values, lambda a: F.transform(a, lambda x, i: F.least(x, F.get(a, i + distance))))


def as_text(fingerprint: Column) -> Column:
    """``hash@position`` entries, hexadecimal and decimal, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.hex(x["hash"]), F.lit("@"), x["position"].cast("string"))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, from 0 to 1."""

    def ratio(a: Column, b: Column) -> Column:
        both = F.size(F.array_intersect(a, b))
        return bound(both, lambda n: F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(n / (F.size(a) + F.size(b) - n)))

    hashes = lambda f: F.array_distinct(F.transform(f, lambda x: x["hash"]))
    return bound(hashes(left), lambda a: bound(hashes(right), lambda b: ratio(a, b)))


def _range_starts(rows: DataFrame) -> Column:
    """The first ``(doc_id, hash)`` of each range of ids, ascending, as an array.
    Each task gets several ranges, which evens out their sizes."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    dealt = rows.select("doc_id", "hash").repartitionByRange(ranges, "doc_id", "hash").withColumn("range", F.spark_partition_id())
    firsts = [r["first"] for r in dealt.groupBy("range").agg(F.min(F.struct("doc_id", "hash")).alias("first")).collect()]
    firsts = sorted(((r["doc_id"], r["hash"]) for r in firsts), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) or [(0, 0)]
    return F.array(*(F.struct(F.lit(i).cast("long").alias("doc_id"), F.lit(h).cast("long").alias("hash")) for i, h in firsts))


def _range_of(key: Column, starts: Column) -> Column:
    """The number of the range that holds ``key``, by binary search."""
    steps = F.lit([1 << b for b in reversed(range(31))])
    fits = lambda at, step: (step < F.size(starts) - at) & (F.get(starts, at + step) <= key)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(fits(at, step), at + step).otherwise(at))


def compare_with_next(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next`` for every row.

    The edited text has the last quarter of its characters replaced by the
    first ones of the next document in order of id; the last document is
    followed by the first. Rows of one id follow each other by a hash of their
    text.

    Texts are dealt once, to ranges of ids in which they meet their successor.
    The first row of a range also goes to the end of the range before.
    """
    value = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), value.alias("text"), F.xxhash64(value).alias("hash"))
    starts, key = _range_starts(rows), F.struct("doc_id", "hash")
    placed = rows.withColumn("own", _range_of(key, starts))
    place = lambda number, guest: F.struct(number.alias("range"), F.lit(guest).alias("guest"))
    home, before = place(F.col("own"), False), place(F.pmod(F.col("own") - 1, F.size(starts)), True)
    places = F.when(F.get(starts, F.col("own")) == key, F.array(home, before)).otherwise(F.array(home))
    dealt = placed.withColumn("place", F.explode(places)).select("place.*", "doc_id", "hash", "text").repartition("range")
    along = Window.partitionBy("range").orderBy("guest", "doc_id", "hash")
    following = dealt.withColumn("print", winnow(F.col("text"))).withColumns(
        {"next_text": F.lead("text").over(along), "next_print": F.lead("print").over(along)}
    )
    changed = "cast(floor(char_length(text) / 4) as int)"
    edited = F.concat(F.expr(f"left(text, char_length(text) - {changed})"), F.expr(f"left(next_text, {changed})"))
    both = following.where("not guest").select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    done = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "print", winnow(F.col("edited")).alias("edited_print"), "next_print")
    return done.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
