"""SimHash fingerprints of texts, and all pairs of them within a Hamming radius.

Every pair of neighbouring words is a term.  Its hash votes on each of the 128
bits of the fingerprint, with the length of its first word as weight, so that
short common words count for little.  Everything here is built-in SQL.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
#: Two 32-bit counters, one for bit i and one for bit i + 32, in one sum.
_TWO_BITS = (1 << 32) | 1


def _terms(text: Column) -> Column:
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\r\f\x0b", "     "), " ")
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("next"))


def fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Fingerprint several texts of each row.

    ``texts`` maps names of text columns to names of the new columns, which
    hold 32 hexadecimal digits.  The text columns go, all others stay.  Null
    and empty texts have the fingerprint of no term, all zeros.  Equal texts
    have equal fingerprints.
    """
    others = [c for c in rows.columns if c not in texts]
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), _terms(F.col(c)).alias("terms")) for k, c in enumerate(texts))))
    parts = numbered.select("_row", F.struct(*others).alias("_others"), kinds.alias("_text"))
    words = parts.select("_row", "_others", F.col("_text.kind").alias("_kind"), F.inline("_text.terms").alias("word", "next"))
    terms = words.select(
        "_row", "_others", "_kind", F.char_length("word").cast("bigint").alias("weight"), F.xxhash64("word", "next").alias("h0")
    ).withColumn("h1", F.xxhash64("h0"))
    votes = [
        F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_TWO_BITS)) * F.col("weight")).alias(f"{h}_{i}")
        for h in ("h0", "h1")
        for i in range(32)
    ]
    counted = terms.groupBy("_row", "_others", "_kind").agg(F.sum("weight").alias("total"), *votes)

    def half(h: str) -> Column:
        bits = F.lit(0).cast("bigint")
        for i in range(32):
            low, high = F.col(f"{h}_{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"{h}_{i}", 32)
            for place, ones in ((i, low), (i + 32, high)):
                bits = bits.bitwiseOR(F.shiftleft((2 * ones > F.col("total")).cast("bigint"), place))
        return F.lpad(F.lower(F.hex(bits)), 16, "0")

    made = counted.select("_row", "_others", "_kind", F.concat(half("h0"), half("h1")).alias("_print"))
    wide = made.groupBy("_row", "_others").agg(
        *(F.max(F.when(F.col("_kind") == k, F.col("_print"))).alias(name) for k, name in enumerate(texts.values()))
    )
    return wide.select("_others.*", *texts.values())


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""

    def part(x: Column, k: int) -> Column:
        return F.conv(F.substring(x, 8 * k + 1, 8), 16, 10).cast("bigint")

    return sum((F.bit_count(part(a, k).bitwiseXOR(part(b, k))) for k in range(BITS // 32)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - differing_bits(a, b) / BITS


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    ``prints`` has a column ``fingerprint``; repeated ones count once, and
    nulls are left out.  The digits are cut into ``radius`` + 2 blocks, of which
    two must agree, so each choice of two blocks is a table keyed by them.
    Returns ``fingerprint``, ``near`` (the greater one) and ``distance``.
    """
    blocks, digits = radius + 2, BITS // 4
    cuts = [digits * k // blocks for k in range(blocks + 1)]
    distinct = prints.select("fingerprint").filter("fingerprint is not null").distinct()
    cut = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    keys = F.array(*(F.concat(F.lit(f"{i},{j}:"), cut[i], F.lit(","), cut[j]) for i, j in combinations(range(blocks), 2)))
    table = distinct.select("fingerprint", F.explode(keys).alias("key"))
    other = table.withColumnRenamed("fingerprint", "near")
    pairs = table.join(other, "key").filter("fingerprint < near").select("fingerprint", "near").distinct()
    return pairs.withColumn("distance", differing_bits(F.col("fingerprint"), F.col("near"))).filter(F.col("distance") <= radius)
