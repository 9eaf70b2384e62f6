"""Audiences: sets of 64-bit user ids per rule, stored as compressed bitmaps.

An id set is kept as rows ``(rule_name, bucket, bitmap, min_user_id,
max_user_id)``: Spark's bitmap functions split the id space into buckets of
32,768 ids and pack the members of each into a 4 KiB bitmap. Every column has
a plain relational type; the empty stretches of sparse bitmaps are left to the
table's compression. Building is one aggregation per (rule, bucket), so a huge
audience is spread over as many tasks as it has buckets. Membership is an
equi-join on (rule, bucket) and a bit test. Appending the same set twice
changes nothing, because readers merge the rows of a (rule, bucket).

The compact, probabilistic variant is a Bloom filter per rule, whose bit
array is stored the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 32_768  # ids per bitmap bucket (Spark's bitmap size in bits)
STORE_COLUMNS = ["rule_name", "bucket", "bitmap", "min_user_id", "max_user_id"]


def bucket_of(user_id) -> Column:
    return F.bitmap_bucket_number(user_id)


def position_of(user_id) -> Column:
    return F.bitmap_bit_position(user_id)


def bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether bit ``position`` of a bitmap is set (false for a null bitmap)."""
    byte_hex = F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, 1))
    byte = F.conv(byte_hex, 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def id_from(bucket: Column, position: Column) -> Column:
    """The user id at a (bucket, position): the inverse of the bitmap functions."""
    b = bucket.cast("long")
    p = position.cast("long")
    return F.when(b > 0, (b - 1) * BUCKET_BITS + p + 1).otherwise(b * BUCKET_BITS - p)


def build_store(members: DataFrame) -> DataFrame:
    """Stored id sets from (rule_name, user_id) rows; null ids ignored,
    repeats collapse. Rule names are kept exactly (case and spaces)."""
    ids = members.where(F.col("user_id").isNotNull())
    return ids.groupBy("rule_name", bucket_of(F.col("user_id")).alias("bucket")).agg(
        F.bitmap_construct_agg(position_of(F.col("user_id"))).alias("bitmap"),
        F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"))


def merge_store(store: DataFrame) -> DataFrame:
    """One row per (rule, bucket): sets appended twice merge to the same set."""
    return store.groupBy("rule_name", "bucket").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"),
        F.min("min_user_id").alias("min_user_id"), F.max("max_user_id").alias("max_user_id"))


def audience_sizes(store: DataFrame) -> DataFrame:
    """Per rule: exact member count and id extremes, from the stored sets."""
    return merge_store(store).groupBy("rule_name").agg(
        F.sum(F.bitmap_count("bitmap")).cast("long").alias("members"),
        F.min("min_user_id").alias("min_user_id"), F.max("max_user_id").alias("max_user_id"))


def audience_overlap(store: DataFrame) -> DataFrame:
    """Per pair of stored sets with common members, in name order: ``rule_a,
    rule_b, shared`` and ``jaccard``, their share of all members of the two.

    Bitmaps are cut into words of 64 ids. Sets meet only on words where both
    have members, and a word joins at most one row per audience."""
    words = merge_store(store).select(
        "rule_name", "bucket", F.posexplode(F.split(F.hex("bitmap"), "(?<=\\G.{16})")).alias("place", "digits")) \
        .where(~F.col("digits").isin("", "0" * 16))

    def side(name: str) -> DataFrame:
        word = F.conv("digits", 16, -10).cast("long")
        return words.select("bucket", "place", F.col("rule_name").alias(f"rule_{name}"), word.alias(f"word_{name}"))

    def size(name: str) -> DataFrame:
        return audience_sizes(store).select(F.col("rule_name").alias(f"rule_{name}"), F.col("members").alias(f"members_{name}"))

    common = F.bit_count(F.col("word_a").bitwiseAND(F.col("word_b")))
    shared = side("a").join(side("b"), ["bucket", "place"]).where(F.col("rule_a") < F.col("rule_b")) \
        .groupBy("rule_a", "rule_b").agg(F.sum(common).alias("shared")).where(F.col("shared") > 0)
    either = F.col("members_a") + F.col("members_b") - F.col("shared")
    return shared.join(size("a"), "rule_a").join(size("b"), "rule_b") \
        .select("rule_a", "rule_b", "shared", (F.col("shared") / either).alias("jaccard"))


def membership(probes: DataFrame, store: DataFrame, flag: str = "is_member") -> DataFrame:
    """Probe rows plus ``flag``: is the user in the named stored set? A null
    user id or an unknown rule gives false."""
    sets = merge_store(store).select("rule_name", "bucket", "bitmap")
    keyed = probes.withColumn("_bucket", bucket_of(F.col("user_id"))).withColumn("_pos", position_of(F.col("user_id")))
    joined = keyed.join(sets, (keyed["rule_name"] == sets["rule_name"]) & (keyed["_bucket"] == sets["bucket"]), "left")
    hit = bit_is_set(sets["bitmap"], keyed["_pos"])
    return joined.select(*[keyed[c] for c in probes.columns], (keyed["user_id"].isNotNull() & hit).alias(flag))


def memberships_of_users(users: DataFrame, store: DataFrame, user_col: str = "user_id") -> DataFrame:
    """For each user row, one row per stored audience holding the user."""
    sets = merge_store(store).select("rule_name", "bucket", "bitmap")
    keyed = users.where(F.col(user_col).isNotNull()) \
        .withColumn("_bucket", bucket_of(F.col(user_col))).withColumn("_pos", position_of(F.col(user_col)))
    joined = keyed.join(sets, keyed["_bucket"] == sets["bucket"], "inner")
    return joined.where(bit_is_set(sets["bitmap"], keyed["_pos"])) \
        .select(*[keyed[c] for c in users.columns], sets["rule_name"])


def unpack_store(store: DataFrame) -> DataFrame:
    """Every member of every stored set: (rule_name, user_id).

    A bitmap's hex text is cut into bytes; only non-zero bytes are expanded
    into their set bits."""
    bytes_ = merge_store(store).select(
        "rule_name", "bucket", F.posexplode(F.split(F.hex("bitmap"), "(?<=\\G..)")).alias("byte_index", "byte_hex"))
    nonzero = bytes_.where(F.col("byte_hex") != "00").withColumn("byte", F.conv("byte_hex", 16, 10).cast("int"))
    bits = nonzero.select("rule_name", "bucket", "byte_index", "byte", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit"))
    setbits = bits.where(F.getbit(F.col("byte"), F.col("bit")) == 1)
    return setbits.select("rule_name", id_from(F.col("bucket"), F.col("byte_index") * 8 + F.col("bit")).alias("user_id"))


# --- Bloom filters ----------------------------------------------------------

def _bloom_positions(user_id: Column, bits: Column, hashes: int) -> Column:
    """``hashes`` bit positions of a user id: double hashing of two 64-bit
    hashes, done modulo the filter size so nothing overflows."""
    m = bits.cast("long")
    h1 = F.pmod(F.xxhash64(user_id), m)
    h2 = F.pmod(F.xxhash64(user_id, F.lit("bloom")), m - 1) + 1
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: F.pmod(h1 + i.cast("long") * h2, m))


def build_bloom_filters(members: DataFrame, false_positive_rate: float = 0.005, hashes: int = 7) -> DataFrame:
    """One Bloom filter per rule, sized from the rule's distinct member count
    and stored as bitmap rows ``(rule_name, bits, bucket, bitmap)``."""
    ids = members.where(F.col("user_id").isNotNull()).select("rule_name", "user_id").distinct()
    ln2sq = math.log(2) ** 2
    sizes = ids.groupBy("rule_name").agg(F.count(F.lit(1)).alias("n")).select(
        "rule_name",
        F.greatest(F.lit(64), F.ceil(-F.col("n") * F.lit(math.log(false_positive_rate)) / F.lit(ln2sq))).cast("long").alias("bits"))
    sized = ids.join(sizes, "rule_name")
    positions = sized.select("rule_name", "bits", F.explode(_bloom_positions(F.col("user_id"), F.col("bits"), hashes)).alias("p"))
    return positions.groupBy("rule_name", "bits", bucket_of(F.col("p") + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(position_of(F.col("p") + 1)).alias("bitmap"))


def bloom_membership(probes: DataFrame, filters: DataFrame, hashes: int = 7, flag: str = "maybe_member") -> DataFrame:
    """Probe rows plus ``flag``: true for every member, and for a small share
    of non-members (the filter's false-positive rate)."""
    sizes = filters.select("rule_name", "bits").distinct()
    keyed = probes.join(sizes, "rule_name", "left")
    checks = keyed.where(F.col("user_id").isNotNull() & F.col("bits").isNotNull()) \
        .select("probe_id", "rule_name", F.explode(_bloom_positions(F.col("user_id"), F.col("bits"), hashes)).alias("p"))
    checks = checks.withColumn("bucket", bucket_of(F.col("p") + 1)).withColumn("pos", position_of(F.col("p") + 1))
    bitmaps = filters.select("rule_name", "bucket", "bitmap")
    tested = checks.join(bitmaps, ["rule_name", "bucket"], "left") \
        .select("probe_id", bit_is_set(F.col("bitmap"), F.col("pos")).alias("hit"))
    verdict = tested.groupBy("probe_id").agg(F.min(F.col("hit").cast("int")).alias("all_hit"))
    out = probes.join(verdict, "probe_id", "left")
    return out.select(*probes.columns, F.coalesce(F.col("all_hit") == 1, F.lit(False)).alias(flag))
