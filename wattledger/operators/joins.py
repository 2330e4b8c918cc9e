"""Skew-resistant joins that broadcast only after checking the row count, and otherwise salt."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wattledger.sources.folders import materialize_with_metrics

MAX_BROADCAST_ROWS = 100_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 64
SIEVE_WORDS = 1 << 19


def broadcast_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if small. Runs a job unless `count` is given."""
    return broadcast(df) if _is_broadcastable(df, count) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is small."""
    materialized, metrics = materialize_with_metrics(df, count=F.count("*"))
    return broadcast_if_small(materialized, metrics["count"])


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, *key: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches in `lookup` and definite non-matches.

    Only the possible matches need an exact join. Each key in `lookup` sets one bit in a broadcast
    table of at most `SIEVE_WORDS` rows, so more keys only raise the false positive rate.
    The key must have the same types on both sides.
    """
    key_hash = xxhash64(*key)
    word = pmod(key_hash, lit(SIEVE_WORDS))
    bit = shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    bloom_filter = broadcast(
        lookup.groupBy(word.alias("_word")).agg(bitmask.alias("_bits"))
    )
    is_set = (word == col("_word")) & (getbit("_bits", bit) == 1)
    return df.join(bloom_filter, is_set, "left_semi"), df.join(
        bloom_filter, is_set, "left_anti"
    )


def split_readings_by_bloom_filter(
    readings: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split on meter and UTC date, which sets far fewer Bloom filter bits than one per reading."""
    return split_by_bloom_filter(
        readings, lookup, expr("bigint(meter_id)"), expr("date(start_utc)")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: str,
    num_salts: int = 16,
) -> DataFrame:
    """Perform an 'inner' or 'left' join, salting each key with a hash of `spread_by`."""
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast.
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def adaptive_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, size: str, spread_by: str
) -> DataFrame:
    """Perform an 'inner' or 'left' join, salting each key in proportion to its row count.

    `lookup` has one row per key, with that count in the `size` column. It is read twice, so it
    should be materialized. Only the `MAX_HOT_KEYS` largest keys are broadcast and salted; any other
    key has at most 1 / `MAX_HOT_KEYS` of the rows. Null keys never match but are also salted.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_needed = least(ceil(col(size) / ROWS_PER_SALT), lit(num_partitions))
    top_keys = (
        lookup.filter(salts_needed > 1).orderBy(desc(size), key).limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(top_keys.select(key, salts_needed.alias("_salts")))
    num_salts = coalesce("_salts", when(col(key).isNull(), num_partitions).otherwise(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")

    salted = with_salt(df, pmod(xxhash64(spread_by), num_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def join_meters(
    df: DataFrame, meters: DataFrame, how: str, spread_by: str, count: int | None = None
) -> DataFrame:
    """Join `meters` on `meter_id`, using a broadcast join if small and a salted join otherwise."""
    if _is_broadcastable(meters, count):
        return df.join(broadcast(meters), "meter_id", how)
    return salted_join(df, meters, "meter_id", how, spread_by)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return a materialized lookup of keys with over `threshold` rows, or None if there are none."""
    skewed_keys, metrics = materialize_with_metrics(
        df.groupBy(*keys).count().filter(col("count") > threshold).select(*keys),
        count=F.count("*"),
    )
    return (
        broadcast_if_small(skewed_keys, metrics["count"]) if metrics["count"] else None
    )


def _is_broadcastable(df: DataFrame, count: int | None) -> bool:
    """Check the row count against the broadcast limit, stopping early to avoid a full scan."""
    if count is None:
        return df.offset(MAX_BROADCAST_ROWS).isEmpty()
    return count <= MAX_BROADCAST_ROWS
