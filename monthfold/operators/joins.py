"""Join helpers for compact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.sql import all_of, aliased_expr
from monthfold.spec import FactSpec

BROADCAST_ROWS = 50_000
NUM_SALT_BUCKETS = 1024
# Maximum Bloom filter size, in 64-bit words.
SIEVE_WORDS = 1 << 19


def join_dimension(
    compact: DataFrame, spec: FactSpec, dimension: DataFrame
) -> DataFrame:
    """Left join a dimension with one row per entity, placing its columns between the keys and the arrays.

    An entity has one row per month regardless of event volume, so the join has no hot keys. Dimensions grow
    with the data, so there is no broadcast hint; Spark decides based on the dimension's size.
    """
    attribute_columns = [name for name in dimension.columns if name not in spec.keys]
    value_columns = [name for name in compact.columns if name not in spec.row_keys]
    return compact.join(dimension, list(spec.keys), "left").select(
        *spec.row_keys, *attribute_columns, *value_columns
    )


def full_outer_join_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables with unique keys, using null-safe equality.

    Returns the keys and the structs ``old`` and ``new``. A struct is null if its side has no matching row.
    """
    old = old.select(F.struct("*").alias("old"))
    new = new.select(F.struct("*").alias("new"))
    key_pairs = {key: (F.col("old")[key], F.col("new")[key]) for key in keys}
    joined = old.join(
        new,
        all_of(left.eqNullSafe(right) for left, right in key_pairs.values()),
        "full",
    )
    return joined.select(
        *(F.coalesce(*pair).alias(key) for key, pair in key_pairs.items()), "old", "new"
    )


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table on a potentially skewed join key.

    The lookup, assumed to be narrow, is broadcast if its row count ``lookup_rows`` is small. Otherwise the key is
    salted with a hash of ``spread_by``, and each lookup row is replicated only to the salt buckets its key uses.
    """
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), on, how)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = salted.select(on, "_salt").distinct().join(lookup, on)
    return salted.join(salted_lookup, [on, "_salt"], how).drop("_salt")


def bloom_filter(
    wanted: DataFrame, on: Sequence[str], words: int = SIEVE_WORDS
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter over the ``on`` columns of ``wanted``, returned as a broadcast table and a join condition.

    The table has at most ``words`` rows regardless of input size. A row whose key is in ``wanted`` matches exactly
    one of them. Any other match is a false positive, which becomes more likely as the filter fills.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    word_sql = f"pmod(shiftright({hash_sql}, 12), {words})"
    bits_sql = f"(shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63)))"
    bloom = F.broadcast(
        wanted.groupBy(aliased_expr(word_sql, "_word")).agg(
            aliased_expr(f"bit_or({bits_sql})", "_bits")
        )
    )
    return bloom, F.expr(f"_word = {word_sql} AND ~_bits & {bits_sql} = 0")
