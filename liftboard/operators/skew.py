"""Salted joins for skewed data, where one id, such as a crawler's cookie, accounts for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.operators.bounds import broadcast_if_few, is_below_broadcast_threshold
from liftboard.sources.scratch import materialize

HOT_KEY_ROWS_CONF = "spark.liftboard.hotKeyRows"
SALTS_PER_PARTITION = 8
# Expected sample count for a key exactly at the hot key threshold; gives a relative error of about 7%.
SAMPLED_ROWS_PER_HOT_KEY = 200


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _has_null_key(key_columns: Sequence[Column | str]) -> Column:
    return reduce(or_, map(F.isnull, key_columns))


def find_hot_keys(
    df: DataFrame, *keys: Sequence[Column | str], weight: str | None = None
) -> DataFrame | None:
    """Return the hashes of key values that have too many rows for one task, or None if there are none.

    Each key must list its columns in join order. This triggers a Spark job unless the input is too small for
    skew to matter. For pre-aggregated input, ``weight`` names the row count column. Otherwise counts are
    estimated from a random sample, because exact counts would need an extra shuffle of every id.

    The result only affects how rows are partitioned for a join, never the join output.
    """
    min_rows = max(int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, "100000")), 1)
    if weight is None:
        if is_below_broadcast_threshold(df):
            return None
        min_sampled_rows = min(min_rows, SAMPLED_ROWS_PER_HOT_KEY)
        df = df.sample(min_sampled_rows / min_rows, seed=0)
        min_rows = min_sampled_rows
    key_hashes = F.array(
        *(F.when(~_has_null_key(key), F.xxhash64(*key)) for key in keys)
    )
    hashed_df = df.select(
        F.explode(key_hashes).alias("_hot_hash"),
        (F.col(weight) if weight else F.lit(1)).alias("n"),
    )
    key_counts = hashed_df.dropna().groupBy("_hot_hash").agg(F.sum("n").alias("n"))
    hot_keys = materialize(
        key_counts.filter(F.col("n") >= min_rows).select("_hot_hash")
    )
    n_hot_keys = hot_keys.count()
    return broadcast_if_few(hot_keys, n_hot_keys) if n_hot_keys else None


def _flag_hot_keys(df: DataFrame, on: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    joined_df = df.join(hot_keys, F.xxhash64(*on) == F.col("_hot_hash"), "left")
    return joined_df.withColumn("_hot", F.col("_hot_hash").isNotNull()).drop(
        "_hot_hash"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    hot_keys: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Run a salted left or inner join that is equivalent to ``df.join(lookup_df, on, how)``.

    Rows with a key from :func:`find_hot_keys` are distributed across all tasks, and only the lookup rows for those
    keys are replicated. Rows with a null join key are salted too; they match nothing and need no replication.

    The salt is a hash of ``salt_columns`` and, to separate exact duplicates of a hot row, the input partition
    id. Both are stable across task retries.
    """
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    if hot_keys is None:
        salt = F.when(
            _has_null_key(on), F.pmod(F.hash(*salt_columns), F.lit(n_salts))
        ).otherwise(0)
        salted_df = df.withColumn("_salt", salt)
        salted_lookup_df = lookup_df.withColumn("_salt", F.explode(F.array(F.lit(0))))
    else:
        presalted_df = df.withColumn(
            "_salt",
            F.pmod(F.hash(*salt_columns, F.spark_partition_id()), F.lit(n_salts)),
        )
        salt = F.when(F.col("_hot") | _has_null_key(on), F.col("_salt")).otherwise(0)
        salt_range = F.sequence(
            F.lit(0), F.when(F.col("_hot"), n_salts - 1).otherwise(0)
        )
        salted_df = (
            _flag_hot_keys(presalted_df, on, hot_keys)
            .withColumn("_salt", salt)
            .drop("_hot")
        )
        salted_lookup_df = (
            _flag_hot_keys(lookup_df, on, hot_keys)
            .withColumn("_salt", F.explode(salt_range))
            .drop("_hot")
        )
    return salted_df.join(salted_lookup_df, [*on, "_salt"], how).drop("_salt")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Detect hot keys in ``df`` and run a salted join. ``df`` is read twice, so it should be materialized."""
    return salted_join(df, lookup_df, on, salt_columns, find_hot_keys(df, on), how)
