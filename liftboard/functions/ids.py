"""User identity resolution, plus deterministic ids and hashes derived from keys so that reruns are reproducible."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftboard.vocabulary import NIL_UUID, TRACKABLE_USER_TYPES


def sentinel_to_null(col_name: str) -> Column:
    """Replace the ``NIL_UUID`` sentinel in an id column with null."""
    return F.expr(f"nullif({col_name}, '{NIL_UUID}')")


def null_to_sentinel(id_col: Column) -> Column:
    """Replace null with the ``NIL_UUID`` sentinel. Inverse of :func:`sentinel_to_null`."""
    return F.coalesce(id_col, F.lit(NIL_UUID))


def analysis_id() -> Column:
    """Return ``user_id``, falling back to ``cookie_id``. Anonymous visitors all share the ``NIL_UUID`` sentinel."""
    return F.coalesce(sentinel_to_null("user_id"), F.col("cookie_id"))


def nullable_analysis_id() -> Column:
    """Like :func:`analysis_id`, but return null for rows that have neither id."""
    return F.coalesce(sentinel_to_null("user_id"), sentinel_to_null("cookie_id"))


def is_trackable() -> Column:
    return F.col("user_type").isin(*TRACKABLE_USER_TYPES)


def tracked_user_id() -> Column:
    """Return the id used for audience metrics, or null if the event has no trackable user."""
    return F.when(is_trackable(), nullable_analysis_id())


def experiment_hash() -> Column:
    """Hash ``experiment_id`` to an integer that is always a safe partition value. Collisions are harmless."""
    return F.hash("experiment_id")


def composite_key(*parts: Column) -> Column:
    """Concatenate string columns with length prefixes, so distinct keys never collide whatever they contain."""
    return F.concat_ws(
        ":", *(token for part in parts for token in (F.length(part), part))
    )


def md5_uint32(text: Column) -> Column:
    """Hash a string to a uniform integer in [0, 2**32 - 1], reproducible in any system that supports MD5."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def stable_uuid(*parts: Column) -> Column:
    """Return a deterministic UUID-formatted id derived only from the key columns."""
    return F.regexp_replace(
        F.md5(composite_key(*parts)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
