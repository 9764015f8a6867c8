"""Identity resolution: mask ids by user type and map changing cookies to a single person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.functions.ids import is_trackable, null_to_sentinel, sentinel_to_null
from liftboard.operators.components import connected_components
from liftboard.operators.skew import find_hot_keys, salted_join
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import ARMS, CONTROL, NIL_UUID, REGISTERED, TREATMENT

# A fingerprint shared by more cookies than this indicates a common device model rather than one person.
MAX_COOKIES_PER_FINGERPRINT = 10

_ID_COLUMNS = ("user_id", "cookie_id", "fingerprint_id")


def mask_ids(visitors: DataFrame) -> DataFrame:
    """Mask ids that are not allowed for the visitor's user type, so that stale values cannot identify anyone."""
    registered = F.col("user_type") == REGISTERED
    trackable = is_trackable()
    allow_conditions = {
        "user_id": registered,
        "cookie_id": trackable,
        "fingerprint_id": trackable,
    }
    return visitors.select(
        "visitor_no",
        "user_type",
        registered.cast("int").alias("is_registered"),
        trackable.alias("is_trackable"),
        *(
            null_to_sentinel(F.when(is_allowed, F.col(name))).alias(name)
            for name, is_allowed in allow_conditions.items()
        ),
    )


def resolve_by_fingerprint(events: DataFrame) -> DataFrame:
    """Resolve each id combination to its user id, else the fingerprint's minimum cookie id, else its own cookie id."""
    event_counts = materialize(
        events.groupBy(*_ID_COLUMNS).agg(F.count("*").alias("n_events"))
    )
    id_combinations = event_counts.withColumn(
        "device", sentinel_to_null("fingerprint_id")
    )
    devices = id_combinations.groupBy("device").agg(
        F.min(sentinel_to_null("cookie_id")).alias("device_cookie")
    )
    hot_keys = find_hot_keys(id_combinations, ["device"])
    resolved_id = F.coalesce(
        sentinel_to_null("user_id"), "device_cookie", "cookie_id"
    ).alias("resolved_id")
    return salted_join(
        id_combinations, devices, ["device"], _ID_COLUMNS, hot_keys
    ).select(*_ID_COLUMNS, resolved_id, "n_events")


def _build_cookie_edges(
    browsers: DataFrame, max_cookies_per_fingerprint: int
) -> DataFrame:
    """Link the cookies of each account and fingerprint to their minimum cookie id, as a star instead of a clique."""
    link_keys = ["link_id", "is_account"]
    links = browsers.selectExpr(
        "cookie_id",
        "stack(2, true, user_id, false, fingerprint_id) AS (is_account, link_id)",
    ).filter(F.col("link_id") != NIL_UUID)
    hot_keys = find_hot_keys(links, link_keys)
    links = links.distinct()
    hub_cookies = (
        links.groupBy(*link_keys)
        .agg(F.min("cookie_id").alias("centre"), F.count("*").alias("n_cookies"))
        .filter(
            f"n_cookies > 1 AND (is_account OR n_cookies <= {max_cookies_per_fingerprint})"
        )
    )
    edges = salted_join(links, hub_cookies, link_keys, ["cookie_id"], hot_keys, "inner")
    return edges.selectExpr("centre AS a", "cookie_id AS b")


def resolve_person_ids(
    events: DataFrame, max_cookies_per_fingerprint: int = MAX_COOKIES_PER_FINGERPRINT
) -> DataFrame:
    """Map each cookie to a person: a connected component of cookies linked by shared accounts or fingerprints.

    ``person_id`` is the minimum cookie id in the component.
    """
    browsers = materialize(
        events.filter(F.col("cookie_id") != NIL_UUID).select(*_ID_COLUMNS).distinct()
    )
    components = connected_components(
        _build_cookie_edges(browsers, max_cookies_per_fingerprint)
    )
    persons = components.groupBy("label").agg(
        F.min("node").alias("person_id"), F.count("*").alias("n_cookies")
    )
    members = salted_join(
        components, persons, ["label"], ["node"], find_hot_keys(components, ["label"])
    )
    cookies = browsers.select("cookie_id").distinct()
    return cookies.join(
        members.withColumnRenamed("node", "cookie_id"), "cookie_id", "left"
    ).selectExpr(
        "cookie_id",
        "coalesce(person_id, cookie_id) AS person_id",
        "coalesce(n_cookies, 1) AS n_cookies",
    )


def find_cross_arm_people(
    assignments: DataFrame, cookie_person_map: DataFrame
) -> DataFrame:
    """Count people with cookies assigned to both arms, per experiment. They dilute the measured effect."""
    arm = F.col("experiment_group")
    cookies = (
        assignments.filter(arm.isin(*ARMS) & (F.col("cookie_id") != NIL_UUID))
        .groupBy("experiment_id", "cookie_id")
        .agg(
            F.bool_or(arm == CONTROL).alias("in_control"),
            F.bool_or(arm == TREATMENT).alias("in_treatment"),
        )
    )
    persons = (
        cookies.join(cookie_person_map, "cookie_id", "left")
        .groupBy("experiment_id", F.coalesce("person_id", "cookie_id"))
        .agg(
            F.expr("count(*) AS n_cookies"),
            F.expr("bool_or(in_control) AND bool_or(in_treatment) AS in_both"),
        )
    )
    return persons.groupBy("experiment_id").agg(
        F.expr("sum(n_cookies) AS n_cookies"),
        F.expr("count(*) AS n_people"),
        F.expr("count_if(n_cookies > 1) AS n_multi_cookie_people"),
        F.expr("count_if(in_both) AS n_cross_arm_people"),
        F.expr("count_if(in_both) / count(*) AS cross_arm_share"),
    )
