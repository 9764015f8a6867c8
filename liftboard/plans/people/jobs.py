"""Identity resolution jobs."""

from pyspark.sql import DataFrame, SparkSession

from liftboard.operators import identity
from liftboard.sources.inputs import Sources


def mask_visitor_ids(spark: SparkSession, source: str) -> DataFrame:
    """Mask the IDs that do not apply to a visitor's type, so they cannot be used for identification or enrolment."""
    return identity.mask_ids(Sources(spark, source).read("visitors"))


def fingerprint_identity(spark: SparkSession, source: str) -> DataFrame:
    """Resolve unregistered visitors by device fingerprint to an identity that is stable across cookie resets."""
    return identity.resolve_by_fingerprint(Sources(spark, source).events)


def identity_graph(spark: SparkSession, source: str) -> DataFrame:
    """Resolve cookies to person IDs using connected components over shared accounts and fingerprints."""
    return identity.resolve_person_ids(Sources(spark, source).events)


def cross_arm_people(spark: SparkSession, source: str) -> DataFrame:
    """Count the people assigned to both arms of an experiment, for example after a cookie reset."""
    sources = Sources(spark, source)
    return identity.find_cross_arm_people(
        sources.assignments, identity.resolve_person_ids(sources.events)
    )
