"""Jobs that run data quality and assignment log checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.operators import assignment_checks, quality
from liftboard.plans.models import lineage
from liftboard.settings import LOAD_SCHEDULE, LoadSchedule
from liftboard.sources.inputs import Sources
from liftboard.sources.schemas import create_local_dataframe, build_schema
from liftboard.sources.warehouse import ReportSpec, Warehouse

# The primary key of each tested table must be unique and not null.
PRIMARY_KEYS = {
    "raw_events": "event_id",
    "experiment_assignments": "assignment_id",
    "stg_autoparts_events": "event_id",
    "stg_realty_events": "event_id",
    "mart_ab_test": "analysis_id",
}
EXTRA_NOT_NULL_COLUMNS = {"raw_events": ("category", "device_type", "os", "region")}
CATEGORICAL_COLUMNS = (
    "section",
    "event_type",
    "user_type",
    "is_registered",
    "category",
    "device_type",
    "os",
    "region",
)


def _union_failures(failures_by_table: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in failures_by_table.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _summarize_failures(
    test_name: str, columns: dict[str, tuple[str, ...]], failures: DataFrame
) -> DataFrame:
    """Return one summary row per tested column, including columns with no failures."""
    key_schema = build_schema("table_name", "column_name")
    tested_columns = [
        {"table_name": table, "column_name": name}
        for table, names in columns.items()
        for name in names
    ]
    failure_counts = failures.groupBy(key_schema.names).count()
    return (
        create_local_dataframe(failures.sparkSession, tested_columns, key_schema)
        .join(failure_counts, key_schema.names, "left")
        .selectExpr(
            *key_schema.names,
            f"'{test_name}' AS test_name",
            "coalesce(count, 0) AS n_failures",
            "count IS NULL AS passed",
        )
    )


def model_tests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run uniqueness and not-null tests on sources and models; store the failures and return one row per test.

    Existing models are tested as stored. Models missing from the warehouse are built first.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    models = (*lineage.STAGING_MODELS, lineage.AB_TEST)
    lineage.build(
        sources,
        warehouse,
        *(model for model in models if not warehouse.table(model.table).exists),
    )
    table_dfs = {spec.name: sources.read(spec.name) for spec in lineage.RAW_TABLES}
    table_dfs |= {model.table.name: warehouse.read(model.table) for model in models}
    required_columns = {
        table: (key, *EXTRA_NOT_NULL_COLUMNS.get(table, ()))
        for table, key in PRIMARY_KEYS.items()
    }

    duplicates = _union_failures(
        {
            table: quality.find_duplicate_values(table_dfs[table], key)
            for table, key in PRIMARY_KEYS.items()
        }
    )
    null_rows = _union_failures(
        {
            table: quality.find_null_rows(table_dfs[table], columns)
            for table, columns in required_columns.items()
        }
    )
    duplicates, null_rows = warehouse.store_reports(
        ReportSpec(
            "failed_unique", "Key values found in more than one row", duplicates
        ),
        ReportSpec("failed_not_null", "Rows that lack a required value", null_rows),
    )
    uniqueness_results = _summarize_failures(
        "unique", {table: (key,) for table, key in PRIMARY_KEYS.items()}, duplicates
    )
    return uniqueness_results.unionByName(
        _summarize_failures("not_null", required_columns, null_rows)
    )


def event_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the events per load that violate the documented accepted values and identity rules."""
    return quality.count_rule_violations(Sources(spark, source).events)


def event_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the values of each categorical event column, most frequent first, to surface misspellings and nulls."""
    return quality.value_counts(Sources(spark, source).events, CATEGORICAL_COLUMNS)


def late_arrival_report(
    spark: SparkSession, source: str, schedule: LoadSchedule = LOAD_SCHEDULE
) -> DataFrame:
    """Report each day's completeness at its scheduled load time, to size the lookback window for mart refreshes."""
    return quality.count_late_arrivals(Sources(spark, source).events, schedule)


def heavy_cookies(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy-hitter cookies, such as crawlers, that produce at least 0.2% of a section's events."""
    return quality.heavy_cookies(Sources(spark, source).events)


def crawler_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report the weekly share of traffic from heavy-hitter cookies and the conversion rates excluding them."""
    return quality.crawler_impact(Sources(spark, source).events)


def assignment_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the units in each experiment with duplicate, conflicting or mistimed assignments, or with no events."""
    sources = Sources(spark, source)
    return assignment_checks.audit_assignment_log(
        sources.assignments, sources.events, sources.experiments
    )


def experiment_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Check that arm assignments are independent across experiments that share users."""
    return assignment_checks.overlap_tests(Sources(spark, source).assignments)
