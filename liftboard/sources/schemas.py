"""Types and descriptions of all stored columns, and the input table schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

_TEXT = StringType()
_INT = IntegerType()
_COUNT = LongType()
_RATE = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()

_COLUMN_DEFINITIONS: dict[str, tuple[DataType, str]] = {
    # Events
    "event_id": (_TEXT, "The event; repeats when it is delivered again"),
    "event_timestamp": (_TIME, "When the event happened, UTC"),
    "section": (_TEXT, "Part of the site: autoparts or realty"),
    "event_type": (
        _TEXT,
        "What the visitor did, such as page_view, listing_click or contact_seller",
    ),
    "user_type": (
        _TEXT,
        "How the visitor is recognised: registered, cookie or anonymous",
    ),
    "is_registered": (_INT, "1 for a registered visitor, else 0"),
    "user_id": (_TEXT, "The account; all-zero unless signed in"),
    "cookie_id": (_TEXT, "The browser; all-zero for anonymous visitors"),
    "fingerprint_id": (_TEXT, "The device; all-zero for anonymous visitors"),
    "session_id": (_TEXT, "The visit, as the tracker supplies it"),
    "category": (_TEXT, "Category of the adverts shown"),
    "listing_id": (_TEXT, "The advert; all-zero for views, searches and filters"),
    "device_type": (_TEXT, "desktop or mobile"),
    "os": (_TEXT, "Operating system of the device"),
    "region": (_TEXT, "Where the visitor is"),
    # Ingestion metadata
    "load_batch": (_INT, "Number of the load"),
    "first_batch": (_INT, "First load that contributed to the row"),
    "last_batch": (_INT, "Last load that contributed to the row"),
    "refreshed_batch": (_INT, "Last load that brought events of this date"),
    "n_rows": (_COUNT, "Rows that the load appended"),
    "n_rows_total": (_COUNT, "Rows stored after the load"),
    "n_deliveries": (_COUNT, "Times the event was delivered"),
    "layer_no": (
        _INT,
        "Layer of changes that holds the row; later loads lie in higher layers",
    ),
    "event_week": (_DATE, "Monday of the week of the event, UTC"),
    "active_dates": (ArrayType(_DATE), "Days with a visit, in order"),
    "line_id": (_COUNT, "The line of the collector's output"),
    "file_name": (_TEXT, "The collector file that held the line"),
    "received_at": (_TIME, "When the line arrived, UTC"),
    "payload": (_TEXT, "The line as it was received"),
    "reason": (_TEXT, "Why the row was set aside"),
    "table_name": (_TEXT, "The table under test"),
    "column_name": (_TEXT, "The column under test"),
    # Visitors and sessions
    "visitor_no": (_COUNT, "The row of the visitor pool"),
    "analysis_id": (_TEXT, "The user: the account if there is one, else the cookie"),
    "publish_listing_id": (_TEXT, "The advert published in the session"),
    "started_at": (_TIME, "First event of the session, UTC"),
    "ended_at": (_TIME, "Last event of the session, UTC"),
    "had_click": (_FLAG, "Whether an advert was opened"),
    "had_contact": (_FLAG, "Whether a seller was contacted"),
    "had_favorite": (_FLAG, "Whether an advert was saved"),
    "had_search": (_FLAG, "Whether text search was used"),
    "had_filter": (_FLAG, "Whether a filter was applied"),
    "had_publish": (_FLAG, "Whether an advert was published"),
    "click_event_id": (_TEXT, "The click"),
    "clicked_at": (_TIME, "Time of the click, UTC"),
    "contact_event_id": (_TEXT, "The contact"),
    "contacted_at": (_TIME, "Time of the contact, UTC"),
    # Experiments
    "assignment_id": (_TEXT, "The entry of the assignment log"),
    "experiment_id": (_TEXT, "The experiment"),
    "experiment_hash": (
        _INT,
        "Hash of experiment_id, by which a merge leaves other experiments alone",
    ),
    "experiment_name": (_TEXT, "What the team calls the experiment"),
    "experiment_group": (_TEXT, "The arm: control or treatment; none if not assigned"),
    "assigned_at": (_TIME, "First exposure to the experiment, UTC"),
    "conflicting": (_FLAG, "Whether the log names both arms for the user"),
    "starts_at": (_TIME, "First instant of the test, UTC"),
    "ends_at": (_TIME, "Last instant of the test, UTC"),
    "mde_relative": (_RATE, "Smallest relative lift worth shipping; 0.05 is 5%"),
    "window_id": (_COUNT, "The candidate test period"),
    "start_date": (_DATE, "First day of the period"),
    "end_date": (_DATE, "Day after the period"),
    "n_units": (_COUNT, "Users in the arm"),
    "n_clickers": (_COUNT, "Users who opened an advert"),
    "n_contacting_clickers": (
        _COUNT,
        "Users who opened an advert and contacted a seller",
    ),
    # Saved dashboard views
    "filter_id": (_COUNT, "The saved view"),
    "grain": (_TEXT, "day, week or month"),
    "date_from": (_DATE, "First day shown; null for no limit"),
    "date_to": (_DATE, "Last day shown; null for no limit"),
    "categories": (ArrayType(_TEXT), "Categories shown; null or empty for all"),
    "regions": (ArrayType(_TEXT), "Regions shown; null or empty for all"),
    # Traffic
    "event_date": (_DATE, "Day of the events, UTC"),
    "hour_start": (_TIME, "Start of the hour, UTC"),
    "day_of_week": (_INT, "Monday is 1, Sunday is 7"),
    "is_weekend": (_INT, "1 on Saturday and Sunday, else 0"),
    "n_unique_users": (
        _COUNT,
        "Distinct users of this row; cannot be added across rows",
    ),
    "n_events": (_COUNT, "Events of any type"),
    "n_page_views": (_COUNT, "Pages viewed"),
    "n_clicks": (_COUNT, "Adverts opened"),
    "n_listing_clicks": (_COUNT, "Adverts opened"),
    "n_contacts": (_COUNT, "Contacts with a seller"),
    "n_favorites": (_COUNT, "Adverts saved"),
    "n_searches": (_COUNT, "Text searches"),
    "n_filters": (_COUNT, "Filters applied"),
    "n_publishes": (_COUNT, "Adverts published"),
    "ctr": (_RATE, "Conversion into clicks"),
    "contact_rate": (_RATE, "Conversion from clicks into contacts"),
    "user_sketch": (
        BinaryType(),
        "HyperLogLog sketch of the users; can be combined across rows",
    ),
    # Cohorts
    "cohort_date": (_DATE, "Day of the first known visit"),
    "days_since_cohort": (_INT, "Calendar days since the first visit"),
    "n_active_users": (_COUNT, "Users of the cohort who came on exactly that day"),
    "cohort_size": (_COUNT, "All users of the cohort"),
    "retention_rate": (_RATE, "n_active_users / cohort_size"),
    "last_active_date": (_DATE, "Day of the latest visit"),
    "n_active_days": (_INT, "Days with a visit"),
    "returned_d7": (
        _FLAG,
        "Whether the user came exactly 7 days after the first visit",
    ),
    "returned_d30": (
        _FLAG,
        "Whether the user came exactly 30 days after the first visit",
    ),
}


def build_schema(*names: str, **type_overrides: DataType) -> StructType:
    """Build a schema from the named columns and their comments. Keyword arguments override the default types."""
    fields = []
    for name in names:
        default_type, comment = _COLUMN_DEFINITIONS[name]
        fields.append(
            StructField(
                name,
                type_overrides.get(name, default_type),
                metadata={"comment": comment},
            )
        )
    return StructType(fields)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and avoids Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


EVENT_COLUMNS = (
    "event_id",
    "event_timestamp",
    "section",
    "event_type",
    "user_type",
    "is_registered",
    "user_id",
    "cookie_id",
    "fingerprint_id",
    "session_id",
    "category",
    "listing_id",
    "device_type",
    "os",
    "region",
)
STAGED_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "section")
EVENT_ID_COLUMNS = tuple(name for name in EVENT_COLUMNS if name.endswith("_id"))
# Dashboard dimensions and the user attributes of experiment units.
DIMENSIONS = ("category", "region", "device_type", "user_type")
ATTRIBUTES = ("is_registered", "user_type", "device_type", "os", "region")
ASSIGNMENT_COLUMNS = (
    "assignment_id",
    "experiment_id",
    "user_id",
    "cookie_id",
    "experiment_group",
    "assigned_at",
)
_VISITOR_COLUMNS = (
    "user_type",
    "is_registered",
    "user_id",
    "cookie_id",
    "fingerprint_id",
    "device_type",
    "os",
    "region",
)

SOURCE_SCHEMAS = {
    "raw_events": build_schema(*EVENT_COLUMNS, "load_batch"),
    "experiment_assignments": build_schema(*ASSIGNMENT_COLUMNS),
    "visitors": build_schema("visitor_no", *_VISITOR_COLUMNS),
    "pending_sessions": build_schema(
        "session_id",
        "event_timestamp",
        "section",
        *_VISITOR_COLUMNS,
        "category",
        "listing_id",
        "had_click",
        "had_contact",
        "had_favorite",
        "had_search",
        "had_filter",
        "had_publish",
        "publish_listing_id",
    ),
    "collector_lines": build_schema("line_id", "file_name", "received_at", "payload"),
    "experiments": build_schema(
        "experiment_id",
        "experiment_name",
        "section",
        "starts_at",
        "ends_at",
        "mde_relative",
    ),
    "test_windows": build_schema("window_id", "section", "start_date", "end_date"),
    "dashboard_filters": build_schema(
        "filter_id",
        "grain",
        "date_from",
        "date_to",
        "categories",
        "regions",
        "device_type",
        "user_type",
    ),
}
