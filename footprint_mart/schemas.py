"""Schemas and constraints for the three source feeds and the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
QUANTITY = DecimalType(10, 4)

# Defaults used in the warehouse and the dashboard for values missing from the feeds.
DEFAULT_CATEGORY = "Electronics"
DEFAULT_COUNTRY = "US"
UNKNOWN_LOCATION = "Unknown"

# A warehouse's daily energy is allocated across this many products unless a load overrides it.
PRODUCTS_PER_SITE = 5

# Field values that represent null in source CSV files.
MISSING_TOKENS = ("", "NA", "null", "None", "NaN")

# The feeds share no IDs, so the date and names serve as join keys.
SITE_DAY_KEY = ("full_date", "warehouse_name")
PRODUCT_DAY_KEY = (*SITE_DAY_KEY, "product_name")

FACT_GRAIN = ("date_id", "location_id", "product_id")
MEASURES = {
    "units_sold": INT,
    "revenue": MONEY,
    "co2_kg": QUANTITY,
    "energy_kwh": QUANTITY,
    "waste_kg": QUANTITY,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A daily feed definition: its source schema and its date, warehouse and product columns."""

    name: str
    schema: StructType
    date_column: str
    date_pattern: str
    warehouse_column: str
    product_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def grain(self) -> tuple[str, ...]:
        """The unified names of the columns that should uniquely identify a row."""
        return PRODUCT_DAY_KEY if self.product_column else SITE_DAY_KEY

    @property
    def shared_names(self) -> dict[str, str]:
        """A mapping from each source column to its name in the unified feed schema."""
        renames = {
            self.date_column: "date_text",
            self.warehouse_column: "warehouse_name",
            self.product_column: "product_name",
        }
        return {column: renames.get(column, column) for column in self.columns}

    @property
    def archive_schema(self) -> StructType:
        """The source schema plus the arrival timestamp of the row's file."""
        return StructType([*self.schema, StructField("received_at", TIMESTAMP)])


SALES = Feed(
    "sales",
    _schema(
        date=TEXT,
        warehouse_id=BIGINT,
        warehouse_name=TEXT,
        product_id=BIGINT,
        product_name=TEXT,
        units_sold=INT,
        revenue=DOUBLE,
    ),
    date_column="date",
    date_pattern="yyyy-MM-dd",
    warehouse_column="warehouse_name",
    product_column="product_name",
)
ENERGY = Feed(
    "energy",
    _schema(
        report_date=TEXT,
        location=TEXT,
        city=TEXT,
        energy_kwh=DOUBLE,
        solar_pct=DOUBLE,
        notes=TEXT,
    ),
    date_column="report_date",
    date_pattern="d/M/yyyy",
    warehouse_column="location",
)
WASTE = Feed(
    "waste",
    _schema(
        trans_date=TEXT,
        wh_name=TEXT,
        prod_name=TEXT,
        category=TEXT,
        waste_kg=DOUBLE,
        co2_kg=DOUBLE,
    ),
    date_column="trans_date",
    date_pattern="yyyyMMdd",
    warehouse_column="wh_name",
    product_column="prod_name",
)
FEEDS = (SALES, ENERGY, WASTE)

# Superset schema for rows from any feed; columns missing from a feed are null.
UNIFIED_FEED_SCHEMA = _schema(
    **{
        feed.shared_names[column.name]: column.dataType
        for feed in FEEDS
        for column in feed.schema
    }
)


class Feeds(NamedTuple):
    """The DataFrames of the three feeds, in ``FEEDS`` order."""

    sales: DataFrame
    energy: DataFrame
    waste: DataFrame

    def described(self) -> list[tuple[DataFrame, Feed]]:
        """Pair each DataFrame with its ``Feed`` definition."""
        return list(zip(self, FEEDS))


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


DIM_LOCATION = Table(
    "dim_location",
    _schema(
        location_id=BIGINT, warehouse_name=TEXT, city=TEXT, country=TEXT, region=TEXT
    ),
    required=("warehouse_name",),
    max_length={"warehouse_name": 100, "city": 100, "country": 100, "region": 100},
)
DIM_PRODUCT = Table(
    "dim_product",
    _schema(product_id=BIGINT, product_name=TEXT, category=TEXT, subcategory=TEXT),
    required=("product_name",),
    max_length={"product_name": 200, "category": 100, "subcategory": 100},
)
DIM_DATE = Table(
    "dim_date",
    _schema(
        date_id=BIGINT,
        full_date=DATE,
        year=INT,
        month=INT,
        quarter=INT,
        day_of_week=TEXT,
    ),
    required=("full_date",),
    also_unique=("full_date",),
    max_length={"day_of_week": 20},
)
FACT_DAILY = Table(
    "fact_daily",
    _schema(
        fact_id=BIGINT,
        **dict.fromkeys(FACT_GRAIN, BIGINT),
        **MEASURES,
        created_at=TIMESTAMP,
    ),
)
# Fact table partition columns. The month is derived from the fact's date, or null if it is unknown.
FACT_PARTITIONS = _schema(month_start=DATE, date_id=BIGINT)
ETL_LOG = Table(
    "etl_log",
    _schema(
        log_id=BIGINT,
        run_time=TIMESTAMP,
        source=TEXT,
        records_processed=INT,
        records_failed=INT,
        status=TEXT,
        message=TEXT,
    ),
    max_length={"source": 100, "status": 20},
)
DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_PRODUCT)
STAR_TABLES = (FACT_DAILY, *DIMENSIONS)
WAREHOUSE_TABLES = (*STAR_TABLES, ETL_LOG)

# The two values of ``etl_log.status``.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

SITE_LOOKUP = _schema(warehouse_name=TEXT, city=TEXT, region=TEXT)
EMISSION_FACTORS = _schema(category=TEXT, factor=DOUBLE)
LAKE_DOCS = _schema(doc_id=TEXT, feed=TEXT, body=TEXT)
CSV_LINES = _schema(file_name=TEXT, line_no=BIGINT, feed=TEXT, line_text=TEXT)
