"""Column names and declared schemas of the sale tables.

Schemas are declared, never inferred: inference costs an extra pass over the
data and changes a column's type when one odd value appears.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_PAID_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("transfer_date", T.TimestampNTZType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("old_new", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("paon", T.StringType()),
        T.StructField("saon", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("town_city", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("ppd_category", T.StringType()),
        T.StructField("record_status", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
PRICE_PAID_COLUMNS = [f.name for f in PRICE_PAID_SCHEMA.fields]

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

VALUATION_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("valuation_date", T.DateType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("new_build", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("town_city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ]
)

# Sales of homes with their address, one row per sale.
HOME_SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("transfer_date", T.TimestampNTZType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("paon", T.StringType()),
        T.StructField("saon", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("town_city", T.StringType()),
        T.StructField("county", T.StringType()),
    ]
)

# Header line of a delivered CSV file, and the names we give its nine fields.
FEED_HEADER = "TransactionId,Price,Date,PropertyType,NewBuild,Duration,TownCity,County,Postcode"
FEED_FIELDS = [
    "transaction_id",
    "price",
    "sale_date",
    "property_type",
    "new_build",
    "tenure",
    "town",
    "county",
    "postcode",
]

# A sale is usable for reports and the model only when these are all present.
REQUIRED_COLUMNS = ["price", "property_type", "county", "transfer_date"]

# The four category columns the price model encodes, in feature order.
CATEGORY_COLUMNS = ["property_type", "old_new", "duration", "county"]
# Names of the encoded features, in the order the model sees them.
FEATURE_COLUMNS = [
    "property_type_index",
    "new_build_index",
    "tenure_index",
    "county_index",
    "sale_year",
    "sale_month",
]
