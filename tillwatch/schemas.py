"""Schema definitions for the input tables and the stored transaction layers."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a nullable schema from ``base`` and ``columns``, retyping existing columns in place."""
    column_types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The ten fields of the transaction feed, in CSV column order.
FEED_SCHEMA = schema(
    transaction_id=STRING,
    txn_timestamp=STRING,
    customer_id=STRING,
    account_from=STRING,
    account_to=STRING,
    amount=DOUBLE,
    transaction_type=STRING,
    channel=STRING,
    status=STRING,
    city=STRING,
)
RAW_SCHEMA = schema(FEED_SCHEMA, landed_at=TIMESTAMP)

CLEAN_SCHEMA = schema(
    FEED_SCHEMA, txn_timestamp=TIMESTAMP, transaction_date=DATE, transaction_hour=INT
)
FLAGGED_SCHEMA = schema(CLEAN_SCHEMA, is_flagged=BOOLEAN, flag_reason=STRING)
CURRENT_SCHEMA = schema(CLEAN_SCHEMA, landed_at=TIMESTAMP)

# The stored layers also record when each row was cleaned.
STORED_CLEAN_SCHEMA = schema(CLEAN_SCHEMA, processed_at=TIMESTAMP)
STORED_FLAGGED_SCHEMA = schema(FLAGGED_SCHEMA, processed_at=TIMESTAMP)

FILE_ARCHIVE_SCHEMA = schema(file_path=STRING, csv_text=STRING)

CUSTOMER_SCHEMA = schema(
    customer_id=STRING,
    full_name=STRING,
    age=INT,
    city=STRING,
    account_tier=STRING,
    join_date=DATE,
    is_active=BOOLEAN,
)
CUSTOMER_UPDATE_SCHEMA = schema(
    CUSTOMER_SCHEMA, update_id=BIGINT, changed_at=TIMESTAMP, is_deleted=BOOLEAN
)

ACCOUNT_SCHEMA = schema(
    account_id=STRING,
    customer_id=STRING,
    account_type=STRING,
    currency=STRING,
    opened_date=DATE,
)

REVIEW_SCHEMA = schema(
    review_id=BIGINT, transaction_id=STRING, reviewed_at=TIMESTAMP, is_fraud=BOOLEAN
)

HOLIDAY_SCHEMA = schema(holiday_date=DATE, holiday_name=STRING)
