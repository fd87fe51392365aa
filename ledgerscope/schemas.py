"""Table schemas and allowed values."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
VOLUME = DecimalType(28, 2)

# Valid transaction types in a feed.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")


class RawField(NamedTuple):
    """A field of a raw input record."""

    header: str
    ledger_name: str
    data_type: DataType

    @property
    def name(self) -> str:
        """The field's column name in a parsed feed."""
        return self.header.lower()


# Input fields in their default order: CSV header, ledger column name, parsed type.
RAW_FIELDS = (
    RawField("step", "step", INT),
    RawField("type", "type", STRING),
    RawField("amount", "amount", DOUBLE),
    RawField("nameOrig", "name_orig", STRING),
    RawField("oldbalanceOrg", "balance_orig_before", DOUBLE),
    RawField("newbalanceOrig", "balance_orig_after", DOUBLE),
    RawField("nameDest", "name_dest", STRING),
    RawField("oldbalanceDest", "balance_dest_before", DOUBLE),
    RawField("newbalanceDest", "balance_dest_after", DOUBLE),
    RawField("isFraud", "is_fraud", INT),
    RawField("isFlaggedFraud", "is_flagged_fraud", INT),
)
RAW_COLUMNS = tuple(field.name for field in RAW_FIELDS)
FIELD_COLUMNS = tuple(field.ledger_name for field in RAW_FIELDS)
ENRICHED_COLUMNS = (*FIELD_COLUMNS, "balance_delta", "risk_tier", "loaded_at")


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED = table_schema(
    record_id=LONG,
    batch_id=LONG,
    **{field.name: field.data_type for field in RAW_FIELDS}
)

REJECTED_RECORDS = StructType(FEED.fields + table_schema(reject_reason=STRING).fields)

FEED_LINES = table_schema(file_id=LONG, line_no=LONG, line_text=STRING)

LEDGER = table_schema(
    id=LONG,
    step=INT,
    type=STRING,
    amount=MONEY,
    name_orig=STRING,
    balance_orig_before=MONEY,
    balance_orig_after=MONEY,
    name_dest=STRING,
    balance_dest_before=MONEY,
    balance_dest_after=MONEY,
    is_fraud=BOOLEAN,
    is_flagged_fraud=BOOLEAN,
    loaded_at=TIMESTAMP,
)
LEDGER_COLUMNS = tuple(LEDGER.names)
BALANCE_COLUMNS = (
    "balance_orig_before",
    "balance_orig_after",
    "balance_dest_before",
    "balance_dest_after",
)
MONEY_COLUMNS = ("amount", *BALANCE_COLUMNS, "balance_delta")
FLAG_COLUMNS = ("is_fraud", "is_flagged_fraud")

# Constraints on the stored table: NOT NULL columns and maximum string lengths.
REQUIRED_COLUMNS = ("step", "type", "amount", "name_orig", "name_dest", *FLAG_COLUMNS)
MAX_LENGTHS = {"type": 20, "name_orig": 50, "name_dest": 50}

# Stored transactions add the columns derived at load time and lineage (source batch and record).
STORED_TRANSACTIONS = StructType(
    LEDGER.fields
    + table_schema(
        balance_delta=MONEY, risk_tier=STRING, batch_id=LONG, record_id=LONG
    ).fields
)

CHANGES = table_schema(
    change_id=LONG,
    txn_id=LONG,
    operation=STRING,
    new_type=STRING,
    new_amount=MONEY,
    new_is_fraud=BOOLEAN,
    new_is_flagged_fraud=BOOLEAN,
    requested_at=TIMESTAMP,
    requested_by=STRING,
)

AUDIT_ENTRIES = table_schema(
    audit_id=LONG,
    table_name=STRING,
    operation=STRING,
    old_data=STRING,
    new_data=STRING,
    changed_at=TIMESTAMP,
    changed_by=STRING,
)

# Stored audit entries also reference their transaction and the originating change request, if any.
STORED_AUDIT_ENTRIES = StructType(
    AUDIT_ENTRIES.fields + table_schema(txn_id=LONG, change_id=LONG).fields
)

SCORE_REQUESTS = table_schema(
    request_id=LONG, account_id=STRING, requested_at=TIMESTAMP
)
