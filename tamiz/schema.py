"""Column names, types and placeholder values for the sales data.

Column names and reason codes are in Spanish because downstream consumers depend on them.
"""

from collections.abc import Mapping

SALES = "ventas"
QUARANTINE = "ventas_rejected"
RUN_LOG = "etl_log"

ROW_ORDER = "row_order"
PERIOD = "periodo"
REASON = "rejection_reason"
EXTRAS = "extras"

# The nine sale fields and their data types in the sales table.
STORED_TYPES = {
    "fecha": "date",
    "producto": "string",
    "categoria": "string",
    "cantidad": "int",
    "precio_unitario": "decimal(10,2)",
    "total": "decimal(12,2)",
    "cliente_id": "string",
    "region": "string",
    "vendedor": "string",
}
SALE_FIELDS = tuple(STORED_TYPES)
NUMBER_FIELDS = ("cantidad", "precio_unitario", "total")

# Maximum string lengths, in code points, that the sales table accepts.
TEXT_LIMITS = {
    "producto": 100,
    "categoria": 50,
    "cliente_id": 20,
    "region": 50,
    "vendedor": 100,
}
TEXT_FIELDS = tuple(TEXT_LIMITS)

# The total is optional in a feed because it is always recomputed.
FEED_FIELDS = tuple(name for name in SALE_FIELDS if name != "total")

# Deduplication key: records that match on these fields are the same sale.
SALE_KEY = ("fecha", "producto", "cantidad", "precio_unitario", "cliente_id")

# Default values for an unknown customer or seller. All other fields are non-nullable.
UNKNOWN_CUSTOMER = "CLI-00000"
UNKNOWN_SELLER = "Sin asignar"
DEFAULTS = {"cliente_id": UNKNOWN_CUSTOMER, "vendedor": UNKNOWN_SELLER}
NOT_NULL_FIELDS = tuple(name for name in SALE_FIELDS if name not in DEFAULTS)

# Sentinel value that legacy loads wrote for null strings.
NULL_PLACEHOLDER = "nan"

REVENUE_TYPE = "decimal(22,2)"

RAW_COLUMNS = {
    ROW_ORDER: "bigint",
    "received_at": "timestamp",
    **dict.fromkeys(SALE_FIELDS, "string"),
}
SALES_COLUMNS = {
    "id": "bigint",
    **STORED_TYPES,
    "created_at": "timestamp",
    "updated_at": "timestamp",
}
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "venta_id": "bigint",
    "op": "string",
    "changed_at": "timestamp",
    **STORED_TYPES,
}
QUARANTINE_COLUMNS = {
    "id": "bigint",
    "execution_id": "string",
    "raw_data": "string",
    REASON: "string",
    "rejected_at": "timestamp",
}
LOG_COLUMNS = {
    "id": "bigint",
    "execution_id": "string",
    "stage": "string",
    "status": "string",
    "records_processed": "bigint",
    "records_rejected": "bigint",
    "error_message": "string",
    "started_at": "timestamp",
    "completed_at": "timestamp",
    "duration_seconds": "decimal(10,3)",
}
CORE_COLUMNS = {
    SALES: SALES_COLUMNS,
    QUARANTINE: QUARANTINE_COLUMNS,
    RUN_LOG: LOG_COLUMNS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
