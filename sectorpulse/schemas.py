"""Table schemas for the order system. All timestamps are UTC, stored without a time zone."""

ORDER_LINES = "array<struct<product_id: string, volume: int, price: double>>"
ORDER = f"order_id string, customer_id string, order_lines {ORDER_LINES}, amount double, ordered_at timestamp_ntz"
ORDER_FIELDS = ("order_id", "customer_id", "order_lines", "amount", "ordered_at")
LIVE_ORDER = f"{ORDER}, enqueued_at timestamp_ntz"

CUSTOMER = (
    "customer_id string, company_name string, specialized_industries array<string>"
)
CUSTOMER_FIELDS = ("customer_id", "company_name", "specialized_industries")
PRODUCT = "product_id string, product_name string, price double"
PRODUCT_FIELDS = ("product_id", "product_name", "price")

RAW_CUSTOMER = (
    "record_id bigint, customer_id string, company_name string, specialized_industries string, "
    "source_file string, landed_at timestamp_ntz"
)
RAW_PRODUCT = (
    "record_id bigint, product_id string, product_name string, price string, "
    "source_file string, landed_at timestamp_ntz"
)

LANDED_FILE = "file_path string, landed_at timestamp_ntz, csv_text string"
FILE_LINE = "file_path string, line_no bigint, line_text string"
MESSAGE = (
    "partition_id bigint, offset_no bigint, enqueued_at timestamp_ntz, payload binary"
)
REPAIR = "repair_id bigint, partition_id bigint, offset_no bigint, repaired_at timestamp_ntz, payload binary"
LEDGER_ENTRY = (
    "dataset string, file_path string, status string, record_count bigint, added_count bigint, "
    "duplicate_count bigint, rejected_count bigint"
)
INDUSTRY_VERSION = "customer_id string, version_no int, industries string, valid_from timestamp_ntz, valid_to timestamp_ntz"

# Sort keys that define "first" and "last" for records, raw rows, history lines and messages.
RECORD_POSITION = ("landed_at", "file_path", "record_no")
RAW_POSITION = ("landed_at", "record_id")
LINE_POSITION = ("file_path", "line_no")
MESSAGE_POSITION = ("enqueued_at", "partition_id", "offset_no")
