"""Explicit schemas for the records that jobs read and exchange. Schema inference is never used."""

# Stock is tracked and orders are placed per shop and product.
SHOP_PRODUCT_KEYS = ["shop_id", "product_id"]

# Every log record starts with a sequence number, which is the only reliable ordering key, and a UTC timestamp.
_LOG_FIELDS = "seq bigint, ts timestamp_ntz"

SALE_REQUESTS = f"{_LOG_FIELDS}, body string"
SALES = f"{_LOG_FIELDS}, id string, shop_id bigint, product_id bigint, quantity int, price double"
TEXT_LINES = f"{_LOG_FIELDS}, line string"
COUNT_CHANGELOG = f"{_LOG_FIELDS}, word string, word_count bigint"
DOCUMENTS = "text string"

# A restock can overflow 32 bits, so order quantities and stock levels are 64-bit. Narrower types are widened on read.
ORDERS = f"{_LOG_FIELDS}, id string, shop_id bigint, product_id bigint, quantity bigint"
STOCK = "id bigint, shop_id bigint, product_id bigint, in_stock bigint, delivery_threshold int"

# One row per applied sale. ``in_stock`` is the opening stock level for its shop and product.
LEDGER = (
    f"{_LOG_FIELDS}, id string, shop_id bigint, product_id bigint, quantity int, "
    "stock_before bigint, stock_after bigint, order_qty bigint, in_stock bigint, delivery_threshold int"
)

STOCK_UPLOAD = "line_no bigint, shop_id string, product_id string, in_stock string, delivery_threshold string"
STOCK_EDITS = (
    "edit_id bigint, ts timestamp_ntz, after_seq bigint, op string, "
    "shop_id bigint, product_id bigint, in_stock int, delivery_threshold int"
)
STOCK_COUNTS = "count_id bigint, counted_at timestamp_ntz, shop_id bigint, product_id bigint, counted_units int"

PRODUCT_QUANTITIES = "array<struct<product_id: bigint, quantity: bigint>>"
BATCHES = (
    f"{_LOG_FIELDS}, id string, shop_id bigint, product_quantities {PRODUCT_QUANTITIES}"
)

# One record per truck batch, regardless of line count. A batch is dispatched at the end of its period.
BATCH_LINES = (
    "array<struct<line_no: bigint, seq: bigint, product_id: bigint, quantity: bigint>>"
)
DISPATCHES = f"batch_id string, shop_id bigint, period_start timestamp_ntz, period_end timestamp_ntz, lines {BATCH_LINES}"

FRAMES = "seq bigint, topic string, ts timestamp_ntz, record_key string, frame binary"
WRITER_SCHEMAS = (
    "schema_id bigint, topic string, schema_version int, schema_json string"
)

REJECTED_REQUESTS = f"{_LOG_FIELDS}, reason string, body string"
UNMATCHED_SALES = f"{SALES}, stock_rows bigint, reason string"
BAD_FRAMES = f"{FRAMES}, reason string"

# Default values for unset fields of an order or a batch.
DEFAULT_ID = "id"
DEFAULT_SHOP_ID = -1
