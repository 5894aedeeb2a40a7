"""Order line schemas for each pipeline stage, from raw export to prepared dataset."""

# Raw export columns, in file order. IDs are strings because they exceed double precision and may be malformed.
RAW_TYPES = {
    "event_time": "string",
    "order_id": "string",
    "product_id": "string",
    "category_id": "string",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "string",
}
RAW_COLUMNS = tuple(RAW_TYPES)
RAW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_TYPES.items())

# Composite key of an order line, as raw strings. After event_time is parsed, raw_time holds the original string.
RAW_KEY = ("event_time", "order_id", "product_id", "user_id")
LINE_KEY = ("raw_time", "order_id", "product_id", "user_id")

# Null handling: required columns, and default values for optional ones.
REQUIRED_COLUMNS = ("price", "user_id")
UNKNOWN = "unknown"
DEFAULTS = {"brand": UNKNOWN, "category_code": UNKNOWN, "category_id": "0"}

# Columns of a clean order line.
CLEAN_TYPES = {
    "user_id": "string",
    "order_id": "string",
    "product_id": "string",
    "event_time": "timestamp",
    "date": "date",
    "year_month": "string",
    "brand": "string",
    "category": "string",
    "category_level1": "string",
    "price": "double",
    "quantity": "int",
    "total_amount": "double",
}
CLEAN_COLUMNS = tuple(CLEAN_TYPES)
CLEAN_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CLEAN_TYPES.items()
)
# Columns that identify a clean order line in reports.
LINE_ID_COLUMNS = ("user_id", "order_id", "product_id", "event_time")

# Categorical columns to index, and the inputs to the feature vector.
LABEL_COLUMNS = ("brand", "category")
MEASURE_COLUMNS = ("price", "total_amount", "quantity")
FEATURE_COLUMNS = ("price", "total_amount", "quantity", "brand_idx", "category_idx")

# Columns of the prepared dataset, in stored order.
PREPARED_COLUMNS = (
    "user_id",
    "order_id",
    "product_id",
    "event_time",
    "date",
    "year_month",
    "brand",
    "brand_idx",
    "category",
    "category_level1",
    "category_idx",
    "price",
    "quantity",
    "total_amount",
    "features_scaled",
)
