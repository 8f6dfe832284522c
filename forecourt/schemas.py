"""Explicit schemas and key columns for the stored tables.

Schema inference is never used, because it would parse a model name such as ``009`` as a number.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING_TYPE = StringType()
DOUBLE_TYPE = DoubleType()
DOUBLE_ARRAY_TYPE = ArrayType(DOUBLE_TYPE)
LONG_TYPE = LongType()
BOOLEAN_TYPE = BooleanType()
DATE_TYPE = DateType()
TIMESTAMP_NTZ_TYPE = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SEGMENT_KEY = ("make", "model")
LISTING_KEY = ("page_id", "download_date")
RAW_KEY = ("page_id", "ingested_at")
FETCH_KEY = ("page_id", "request_end_ts")

# Fields on a listing page: seven labelled fields, then ten unlabelled attributes in this order.
LABELLED_FIELDS = (
    "dealer",
    "county",
    "vehicle",
    "vehicle_year",
    "mileage",
    "last_updated",
    "price",
)
ATTRIBUTE_SLOTS = (
    "transmission",
    "engine",
    "body",
    "fuel",
    "doors",
    "mpg",
    "owners",
    "color",
    "tax",
    "nct",
)
PAGE_FIELDS = LABELLED_FIELDS + ATTRIBUTE_SLOTS

# Tunable tree hyperparameters and their column names in the grid search results.
TREE_PARAMETERS = (
    "ccp_alpha",
    "max_depth",
    "max_features",
    "max_leaf_nodes",
    "min_impurity_decrease",
    "min_samples_leaf",
    "min_samples_split",
    "min_weight_fraction_leaf",
    "n_estimators",
)
PARAMETER_COLUMNS = tuple(f"param_{name}" for name in TREE_PARAMETERS)

FETCH_DETAILS = schema(
    page_id=LONG_TYPE,
    script_start_ts=TIMESTAMP_NTZ_TYPE,
    request_start_ts=TIMESTAMP_NTZ_TYPE,
    request_end_ts=TIMESTAMP_NTZ_TYPE,
    time_to_wait_for_next_request=DOUBLE_TYPE,
    browser=STRING_TYPE,
    desktop=BOOLEAN_TYPE,
    mobile=BOOLEAN_TYPE,
    platform=STRING_TYPE,
)
PAGE_RESPONSES = schema(FETCH_DETAILS, html=STRING_TYPE)
FETCH_LOG = schema(FETCH_DETAILS, hit_firewall=BOOLEAN_TYPE, page_exists=BOOLEAN_TYPE)
PAGES = schema(page_id=LONG_TYPE, url=STRING_TYPE, html=STRING_TYPE)

EXTRACTION_RULES = schema(
    rule_no=LONG_TYPE,
    start_marker=STRING_TYPE,
    end_marker=STRING_TYPE,
    rule_action=STRING_TYPE,
    include_start=BOOLEAN_TYPE,
    include_end=BOOLEAN_TYPE,
    field_name=STRING_TYPE,
)
ATTRIBUTE_VALUES = schema(slot=STRING_TYPE, allowed_value=STRING_TYPE)

RAW_LISTINGS = schema(
    page_id=LONG_TYPE,
    download_date=STRING_TYPE,
    ingested_at=TIMESTAMP_NTZ_TYPE,
    **dict.fromkeys(PAGE_FIELDS, STRING_TYPE),
)
LISTINGS = schema(
    page_id=LONG_TYPE,
    download_date=DATE_TYPE,
    dealer=STRING_TYPE,
    county=STRING_TYPE,
    make=STRING_TYPE,
    model=STRING_TYPE,
    vehicle_year=DOUBLE_TYPE,
    mileage=DOUBLE_TYPE,
    last_updated=STRING_TYPE,
    price=DOUBLE_TYPE,
    transmission=STRING_TYPE,
    engine=DOUBLE_TYPE,
    body=STRING_TYPE,
    fuel=STRING_TYPE,
    doors=DOUBLE_TYPE,
    mpg=DOUBLE_TYPE,
    owners=DOUBLE_TYPE,
    color=STRING_TYPE,
    tax=DOUBLE_TYPE,
    nct_month=STRING_TYPE,
    nct_year=DOUBLE_TYPE,
)

# Vehicle attributes in a price request.
REQUEST_FIELDS = schema(
    make=STRING_TYPE,
    model=STRING_TYPE,
    year=DOUBLE_TYPE,
    mileage=DOUBLE_TYPE,
    transmission=STRING_TYPE,
    engine=DOUBLE_TYPE,
    body=STRING_TYPE,
    fuel=STRING_TYPE,
    mpg=DOUBLE_TYPE,
    owners=DOUBLE_TYPE,
    color=STRING_TYPE,
    tax=DOUBLE_TYPE,
    nct_month=STRING_TYPE,
    nct_year=DOUBLE_TYPE,
)
PRICE_REQUESTS = schema(
    request_id=LONG_TYPE,
    requested_at=TIMESTAMP_NTZ_TYPE,
    **dict.fromkeys(REQUEST_FIELDS.names, STRING_TYPE),
)

NUMERIC_FEATURES = ("age", "mileage", "engine", "mpg", "owners", "nct_remaining", "tax")
CATEGORICAL_FEATURES = ("transmission", "body", "color", "fuel")

FILL_VALUES = schema(
    make=STRING_TYPE, model=STRING_TYPE, **dict.fromkeys(NUMERIC_FEATURES, DOUBLE_TYPE)
)
GROUP_COEFFICIENTS = schema(
    make=STRING_TYPE, model=STRING_TYPE, slope=DOUBLE_TYPE, intercept=DOUBLE_TYPE
)

TEST_RESULTS = schema(
    folder=STRING_TYPE,
    alpha_value=DOUBLE_TYPE,
    page_id=LONG_TYPE,
    make=STRING_TYPE,
    model=STRING_TYPE,
    true_log_price=DOUBLE_TYPE,
    predicted_log_price=DOUBLE_TYPE,
    train_score=DOUBLE_TYPE,
)
CV_RESULTS = schema(
    folder=STRING_TYPE,
    candidate=LONG_TYPE,
    **dict.fromkeys(PARAMETER_COLUMNS, DOUBLE_TYPE),
    fit_times=DOUBLE_ARRAY_TYPE,
    score_times=DOUBLE_ARRAY_TYPE,
    train_scores=DOUBLE_ARRAY_TYPE,
    test_scores=DOUBLE_ARRAY_TYPE,
)
RUN_FILES = schema(folder=STRING_TYPE, file_name=STRING_TYPE, file_text=STRING_TYPE)
