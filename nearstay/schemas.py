"""Schemas for all files and tables that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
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

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the base fields followed by the named columns."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


def _raw_schema(num_fields: int, layout: dict[int, tuple[str, DataType]]) -> StructType:
    names = (
        layout[index][0] if index in layout else f"unused_{index}"
        for index in range(num_fields)
    )
    return schema(**dict.fromkeys(names, TEXT))


# One row per line of text. line_id increases in delivery order.
LINES = schema(line_id=LONG, file_name=TEXT, line=TEXT)

# Fields used from the 62-field listing file: position -> (name, type after cleaning).
LISTING_LAYOUT = {
    0: ("id", LONG),
    1: ("listing_url", TEXT),
    2: ("picture_url", TEXT),
    4: ("street", TEXT),
    8: ("city", TEXT),
    9: ("state", TEXT),
    10: ("zipcode", TEXT),
    14: ("country", TEXT),
    15: ("latitude", DOUBLE),
    16: ("longitude", DOUBLE),
    18: ("property_type", TEXT),
    19: ("room_type", TEXT),
    20: ("accommodates", INT),
    21: ("bathrooms", DOUBLE),
    22: ("bedrooms", DOUBLE),
    23: ("beds", DOUBLE),
    24: ("bed_type", TEXT),
    25: ("amenities", TEXT),
    27: ("price", TEXT),
    28: ("weekly_price", TEXT),
    29: ("monthly_price", TEXT),
    30: ("security_deposit", TEXT),
    31: ("cleaning_fee", TEXT),
    43: ("number_of_reviews", LONG),
    46: ("review_scores_rating", DOUBLE),
    47: ("review_scores_accuracy", DOUBLE),
    48: ("review_scores_cleanliness", DOUBLE),
    49: ("review_scores_checkin", DOUBLE),
    50: ("review_scores_communication", DOUBLE),
    51: ("review_scores_location", DOUBLE),
    52: ("review_scores_value", DOUBLE),
    57: ("cancellation_policy", TEXT),
    61: ("reviews_per_month", DOUBLE),
}
RAW_LISTINGS = _raw_schema(62, LISTING_LAYOUT)
LISTINGS = schema(**dict(LISTING_LAYOUT.values()))
SCRAPES = schema(*LISTINGS, scraped_on=DATE)
MONEY_COLUMNS = (
    "price",
    "weekly_price",
    "monthly_price",
    "security_deposit",
    "cleaning_fee",
)

BUSINESSES = schema(
    business_id=LONG,
    name=TEXT,
    city=TEXT,
    state=TEXT,
    categories=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    review_count=LONG,
    stars=DOUBLE,
    is_open=LONG,
)

# Fields used from the 29-field crime file: position -> (name, type after cleaning).
CRIME_LAYOUT = {
    6: ("premise_type", TEXT),
    9: ("offence", TEXT),
    16: ("occurrence_year", INT),
    17: ("occurrence_month", TEXT),
    22: ("mci", TEXT),
    23: ("division", TEXT),
    26: ("latitude", DOUBLE),
    27: ("longitude", DOUBLE),
    28: ("object_id", LONG),
}
RAW_CRIMES = _raw_schema(29, CRIME_LAYOUT)
CRIMES = schema(**dict(CRIME_LAYOUT.values()))
CRIME_REPORTS = schema(
    *CRIMES, event_id=LONG, occurred_at=TIMESTAMP, reported_at=TIMESTAMP
)

FEATURE_TABLE = schema(
    id=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    bathrooms=DOUBLE,
    bedrooms=DOUBLE,
    beds=DOUBLE,
    review_scores_rating=DOUBLE,
    review_scores_location=DOUBLE,
    num_businesses_in_neighborhood=LONG,
    num_crimes_in_neighborhood=LONG,
    price=DOUBLE,
    avg_business_rating=DOUBLE,
)

# Input features shared by all price models, in feature vector order.
FEATURES = (
    "bathrooms",
    "bedrooms",
    "beds",
    "review_scores_rating",
    "review_scores_location",
    "num_businesses_in_neighborhood",
    "num_crimes_in_neighborhood",
    "avg_business_rating",
)

PRICE_REQUESTS = schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    beds=DOUBLE,
)

SAVED_SEARCHES = schema(
    search_id=LONG,
    min_crime=DOUBLE,
    max_crime=DOUBLE,
    min_business_rating=DOUBLE,
    max_business_rating=DOUBLE,
    min_review_rating=DOUBLE,
    max_review_rating=DOUBLE,
)

SAVED_MODELS = schema(
    model_id=LONG, num_features=INT, weights=ArrayType(DOUBLE), intercept=DOUBLE
)
