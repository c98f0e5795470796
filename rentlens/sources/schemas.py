"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TABLES = {
    "rental_property": "id bigint, name string, address string, zip int, price_range string",
    "property_amenity_map": "amenity bigint, property bigint",
    "amenity_catalog": "id bigint, name string, category string",
    "expenses": "cost string, property bigint, fee_type string",
    "review": (
        "id bigint, property bigint, content string, rating int, reviewer bigint,"
        " posted_at timestamp, scraped_at timestamp"
    ),
    "school": "id bigint, name string, no_of_students int, rating int",
    "property_school": "school bigint, property bigint",
    "property_crawl": (
        "crawl_id bigint, property bigint, seen_at timestamp, removed boolean,"
        " name string, address string, zip int, price_range string"
    ),
    "topic_log": (
        "log_offset bigint, topic string, property bigint, payload binary, sent_at timestamp"
    ),
    "saved_search": (
        "id bigint, zips array<int>, min_price int, max_price int, sort_by string,"
        " min_score double, keywords string"
    ),
    "sentiment_word": "word string, polarity int",
    "labelled_sentence": "id bigint, sentence string, label int",
}

# Tables whose `property` column is a foreign key to `rental_property.id`.
PROPERTY_CHILD_TABLES = (
    "property_amenity_map",
    "expenses",
    "review",
    "property_school",
)
# Tables populated by the scraper and read by the publishing jobs.
SCRAPED_TABLES = ("rental_property", *PROPERTY_CHILD_TABLES, "school")

# Columns that no publishing job uses. A source may omit them, but reports that need them will fail.
OPTIONAL_COLUMNS = {
    "review": ("id", "reviewer", "posted_at", "scraped_at"),
    "expenses": ("fee_type",),
}

# Source types that can be widened losslessly to each declared type.
_WIDENS_FROM = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaMismatchError(ValueError):
    """Raised when a source is missing a required column or has an incompatible column type."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(TABLES[table])


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of `table`, or raise an error listing every mismatch.

    Columns match by case-insensitive name in any order. Extra columns are dropped, narrower numeric
    types are widened, and `timestamp_ntz` is interpreted as UTC. `OPTIONAL_COLUMNS` may be absent.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    select_exprs, errors = [], []
    for expected_field in get_schema(table):
        expected_type = expected_field.dataType.simpleString()
        if expected_field.name not in actual_fields:
            if expected_field.name not in OPTIONAL_COLUMNS.get(table, ()):
                errors.append(f"column {expected_field.name} is missing")
            continue
        field = actual_fields[expected_field.name]
        actual_type = field.dataType.simpleString()
        if actual_type != expected_type and actual_type not in _WIDENS_FROM.get(
            expected_type, ()
        ):
            errors.append(
                f"column {expected_field.name} is {actual_type}, not {expected_type}"
            )
        expr = (
            f"`{field.name}` || 'Z'"
            if actual_type == "timestamp_ntz"
            else f"`{field.name}`"
        )
        select_exprs.append(f"CAST({expr} AS {expected_type}) AS {expected_field.name}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)
