"""Schema definitions for the archive's tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Metrics that the OCR software writes to a page's header, in line order.
OCR_METRICS_SCHEMA = build_schema(
    character_count=LONG,
    predicted_word_accuracy=FloatType(),
    suspicious_character_count=LONG,
    word_count=LONG,
    suspicious_word_count=LONG,
    width=LONG,
    height=LONG,
    xdpi=LONG,
    ydpi=LONG,
)
METRIC_COLUMNS = tuple(OCR_METRICS_SCHEMA.names)
ACCURACY_COLUMN = "predicted_word_accuracy"

METRICS_SCHEMA = build_schema(build_schema(file_name=STRING), OCR_METRICS_SCHEMA)
FAULTS_SCHEMA = build_schema(
    file_name=STRING, line_no=INT, figure=STRING, reason=STRING
)

# Identifiers and years are strings: identifiers have leading zeros, and a year may be "18--".
CATALOGUE_SCHEMA = build_schema(
    identifier=STRING,
    title=STRING_ARRAY,
    authors=MapType(STRING, STRING_ARRAY),
    corporate=MapType(STRING, STRING_ARRAY),
    publisher=STRING,
    edition=STRING,
    place=STRING,
    issuance=STRING,
    date=STRING,
    datefield=STRING,
    shelfmarks=STRING_ARRAY,
    flickr_url_to_book_images=STRING,
    pdf=MapType(STRING, STRING),
    imgs=MapType(STRING, MapType(STRING, STRING_ARRAY)),
)
VOLUMES_SCHEMA = build_schema(
    identifier=STRING,
    number=INT,
    text_lines=ArrayType(build_schema(page=INT, text=STRING)),
    file_name=STRING,
)

FILES_SCHEMA = build_schema(file_name=STRING, content=STRING)

TABLE_SCHEMAS = {
    "xml_files": build_schema(FILES_SCHEMA, title_code=STRING, modified_at=TIMESTAMP),
    "xml_deliveries": build_schema(
        build_schema(delivery_id=LONG),
        FILES_SCHEMA,
        title_code=STRING,
        delivered_at=TIMESTAMP,
    ),
    "page_metrics": build_schema(
        METRICS_SCHEMA, title_code=STRING, audited_at=TIMESTAMP
    ),
    "metrics_csv": build_schema(export_name=STRING, content=STRING),
    "book_catalogue": CATALOGUE_SCHEMA,
    "catalogue_updates": build_schema(
        build_schema(update_id=LONG, updated_at=TIMESTAMP, is_deleted=BOOLEAN),
        CATALOGUE_SCHEMA,
    ),
    "volume_files": build_schema(FILES_SCHEMA, modified_at=TIMESTAMP),
    "lookup_requests": build_schema(
        request_id=LONG, identifier=STRING, requested_at=TIMESTAMP
    ),
    "lexicon": build_schema(word=STRING, word_list=STRING),
}
