"""Declared schemas of the ranch record tables.

Tables are always read with these schemas, never inferred, so that a column that
changes type in an extract fails loudly instead of silently changing results.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*cols):
    return StructType([StructField(name, kind, True) for name, kind in cols])


# Text typed into the forms, one nullable string per input box.
FORM_FIELD_NAMES = [
    "name", "surname", "breed_id", "born_on", "tag", "color", "size_m",
    "weight_kg", "origin_id", "photo_url", "note", "type_id", "phone", "tax_id",
    "registry_code", "quantity_kg", "unit_price", "bought_on", "fed_on",
    "lot_id", "form_id", "content", "stock", "price", "disease_id",
    "treated_on", "medicine_id", "dose", "diagnosis", "weighed_on",
    "animal_id", "kind", "traded_on", "counterparty_id", "amount",
    "document_url",
]

FORM_FIELDS = StructType([StructField(n, StringType(), True) for n in FORM_FIELD_NAMES])

SCHEMAS = {
    "animals": _struct(
        ("animal_id", LongType()), ("name", StringType()), ("born_on", DateType()),
        ("weight_kg", FloatType()), ("size_m", FloatType()), ("color", StringType()),
        ("tag", StringType()), ("photo_url", StringType()), ("note", StringType()),
        ("status_id", LongType()), ("breed_id", LongType()), ("origin_id", LongType()),
        ("is_assigned", BooleanType()),
    ),
    "weighings": _struct(
        ("weighing_id", LongType()), ("weighed_on", DateType()), ("size_m", FloatType()),
        ("weight_kg", FloatType()), ("note", StringType()), ("animal_id", LongType()),
        ("staff_id", LongType()),
    ),
    "feed_lots": _struct(
        ("lot_id", LongType()), ("name", StringType()), ("unit_price", FloatType()),
        ("quantity_kg", FloatType()), ("bought_on", DateType()),
    ),
    "feedings": _struct(
        ("feeding_id", LongType()), ("quantity_kg", FloatType()), ("cost", FloatType()),
        ("fed_on", DateType()), ("lot_id", LongType()), ("animal_id", LongType()),
    ),
    "treatments": _struct(
        ("treatment_id", LongType()), ("dose", StringType()), ("treated_on", DateType()),
        ("diagnosis", StringType()), ("medicine_id", LongType()),
        ("disease_id", LongType()), ("animal_id", LongType()),
    ),
    "medicines": _struct(("medicine_id", LongType()), ("name", StringType())),
    "medicine_packs": _struct(
        ("pack_id", LongType()), ("content", FloatType()), ("stock", IntegerType()),
        ("price", FloatType()), ("form_id", LongType()), ("medicine_id", LongType()),
    ),
    "trades": _struct(
        ("trade_id", LongType()), ("side", StringType()), ("traded_on", DateType()),
        ("head_count", IntegerType()), ("amount", FloatType()),
        ("document_url", StringType()), ("staff_id", LongType()),
        ("counterparty_id", LongType()),
    ),
    "trade_lines": _struct(
        ("line_id", LongType()), ("trade_id", LongType()), ("animal_id", LongType()),
    ),
    "counterparties": _struct(
        ("counterparty_id", LongType()), ("name", StringType()), ("surname", StringType()),
        ("phone", StringType()), ("tax_id", StringType()), ("registry_code", StringType()),
        ("type_id", LongType()),
    ),
    "staff": _struct(
        ("staff_id", LongType()), ("name", StringType()), ("surname", StringType()),
        ("username", StringType()), ("is_admin", BooleanType()), ("is_active", BooleanType()),
    ),
    "form_posts": _struct(
        ("seq", LongType()), ("posted_at", TimestampType()), ("form", StringType()),
        ("staff_id", LongType()), ("target_id", LongType()), ("fields", FORM_FIELDS),
        ("animal_ids", ArrayType(LongType(), True)),
    ),
}

TABLES = list(SCHEMAS)

# Tables that label ids of the records or list stored files; no form changes them.
SIDE_SCHEMAS = {
    "breeds": _struct(("breed_id", LongType()), ("name", StringType())),
    "diseases": _struct(("disease_id", LongType()), ("name", StringType()), ("is_contagious", BooleanType())),
    "medicine_forms": _struct(
        ("form_id", LongType()), ("medicine_class", StringType()), ("route", StringType()), ("unit", StringType()),
    ),
    "attachments": _struct(
        ("attachment_id", LongType()), ("url", StringType()), ("size_bytes", LongType()),
        ("stored_at", TimestampType()),
    ),
}

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns the source schema lets be NULL; every other column is NOT NULL.
NULLABLE = {
    ("animals", "note"),
    ("weighings", "note"),
    ("trades", "document_url"),
    ("counterparties", "surname"),
    ("counterparties", "phone"),
    ("form_posts", "target_id"),
    ("form_posts", "animal_ids"),
}

# Maximum lengths, in characters, of the source schema's bounded text columns.
TEXT_LIMITS = {
    ("animals", "name"): 255, ("animals", "color"): 255,
    ("animals", "photo_url"): 255, ("animals", "note"): 255,
    ("weighings", "note"): 255,
    ("feed_lots", "name"): 255,
    ("treatments", "dose"): 255, ("treatments", "diagnosis"): 255,
    ("medicines", "name"): 255,
    ("trades", "document_url"): 255,
    ("counterparties", "name"): 100, ("counterparties", "surname"): 100,
    ("counterparties", "phone"): 20, ("counterparties", "tax_id"): 50,
    ("counterparties", "registry_code"): 50,
    ("staff", "name"): 100, ("staff", "surname"): 100, ("staff", "username"): 30,
}

# References between the tables: (child, column, parent, parent key).
REFERENCES = [
    ("weighings", "animal_id", "animals", "animal_id"),
    ("feedings", "animal_id", "animals", "animal_id"),
    ("treatments", "animal_id", "animals", "animal_id"),
    ("trade_lines", "animal_id", "animals", "animal_id"),
    ("weighings", "staff_id", "staff", "staff_id"),
    ("trades", "staff_id", "staff", "staff_id"),
    ("form_posts", "staff_id", "staff", "staff_id"),
    ("feedings", "lot_id", "feed_lots", "lot_id"),
    ("treatments", "medicine_id", "medicines", "medicine_id"),
    ("medicine_packs", "medicine_id", "medicines", "medicine_id"),
    ("trade_lines", "trade_id", "trades", "trade_id"),
    ("trades", "counterparty_id", "counterparties", "counterparty_id"),
]

# Code lists the tables refer to by id only.
STATUS_NAMES = {1: "available", 2: "sold", 3: "dead"}
ORIGIN_NAMES = {1: "home-bred", 2: "bought"}
COUNTERPARTY_TYPE_NAMES = {1: "person", 2: "company"}
AVAILABLE, SOLD, DEAD = 1, 2, 3
HOME_BRED, BOUGHT = 1, 2
PERSON, COMPANY = 1, 2
BREED_RANGE = (1, 11)
MEDICINE_FORM_RANGE = (1, 19)
