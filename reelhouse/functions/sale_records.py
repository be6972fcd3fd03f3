"""Typing and validation of sale records delivered as JSON object text.

A sale has four required fields.  A record is valid when ``client``,
``purchase_date`` and ``product`` are JSON strings and ``price`` is a JSON
integer within 32 bits (not a string, fraction, exponent form or null).
Extra fields are allowed and dropped when staging.

Each record is parsed once into a struct of VARIANT fields, which keeps the
JSON type of every value (a missing field is SQL NULL, a JSON ``null`` is a
variant null), so all checks run as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_FIELDS = ("client", "purchase_date", "product", "price")
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

_VARIANT_SALE = ", ".join(f"{name} variant" for name in SALE_FIELDS)


def json_type(v: Column) -> Column:
    """JSON type name of a variant value.

    One of 'array', 'boolean', 'integer', 'null', 'number', 'object',
    'string'; NULL when the value itself is absent.  Integer syntax parses
    to an integral type (``BIGINT`` or, beyond 64 bits, ``DECIMAL(p,0)``
    with no fraction in the text), while ``1.5``, ``1.0`` and ``1e3`` are
    numbers.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "STRING", "string")
        .when(t == "VOID", "null")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .otherwise("number")
    )


def parse_sale(record: Column) -> Column:
    """Struct of the typed sale fields plus ``reason``.

    Typed fields are NULL where the field is missing or of the wrong type.
    ``reason`` is NULL for a valid record, else the first failing field in
    the order client, purchase_date, product, price.
    """
    # With no option set, Spark narrows the schema at each field access and so
    # parses the text once per field. The default mode, named, keeps one parse.
    v = F.from_json(record, _VARIANT_SALE, {"mode": "PERMISSIVE"})

    def text(name: str) -> tuple[Column, Column]:
        field = v.getField(name)
        ok = F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))
        return ok, F.when(ok, F.variant_get(field, "$", "string"))

    client_ok, client = text("client")
    date_ok, purchase_date = text("purchase_date")
    product_ok, product = text("product")
    price_v = v.getField("price")
    as_long = F.try_variant_get(price_v, "$", "bigint")
    price_ok = F.coalesce(
        (F.schema_of_variant(price_v) == "BIGINT") & as_long.between(INT32_MIN, INT32_MAX), F.lit(False)
    )
    price = F.when(price_ok, as_long.cast("int"))
    reason = (
        F.when(~client_ok, "client")
        .when(~date_ok, "purchase_date")
        .when(~product_ok, "product")
        .when(~price_ok, "price")
    )
    return F.struct(
        client.alias("client"),
        purchase_date.alias("purchase_date"),
        product.alias("product"),
        price.alias("price"),
        reason.alias("reason"),
    )
