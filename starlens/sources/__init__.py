"""Readers for the sales star and its declared schemas."""

from starlens.sources.star import (
    CUSTOMER_SCHEMA,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    FACT_SCHEMA,
    PRODUCT_SCHEMA,
    SCHEMAS,
    SchemaMismatch,
    Star,
    check_schema,
    load_star,
    read_table,
    star_from_frames,
    table_path,
)

__all__ = [
    "CUSTOMER_SCHEMA",
    "DIM_CUSTOMERS",
    "DIM_PRODUCTS",
    "FACT_SALES",
    "FACT_SCHEMA",
    "PRODUCT_SCHEMA",
    "SCHEMAS",
    "SchemaMismatch",
    "Star",
    "check_schema",
    "load_star",
    "read_table",
    "star_from_frames",
    "table_path",
]
