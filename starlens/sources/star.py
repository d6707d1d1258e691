"""Loading the sales star: one fact table of order lines and two dimensions.

Every table is read with its declared schema. A file whose columns or types
differ is rejected up front instead of being silently coerced, because every
analysis binds columns by name and the integer-mean rules depend on the types.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT_SALES = "fact_sales"
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("sales_amount", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.LongType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("cost", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    FACT_SALES: FACT_SCHEMA,
    DIM_CUSTOMERS: CUSTOMER_SCHEMA,
    DIM_PRODUCTS: PRODUCT_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` under the star folder ``path``."""
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise SchemaMismatch.

    Names and types must match exactly; nullability is ignored because every
    column is treated as nullable.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    if found != wanted:
        missing = sorted(set(wanted) - set(found))
        extra = sorted(set(found) - set(wanted))
        wrong = sorted(
            f"{c}: {found[c].simpleString()} (declared {wanted[c].simpleString()})"
            for c in set(found) & set(wanted)
            if found[c] != wanted[c]
        )
        raise SchemaMismatch(
            f"{name} does not match its declared schema; "
            f"missing={missing} extra={extra} wrong_types={wrong}"
        )
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one star table from ``path`` and validate it against its schema."""
    df = spark.read.parquet(table_path(path, name))
    return check_schema(df, SCHEMAS[name], name)


class Star:
    """The three star tables as lazy DataFrames.

    Built from a folder, each table is opened (listed, its footer read and its
    schema checked) only when an analysis first uses it.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        self._loaders = loaders
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    @property
    def fact(self) -> DataFrame:
        return self._get(FACT_SALES)

    @property
    def customers(self) -> DataFrame:
        return self._get(DIM_CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self._get(DIM_PRODUCTS)

    def tables(self) -> dict[str, DataFrame]:
        return {
            FACT_SALES: self.fact,
            DIM_CUSTOMERS: self.customers,
            DIM_PRODUCTS: self.products,
        }


def load_star(spark: SparkSession, path: str) -> Star:
    """The star held in folder ``path`` (one Parquet table per name), read on use."""
    return Star({name: partial(read_table, spark, path, name) for name in SCHEMAS})


def star_from_frames(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> Star:
    """Build a Star from DataFrames already in memory, validating each."""
    frames = {
        FACT_SALES: check_schema(fact, FACT_SCHEMA, FACT_SALES),
        DIM_CUSTOMERS: check_schema(customers, CUSTOMER_SCHEMA, DIM_CUSTOMERS),
        DIM_PRODUCTS: check_schema(products, PRODUCT_SCHEMA, DIM_PRODUCTS),
    }
    return Star({name: (lambda df=df: df) for name, df in frames.items()})
