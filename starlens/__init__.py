"""starlens: sales analytics on a star schema, written as Spark DataFrame jobs.

The star is one fact table of order lines (``fact_sales``) with a customer
dimension (``dim_customers``) and a product dimension (``dim_products``).
``starlens.plans`` holds the named analyses, each a function of
``(spark, source)`` returning a DataFrame; ``starlens.operators`` holds the
reusable operators they are built from.
"""

__version__ = "0.1.0"
