"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from feedloom.functions.casts import (
    clean_date,
    clean_double,
    clean_int,
    crawl_day,
    trimmed,
)
from feedloom.functions.keys import (
    file_name_of,
    joined_path,
    listing_key,
    product_key,
    retailer_of,
    staging_word,
)

__all__ = [
    "clean_date", "clean_double", "clean_int", "crawl_day", "trimmed",
    "file_name_of", "joined_path", "listing_key", "product_key",
    "retailer_of", "staging_word",
]
