"""Keys derived from raw text: retailers, products, listings and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_TABLE_PREFIX = "raw_phone_"
STAGING_PATTERN = r"^staging_phone_(.*)_temp$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def retailer_of(raw_table="raw_table") -> Column:
    """The retailer: a raw table's name without its ``raw_phone_`` prefix."""
    c = _col(raw_table)
    return F.when(
        c.startswith(RAW_TABLE_PREFIX), F.substring(c, len(RAW_TABLE_PREFIX) + 1, 1 << 30)
    ).otherwise(c)


def staging_word(tble_staging="tble_staging") -> Column:
    """The retailer named in a staging table: ``staging_phone_<word>_temp``; else null."""
    c = _col(tble_staging)
    return F.when(c.rlike(STAGING_PATTERN), F.regexp_extract(c, STAGING_PATTERN, 1))


def raw_table_for(tble_staging="tble_staging") -> Column:
    """The raw table a config loads into: ``raw_phone_`` plus its staging word."""
    return F.concat(F.lit(RAW_TABLE_PREFIX), staging_word(tble_staging))


def nfc(c) -> Column:
    """Unicode NFC composition, done in the JVM by ICU (shipped with Spark)."""
    c = _col(c)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                               F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), composed)


def product_key(name="field_1") -> Column:
    """Product name in NFC, trimmed, inner space runs made one space, lower-cased.

    Null when nothing is left, so case and spacing variants share one key.
    """
    k = F.lower(F.trim(F.regexp_replace(nfc(name), r"\s+", " ")))
    return F.when(k != "", k)


def listing_key(listing_id="field_21") -> Column:
    """Retailer listing id trimmed, without leading zeros (``'0'`` if all zeros)."""
    t = F.trim(_col(listing_id))
    stripped = F.regexp_replace(t, r"^0+", "")
    return F.when(t == "", None).when(stripped == "", F.lit("0")).otherwise(stripped)


def file_name_of(path="path") -> Column:
    """The text after a path's last ``/`` (the whole path when it has none)."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def joined_path(save_location="save_location", file_name="file_name") -> Column:
    """Folder and file name joined by exactly one ``/``; null if either is null."""
    loc = _col(save_location)
    name = _col(file_name)
    return F.when(
        loc.isNotNull() & name.isNotNull(),
        F.concat(F.regexp_replace(loc, r"/+$", ""), F.lit("/"), F.regexp_replace(name, r"^/+", "")),
    )
