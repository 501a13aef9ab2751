"""Landed feed files: manifest, config matching, parsing and header checks.

Files are matched to configs in two ways, as the loader does:
* by path: a config's ``save_location`` and ``file_name`` joined by one ``/``
  equal a landed file's path exactly;
* by name: a config's ``file_name`` equals the text after the path's last
  ``/``; a name that two configs share matches neither.

Joins pair the small per-path (or per-name) config side with the files; the
file bytes are only read where a job parses or measures them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.keys import file_name_of, joined_path
from feedloom.session import new_work_dir
from feedloom.sources import feeds, pieces, tables
from feedloom.sources.feeds import Dialect, loader_dialect
from feedloom.sources.store import Store
from feedloom.sources.tables import RAW_FIELDS

DIALECT_COLUMNS = ["fields_terminated_by", "optionally_enclosed_by", "ignore_rows"]


def configs_with_path(configs: DataFrame) -> DataFrame:
    return configs.withColumn("file_path", joined_path("save_location", "file_name"))


def configs_by_name(configs: DataFrame) -> DataFrame:
    """One row per config file name: how many configs use it, and the config
    (with its dialect) when exactly one does."""
    return configs.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(F.struct("config_id", *DIALECT_COLUMNS, "tble_staging")).alias("cfg"),
    )


def match_by_name(files: DataFrame, configs: DataFrame) -> DataFrame:
    """Files with ``file_name``, ``matches`` and, for a single match, the
    config's id, dialect and staging table (null otherwise)."""
    named = files.withColumn("file_name", file_name_of("path"))
    out = named.join(configs_by_name(configs), "file_name", "left")
    single = F.col("matches") == 1
    return out.select(
        *named.columns,
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.when(single, F.col("cfg.config_id")).alias("config_id"),
        *[F.when(single, F.col(f"cfg.{c}")).alias(c) for c in DIALECT_COLUMNS],
        F.when(single, F.col("cfg.tble_staging")).alias("tble_staging"),
    )


def manifest(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Each config's expected path, whether it landed, its size and time."""
    landed = files.select(
        F.col("path").alias("file_path"),
        F.length("content").cast("long").alias("size_bytes"),
        "modified_at",
    )
    out = configs_with_path(configs).join(landed, "file_path", "left")
    return out.select(
        "config_id", "file_path", F.col("size_bytes").isNotNull().alias("present"),
        "size_bytes", "modified_at",
    )


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest(tables.configs(spark, root), tables.feed_files(spark, root))


def orphan_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose name no config uses."""
    files = tables.feed_files(spark, root).select(
        F.col("path").alias("file_path"), file_name_of("path").alias("file_name"),
        F.length("content").cast("long").alias("size_bytes"), "modified_at",
    )
    names = tables.configs(spark, root).select("file_name").where(F.col("file_name").isNotNull())
    return files.join(names, "file_name", "left_anti").select(
        "file_path", "file_name", "size_bytes", "modified_at"
    )


def attach_config_id(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file stamped with the config whose file name matches; a
    file that several configs name gets no id (its load must fail)."""
    files = tables.feed_files(spark, root).select("path")
    out = match_by_name(files, tables.configs(spark, root))
    return out.select(F.col("path").alias("file_path"), "file_name", "matches", "config_id")


def parsed_with_loader_dialect(files: DataFrame) -> DataFrame:
    """Records of every file read with the loader's fixed dialect."""
    recs = feeds.data_records(files.select(F.col("path").alias("file_path"), "content"),
                              loader_dialect())
    return feeds.with_fields(recs, loader_dialect())


def csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file parsed into positional text fields."""
    parsed = parsed_with_loader_dialect(tables.feed_files(spark, root))
    return parsed.select("file_path", "record_no", (F.col("field_count") != 21).alias("malformed"),
                         *RAW_FIELDS)


# Fields of a record bound in order to these target columns (the rest stay null).
DEFAULT_LOAD_LIST = ("field_21", "field_1", "field_2", "field_3")
TARGET_COLUMNS = (*RAW_FIELDS, "config_id")


def load_columns(files: DataFrame, load_list=DEFAULT_LOAD_LIST, target=TARGET_COLUMNS,
                 dialect: Dialect | None = None) -> DataFrame:
    """Bind the k-th field of each record to the k-th name of ``load_list``;
    target columns not in the list are null (typed as in ``target``)."""
    unknown = [c for c in load_list if c not in target]
    if unknown:
        raise ValueError(f"load list names columns outside the target: {unknown}")
    dialect = dialect or loader_dialect()
    recs = feeds.data_records(files.select(F.col("path").alias("file_path"), "content"), dialect)
    bound = feeds.with_fields(recs, dialect, names=list(load_list), count_col=None)
    types = {c: ("bigint" if c == "config_id" else "string") for c in target}
    cols = [(F.col(c) if c in load_list else F.lit(None)).cast(types[c]).alias(c) for c in target]
    return bound.select("file_path", "record_no", *cols)


def csv_load_columns(spark: SparkSession, root: str) -> DataFrame:
    return load_columns(tables.feed_files(spark, root))


def files_with_config_dialect(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Each config whose path landed, with the file's bytes and its dialect."""
    cfg = configs_with_path(configs).select("config_id", "file_path", "tble_staging",
                                            *DIALECT_COLUMNS)
    landed = files.select(F.col("path").alias("file_path"), "content")
    return cfg.join(landed, "file_path")


def read_by_config_dialect(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Records of each config's landed file, read by that config's dialect."""
    joined = files_with_config_dialect(configs, files)
    d = feeds.dialect_of()
    recs = feeds.data_records(joined, d)
    return feeds.with_fields(recs, d)


def csv_dialects(spark: SparkSession, root: str) -> DataFrame:
    parsed = read_by_config_dialect(tables.configs(spark, root), tables.feed_files(spark, root))
    return parsed.select("config_id", "record_no", *RAW_FIELDS)


def large_feed_load(spark: SparkSession, root: str, piece_chars: int = pieces.PIECE_CHARS) -> DataFrame:
    """Like ``csv_dialects``, but many tasks share the work on each file.

    For feeds that hold a large part of all records: one task per file would be the last to end.
    """
    files = files_with_config_dialect(tables.configs(spark, root), tables.feed_files(spark, root))
    d = feeds.dialect_of()
    records = pieces.data_records(pieces.cell_pieces(files, piece_chars), d, ["config_id"])
    return feeds.with_fields(records, d).select("config_id", "record_no", *RAW_FIELDS)


def file_record_count(spark: SparkSession, root: str) -> DataFrame:
    """CSV records per landed file, header included (quoted line ends do not
    start a record; blank lines are not records)."""
    files = tables.feed_files(spark, root)
    records = feeds.record_count(F.col("content"))
    return files.select(
        F.col("path").alias("file_path"), records.alias("records"),
        F.greatest(records - 1, F.lit(0)).alias("data_records"),
    )


def records_by_named_dialect(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Records of every file, read by the dialect of the one config naming it,
    else by the loader's dialect."""
    matched = match_by_name(files.select("path", "content"), configs)
    default = loader_dialect()
    d = Dialect(
        F.when(F.col("config_id").isNotNull(), F.col("fields_terminated_by")).otherwise(default.delimiter),
        F.when(F.col("config_id").isNotNull(), F.col("optionally_enclosed_by")).otherwise(default.quote),
        F.when(F.col("config_id").isNotNull(), F.col("ignore_rows")).otherwise(default.skip),
    )
    staged = matched.select(
        F.col("path").alias("file_path"), "content", "config_id", "tble_staging",
        d.delimiter.alias("fields_terminated_by"), d.quote.alias("optionally_enclosed_by"),
        d.skip.alias("ignore_rows"),
    )
    dd = feeds.dialect_of()
    return feeds.with_fields(feeds.data_records(staged, dd), dd)


def split_malformed(configs: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): records with exactly 21 fields, and the others."""
    parsed = records_by_named_dialect(configs, files)
    good = parsed.where(F.col("field_count") == 21).select(
        "file_path", "record_no", "config_id", *RAW_FIELDS)
    bad = parsed.where(F.col("field_count") != 21).select(
        "file_path", "record_no", "field_count", "raw_record")
    return good, bad


def malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine records whose field count is not 21; good records load unchanged."""
    store = Store(spark, new_work_dir(spark, "quarantine"))
    good, bad = split_malformed(tables.configs(spark, root), tables.feed_files(spark, root))
    store.overwrite(good, "staging", "feed_records")
    return store.overwrite(bad, "staging", "quarantine")


def header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each landed config file's header against the header recorded for it."""
    joined = files_with_config_dialect(tables.configs(spark, root), tables.feed_files(spark, root))
    cfg_prop = tables.configs(spark, root).select("config_id", "property_id")
    props = tables.process_properties(spark, root).select(
        "property_id", F.col("header_csv").alias("expected"))
    d = feeds.dialect_of()
    line = F.coalesce(F.col("ignore_rows"), F.lit(1))
    with_header = joined.select(
        "config_id", "file_path", "fields_terminated_by",
        feeds.header_line(F.col("content"), d, line).alias("actual"),
    )
    out = with_header.join(cfg_prop, "config_id", "left").join(props, "property_id", "left")
    delim_rx = F.concat(F.lit("\\Q"), F.col("fields_terminated_by"), F.lit("\\E"))
    actual_names = F.transform(F.split(F.col("actual"), delim_rx, -1), lambda x: F.trim(x))
    expected_names = F.transform(F.split(F.col("expected"), ",", -1), lambda x: F.trim(x))
    status = (
        F.when(F.col("expected").isNull(), F.lit("no_expected"))
        .when(F.col("actual").isNull(), F.lit("no_header"))
        .when(actual_names == expected_names, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return out.select("config_id", "file_path", "expected", "actual", status.alias("status"))
