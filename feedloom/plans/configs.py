"""Feed configs: field layouts, validation, declared keys and edits."""

from __future__ import annotations

from functools import reduce
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.row_ids import with_row_id
from feedloom.session import new_work_dir
from feedloom.sources import tables
from feedloom.sources.store import Store
from feedloom.sources.tables import CONFIG_COLUMNS, RAW_FIELDS


def _items(c: Column) -> Column:
    """Comma-separated text as trimmed items; null gives an empty list."""
    return F.coalesce(F.transform(F.split(c, ",", -1), lambda x: F.trim(x)),
                      F.array().cast("array<string>"))


def field_layout(configs: DataFrame) -> DataFrame:
    """Each config's staging fields paired with its warehouse fields by position."""
    pairs = configs.select(
        "config_id", "tble_warehouse",
        F.arrays_zip(_items(F.col("staging_fields")).alias("s"),
                     _items(F.col("dw_fields")).alias("w")).alias("z"),
    )
    out = pairs.select("config_id", "tble_warehouse", F.posexplode("z").alias("pos", "p"))
    return out.select(
        "config_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.s").alias("staging_field"), F.col("p.w").alias("dw_field"), "tble_warehouse",
    )


def config_field_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each config's field layout; also builds every warehouse table from the
    staged rows of its configs by that layout."""
    cfg = tables.configs(spark, root)
    store = Store(spark, new_work_dir(spark, "warehouse-tables"))
    staged = tables.raw_phones(spark, root).where(F.col("field_1").isNotNull())
    split_warehouse_tables(store, build_warehouse_tables(store, staged, cfg), cfg)
    return field_layout(cfg)


FIELD_NAME = r"^field_([1-9]|1[0-9]|2[01])$"


def _layout_positions(configs: DataFrame, names: list[str]) -> DataFrame:
    """Per config: for each warehouse column (a lower-case name), the position (1 to
    21) of the staging field its layout maps there, or null.  Computed once per
    config, so rows only pick a field by position."""
    sf, dw = _items(F.col("staging_fields")), _items(F.lower("dw_fields"))
    cols = []
    for i, n in enumerate(names):
        at = F.array_position(dw, F.lit(n))
        src = F.when(at > 0, F.try_element_at(sf, at.cast("int")))
        pos = F.regexp_extract(src, FIELD_NAME, 1)
        cols.append(F.when(pos != "", pos.cast("int")).alias(f"position_{i}"))
    return configs.select("config_id", "tble_warehouse", *cols)


def _pick(position: str) -> Column:
    """The staged field at a row's position column.  The array of fields is
    the same expression for every column, so it is built once per row."""
    return F.try_element_at(F.array(*[F.col(f) for f in RAW_FIELDS]), F.col(position))


def build_warehouse_tables(store: Store, staged: DataFrame, configs: DataFrame) -> DataFrame:
    """Write the warehouse tables in one pass over the staged rows.

    The result is one table partitioned by ``tble_warehouse``: each partition is a
    warehouse table.  A row has its ``config_id`` and, in the struct ``fields``, the
    columns of all layouts; those that its own layout lacks are null.  Column names
    may be any text and, as in SQL, ignore case: spellings that differ only in case are one
    column, named in lower case, and a layout that repeats a name fills it from the
    first.  The names are a short metadata list, read on the driver.
    """
    found = configs.select(F.explode(_items(F.lower("dw_fields"))).alias("n")).where("n != ''").distinct()
    names = sorted(r["n"] for r in found.collect())
    positions = _layout_positions(configs.where(F.col("tble_warehouse").isNotNull()), names)
    fields = [_pick(f"position_{i}").alias(n) for i, n in enumerate(names)]
    spread = staged.join(positions, "config_id").select(
        "tble_warehouse", "config_id", *([F.struct(*fields).alias("fields")] if fields else []))
    return store.overwrite(spread, "warehouse", "tables", partition_by=["tble_warehouse"])


def split_warehouse_tables(store: Store, spread: DataFrame, configs: DataFrame) -> dict[str, str]:
    """Store each warehouse table by itself, with just the columns of its own layouts.

    Returns the stored table's name for each ``tble_warehouse``: characters that a path can't
    hold are escaped.  The tables and their columns are a short metadata list.
    """
    layouts = configs.where("tble_warehouse IS NOT NULL").select("tble_warehouse", F.explode(_items(F.lower("dw_fields"))).alias("column")).where("column != ''")
    stored = {}
    for row in layouts.groupBy("tble_warehouse").agg(F.sort_array(F.collect_set("column")).alias("columns")).collect():
        own = spread.where(F.col("tble_warehouse") == row["tble_warehouse"])
        stored[row["tble_warehouse"]] = quote(row["tble_warehouse"], safe="")
        store.overwrite(own.select(*(F.col("fields")[c].alias(c) for c in row["columns"])), "warehouse", stored[row["tble_warehouse"]])
    return stored


# Config problems that would make a load fail or land in the wrong place.
PROBLEMS = (
    "no_file_name", "no_location", "shared_file_name", "staging_mismatch",
    "bad_ignore_rows", "bad_delimiter", "missing_property", "field_count",
)


def config_problems(configs: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per config and problem found."""
    shared = Window.partitionBy("file_name")
    props = properties.select("property_id", F.lit(True).alias("has_prop")).distinct()
    c = configs.join(props, "property_id", "left").withColumn(
        "name_uses", F.when(F.col("file_name").isNotNull(), F.count(F.lit(1)).over(shared)))

    def blank(x: str) -> Column:
        return F.col(x).isNull() | (F.trim(F.col(x)) == "")

    checks = {
        "no_file_name": blank("file_name"),
        "no_location": blank("save_location"),
        "shared_file_name": F.coalesce(F.col("name_uses") > 1, F.lit(False)),
        "staging_mismatch": F.col("staging_table").isNull()
        | (F.col("staging_table") != F.coalesce(F.col("tble_staging"), F.lit(""))),
        "bad_ignore_rows": F.col("ignore_rows").isNull() | (F.col("ignore_rows") < 0),
        "bad_delimiter": F.col("fields_terminated_by").isNull()
        | (F.length("fields_terminated_by") != 1),
        "missing_property": F.col("property_id").isNull() | F.col("has_prop").isNull(),
        "field_count": F.coalesce(F.size(F.split("staging_fields", ",", -1)) != 21, F.lit(True)),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return c.select("config_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("problem"))


def config_validation(spark: SparkSession, root: str) -> DataFrame:
    return config_problems(tables.configs(spark, root), tables.process_properties(spark, root))


def loadable_configs(configs: DataFrame, properties: DataFrame) -> DataFrame:
    """Configs with no problem: the ones a load run should take."""
    bad = config_problems(configs, properties).select("config_id").distinct()
    return configs.join(bad, "config_id", "left_anti")


# Declared keys of the control tables.
PRIMARY_KEYS = (
    ("configs", "config_id"), ("file_logs", "file_log_id"),
    ("status_lookup", "status_code"), ("process_properties", "property_id"),
)
FOREIGN_KEYS = (
    ("configs", "property_id", "process_properties", "property_id"),
    ("file_logs", "config_id", "configs", "config_id"),
    ("file_logs", "status", "status_lookup", "status_code"),
)


def key_violations_of(frames: dict[str, DataFrame]) -> DataFrame:
    """Null and duplicate primary keys and orphan foreign keys, one row per
    (table, column, kind, value) with the number of rows carrying it."""
    parts = []
    for table, col in PRIMARY_KEYS:
        counts = frames[table].groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        bad = counts.where(F.col(col).isNull() | (F.col("rows") > 1))
        parts.append(bad.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.when(F.col(col).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("kind"),
            F.col(col).cast("string").alias("value"), "rows",
        ))
    for table, col, ref, ref_col in FOREIGN_KEYS:
        values = frames[table].where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("rows"))
        keys = frames[ref].select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull())
        orphans = values.join(keys, col, "left_anti")
        parts.append(orphans.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit("orphan").alias("kind"), F.col(col).cast("string").alias("value"), "rows",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    frames = {name: tables.read_table(spark, root, name)
              for name in ("configs", "file_logs", "status_lookup", "process_properties")}
    return key_violations_of(frames)


def _as_text(cols) -> list[Column]:
    return [F.col(c).cast("string") for c in cols]


def merge_edits(configs: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert config edits into configs.

    * exact repeated edit rows count once;
    * an edit of an existing id: the latest ``edited_at`` wins (ties: the row
      whose values, as text in column order with nulls first, sort last) and
      replaces all columns; ``change`` is 'changed' when any value differs;
    * edits of unknown non-null ids are ignored;
    * edits without an id become new configs numbered after the largest id,
      in order of ``edited_at`` then ``file_name`` (then the other columns).
    """
    cols = CONFIG_COLUMNS
    edits = edits.select(*cols, "edited_at").distinct()
    existing = edits.where(F.col("config_id").isNotNull()).join(
        configs.select("config_id"), "config_id", "left_semi")
    pick = F.max(F.struct(F.col("edited_at"), F.struct(*_as_text(cols)).alias("txt"),
                          F.struct(*[F.col(c) for c in cols if c != "config_id"]).alias("v")))
    latest = existing.groupBy("config_id").agg(pick.alias("e")).select(
        "config_id", F.col("e.edited_at").alias("edited_at"), "e.v.*")

    old = configs.select(*cols, *(["last_modified"] if "last_modified" in configs.columns else []))
    o, n = old.alias("o"), latest.alias("n")
    joined = o.join(n, "config_id", "left")
    same = F.lit(True)
    for c in cols[1:]:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    has_edit = F.col("n.edited_at").isNotNull()
    changed = has_edit & ~same
    kept_time = (F.col("o.last_modified") if "last_modified" in configs.columns
                 else F.lit(None).cast("timestamp_ntz"))
    updated = joined.select(
        "config_id",
        *[F.when(has_edit, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols[1:]],
        F.when(changed, F.col("n.edited_at")).otherwise(kept_time).alias("last_modified"),
        F.when(changed, F.lit("changed")).otherwise(F.lit("unchanged")).alias("change"),
    )

    top = configs.agg(F.coalesce(F.max("config_id"), F.lit(0)).alias("top"))
    fresh = edits.where(F.col("config_id").isNull()).drop("config_id")
    # New ids follow edited_at, then file_name; the other columns (as text)
    # only break remaining ties, so the numbering is deterministic.
    rest = [F.col(c).cast("string").asc_nulls_first() for c in cols[1:] if c != "file_name"]
    numbered = with_row_id(fresh, [F.col("edited_at").asc_nulls_first(),
                                   F.col("file_name").asc_nulls_first(), *rest], id_col="_n")
    new_rows = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("top") + F.col("_n")).alias("config_id"), *cols[1:],
        F.col("edited_at").alias("last_modified"), F.lit("new").alias("change"),
    )
    return updated.unionByName(new_rows)


def _edit_key(cols) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def apply_edits(store: Store, edits: DataFrame, version: int) -> DataFrame:
    """Merge edits not applied before into the stored configs.

    Applied edits are logged by content, so a rerun with the same edits
    changes nothing.  Each merge writes a new numbered version of the table, and its
    log just before it: a version that was never completed counts for nothing.
    """
    edit_cols = [*CONFIG_COLUMNS, "edited_at"]
    keyed = edits.select(*edit_cols).withColumn("edit_key", _edit_key(edit_cols))
    logs = [store.read("control", f"applied_edits/v={v}") for v in range(1, version)]
    todo = reduce(lambda left, log: left.join(log, "edit_key", "left_anti"), logs, keyed).drop("edit_key")
    merged = merge_edits(store.read("control", f"configs/v={version - 1}"), todo)
    store.overwrite(keyed.select("edit_key").distinct(), "control", f"applied_edits/v={version}")
    return store.overwrite(merged, "control", f"configs/v={version}")


def merge_config_edits(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merge the submitted edits into a stored configs table and return it.

    With a ``store_dir``, the table kept there by earlier runs is carried on; edits that
    they applied change nothing any more.
    """
    store = Store(spark, store_dir or new_work_dir(spark, "configs"))
    if not store.exists("control", "configs/v=0"):
        store.overwrite(tables.configs(spark, root), "control", "configs/v=0")
    version = next(v for v in count(1) if not store.exists("control", f"configs/v={v}"))
    merged = apply_edits(store, tables.config_edits(spark, root), version)
    return merged.select(*CONFIG_COLUMNS, "last_modified", "change")
