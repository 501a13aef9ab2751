"""Parse a large feed file in many tasks.

A file is cut at line ends into pieces.  Whether a piece begins inside a quoted field
depends on all text before it, but each piece can say by itself how it ends in either case.
These answers, two flags per piece, are combined in file order, which tells where records
really begin.  A record that runs over a piece's end is joined up with its rest; then
every piece is parsed like a file of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import pinned
from feedloom.sources import feeds
from feedloom.sources.feeds import Dialect

PIECE_CHARS = 1 << 20
LINES_BITS = 14


def cell_pieces(files: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Cut the ``content`` of each file into numbered pieces of whole lines (``piece``, ``text``)."""
    parts = F.regexp_extract_all(feeds.decoded_text(F.col("content")), F.lit(f"(?s).{{1,{piece_chars}}}+[^\\n]*+\\n?"), F.lit(0))
    return files.select(*(c for c in files.columns if c != "content"), F.posexplode(parts).alias("piece", "text"))


def landed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the text files in a folder, each file read in many tasks (``file_path``, ``piece``, ``text``).

    Spark reads a file by ranges of bytes.  The lines of one range come in order, and
    ``piece`` orders the ranges; its numbers have gaps.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    grouped = lines.groupBy("file_path", "block", F.shiftright("at", LINES_BITS).alias("part")).agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("lines"))
    text = F.concat(F.array_join(F.transform("lines", lambda line: line["value"]), "\n"), F.lit("\n"))
    return grouped.select("file_path", F.struct("block", "part").alias("piece"), text.alias("text"))


def _starts(pieces: DataFrame, d: Dialect, by: Sequence[str]) -> DataFrame:
    """For each piece whether it starts ``inside`` a quoted field, how many characters of it end the
    record from before (``rest``, 0 if it doesn't end here), and the piece in which that record began."""
    def unfinished(text):
        return F.coalesce(F.regexp_replace(text, feeds.whole_records_pattern(d), F.lit("")) != "", F.lit(False))

    rest = F.coalesce(F.length(F.regexp_substr("text", feeds.rest_of_record_pattern(d))), F.lit(0))
    ends = pieces.withColumn("opens", unfinished(F.col("text"))).withColumn("rest", rest)
    stays = (F.col("rest") == 0) | unfinished(F.substring("text", F.col("rest") + 1, F.length("text")))
    ends = ends.select(*by, "piece", "opens", "rest", stays.alias("stays"))

    onward = Window.partitionBy(*by).orderBy("piece")
    before = onward.rowsBetween(Window.unboundedPreceding, -1)
    # A piece either ends the same way however it starts, or keeps the state, or flips it.
    flips = F.col("opens") & ~F.col("stays")
    ends = ends.withColumn("flips", F.sum(flips.cast("int")).over(onward.rowsBetween(Window.unboundedPreceding, 0)))
    sure = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "flips")), ignorenulls=True).over(before)
    ends = ends.withColumn("sure", sure)
    since = F.col("flips") - flips.cast("int") - F.coalesce("sure.flips", F.lit(0))
    ends = ends.withColumn("inside", F.coalesce("sure.opens", F.lit(False)) != (since % 2 == 1))
    begins = F.when(~F.col("inside") | (F.col("rest") > 0), F.col("piece"))
    return ends.select(*by, "piece", "inside", "rest", F.last(begins, ignorenulls=True).over(before).alias("owner"),
                       F.coalesce(F.lead("inside").over(onward), F.lit(False)).alias("runs_on"))


def whole_record_texts(pieces: DataFrame, d: Dialect, by: Sequence[str]) -> DataFrame:
    """The same text in pieces that begin and end with whole records."""
    own = [c for c in pieces.columns if c not in ("piece", "text")]
    placed = pieces.join(_starts(pieces, d, by), [*by, "piece"])
    rest, text, inside = F.col("rest"), F.col("text"), F.col("inside")
    body = F.when(~inside, text).otherwise(F.when(rest > 0, F.substring(text, rest + 1, F.length(text))))
    whole = placed.where(~F.col("runs_on")).select(*own, "piece", body.alias("text")).where("text IS NOT NULL")
    # Only records that run over a border are brought together.
    begun = placed.where("runs_on").select(*own, F.col("piece").alias("owner"), "piece", body.alias("text"))
    ended = placed.where("inside").select(*own, "owner", "piece", F.when(rest > 0, F.substring(text, F.lit(1), rest)).otherwise(text).alias("text"))
    parts = begun.unionByName(ended).where("text IS NOT NULL").groupBy(*own, F.col("owner").alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("piece").alias("at"), "text"))).alias("parts"))
    return whole.unionByName(parts.select(*own, "piece", F.array_join(F.transform("parts", lambda part: part["text"]), "").alias("text")))


def data_records(pieces: DataFrame, d: Dialect, by: Sequence[str]) -> DataFrame:
    """One row per data record, as ``feeds.data_records`` gives them for whole files.

    ``by`` names the columns that tell files apart; all columns but ``piece`` and ``text``
    are kept and must be the same throughout a file.  A quoted field must close before
    the delimiter or line end, unless all of it stands in one piece.
    """
    own = [c for c in pieces.columns if c not in ("piece", "text")]
    skip = F.greatest(F.coalesce(d.skip, F.lit(1)), F.lit(0))
    lines = whole_record_texts(pieces, d, by).select(*own, "piece", feeds.split_records(F.col("text"), d).alias("lines")).where("lines IS NOT NULL")
    lines = pinned(lines, "piece-records")

    filled = F.transform("lines", lambda line: line != "")
    before = Window.partitionBy(*by).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.select(*by, "piece", skip.alias("skip"), F.size("lines").alias("n"), F.size(F.filter(filled, lambda f: f)).alias("n_filled"),
                          F.slice(filled, F.lit(1), skip).alias("first"))
    counts = counts.withColumn("skip", F.greatest(F.col("skip") - F.coalesce(F.sum("n").over(before), F.lit(0)), F.lit(0)).cast("int"))
    records = F.col("n_filled") - F.size(F.filter(F.slice("first", F.lit(1), F.col("skip")), lambda f: f))
    counts = counts.select(*by, "piece", F.col("skip").alias("skipped"), F.coalesce(F.sum(records).over(before), F.lit(0)).alias("records_before"))

    data = F.filter(F.slice("lines", F.col("skipped") + 1, F.greatest(F.size("lines"), F.lit(1))), lambda line: line != "")
    found = lines.join(counts, [*by, "piece"]).select(*own, "records_before", F.posexplode(data).alias("at", "raw_record"))
    return found.select(*own, (F.col("records_before") + F.col("at") + 1).cast("long").alias("record_no"), "raw_record")
