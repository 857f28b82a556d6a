"""Event intake files: headerless, tab-separated, CSV-quoted records.

Field order in the files is type, createdat, repoid, reponame, userid, username,
repolanguage, forkid, forkname.  An unquoted empty field is null, ``""`` is the
empty string, a doubled quote inside quotes is one quote, and quoted fields may
hold tabs and newlines.  ``createdat`` is a zone-less time with optional fraction.

Quotes may stand anywhere in a field and hold tabs and newlines, so whether a newline ends a
record depends on the quotes before it.  Files are nevertheless read in blocks by many tasks: each
block counts its quotes and the record starts it has in either case, a running sum over a file's
few blocks then settles which case holds.  A blank line is a record, with one field.  A newline at
the end of a file ends its last record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.schemas import EVENT_TSV_FIELDS
from pluvio.session import materialize

INTAKE_FILE_NAME = "parsed_events.tsv"

_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# A field with the tab before it; possessive, so long fields need no deep recursion.
_FIELD = r'\t((?:[^"\t]++|"(?:[^"]++|"")*+")*+)'
_QUOTED = r'"((?:[^"]++|"")*+)"'

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}  # a carriage return belongs to the text


def file_lines(reader, root: str, file_name: str = INTAKE_FILE_NAME) -> DataFrame:
    """Lines of the files named exactly ``file_name`` anywhere below ``root``, with their file and place.

    ``reader`` is a session's ``read`` or ``readStream``.
    """
    lines = reader.format("text").options(**_TEXT_OPTIONS, pathGlobFilter=file_name).load(root)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )


def root_path(spark: SparkSession, root: str) -> str:
    """The path of ``root`` as file URIs write it: absolute, without scheme and authority."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.isAbsolute():
        path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    return path.toUri().getRawPath().rstrip("/")


def relative_path(file_uri: Column, root: str) -> Column:
    """The part of a file URI below ``root``, a path by :func:`root_path`; fails for a file elsewhere."""
    path = F.regexp_replace(file_uri, "^[^:/]+:(//[^/]*)?(?=/)", "")
    below = F.substring(path, len(root) + 2, 1_000_000)
    decoded = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    outside = F.raise_error(F.concat(F.lit("not below the archive root: "), file_uri)).cast("string")
    return F.when(F.startswith(path, F.lit(root + "/")), decoded).otherwise(outside)


def numbered_records(lines: DataFrame, root: str) -> DataFrame:
    """``path`` (below ``root``), ``record_no`` (1-based within the file) and text of each ``record`` in ``lines``."""
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = placed.withColumn("quotes", quotes).withColumn(
        "closed", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 0  # if the block starts outside of quotes
    )
    in_block = materialize(
        counted.withColumn("starts_closed", F.count_if("closed").over(so_far)).withColumn(
            "starts_open", F.count_if(~F.col("closed")).over(so_far)
        ),
        "intake-lines",
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        in_block.groupBy("file", "block")
        .agg(F.sum("quotes").alias("quotes"), F.max("starts_closed").alias("if_closed"), F.max("starts_open").alias("if_open"))
        .withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
        .withColumn("starts", F.when(F.col("open"), F.col("if_open")).otherwise(F.col("if_closed")))
        .select("file", "block", "open", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records_before"))
    )
    starts_here = F.when(F.col("open"), F.col("starts_open")).otherwise(F.col("starts_closed"))
    numbered = in_block.join(blocks, ["file", "block"]).select(
        "file",
        (F.col("records_before") + starts_here).alias("record_no"),
        ((F.col("closed") != F.col("open")) & (F.col("quotes") % 2 == 0)).alias("whole"),
        "block",
        "at",
        "line",
    )
    # Only records of several lines have to be put together.
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    joined = numbered.where("NOT whole").groupBy("file", "record_no").agg(
        F.array_join(F.transform(pieces, lambda piece: piece["line"]), "\n").alias("record")
    )
    records = numbered.where("whole").select("file", "record_no", F.col("line").alias("record")).union(joined)
    path = relative_path(F.col("file"), root_path(lines.sparkSession, root))
    return records.select(path.alias("path"), F.col("record_no").cast("bigint").alias("record_no"), "record")


def _field(raw: Column) -> Column:
    """The value of a field as written in the file."""
    unquoted = F.replace(F.regexp_replace(raw, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    return F.when(raw != "", F.when(F.contains(raw, F.lit('"')), unquoted).otherwise(raw))


def typed_records(records: DataFrame) -> DataFrame:
    """Event fields of numbered records, with createdat as a time, and a ``problem`` (null for a well-formed one)."""
    with_tab = F.concat(F.lit("\t"), "record")
    split = records.select("path", "record_no", with_tab.alias("text"), F.regexp_extract_all(with_tab, F.lit(_FIELD), F.lit(1)).alias("raw"))
    # An unclosed quote leaves a part of the record in no field.
    whole = F.length(F.array_join("raw", "\t")) + 1 == F.length("text")
    fields = {name: _field(F.get("raw", F.lit(at))) for at, name in enumerate(EVENT_TSV_FIELDS)}
    time = fields.pop("createdat")
    found = split.select(
        "path",
        "record_no",
        (whole & (F.size("raw") == len(EVENT_TSV_FIELDS))).alias("complete"),
        time.alias("time"),
        *(value.alias(name) for name, value in fields.items()),
    ).withColumn("createdat", F.when(F.col("time").rlike(_TIME_PATTERN), F.col("time").try_cast("timestamp_ntz")))
    problem = F.when(~F.col("complete"), "field_count").when(F.col("createdat").isNull(), "bad_time")
    return found.select("path", "record_no", "type", "createdat", *EVENT_TSV_FIELDS[2:], problem.alias("problem"))


def load_events_tsv(spark: SparkSession, root: str, file_name: str = INTAKE_FILE_NAME) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of every intake file below ``root``.

    rows: path, record_no and the typed event fields of each well-formed record.
    rejects: path, record_no and problem ('field_count' or 'bad_time') of the others.
    """
    typed = typed_records(numbered_records(file_lines(spark.read, root, file_name), root))
    rows = typed.where(F.col("problem").isNull()).drop("problem")
    rejects = typed.where(F.col("problem").isNotNull()).select("path", "record_no", "problem")
    return rows, rejects


def event_log_rows(rows: DataFrame) -> DataFrame:
    """Typed intake rows in the event log's column order (id first), ids already assigned."""
    return rows.select(
        "id", "type", "repoid", "reponame", "userid", "username", "repolanguage", "forkid", "forkname", "createdat"
    )
