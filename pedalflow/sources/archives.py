"""Monthly trip archives: ZIP files of CSV members.

An archive is landed as ``.../year=YYYY/month=MM/YYYYMM-tripdata.zip``.  Reading
happens in two steps that both run on the executors:

1. ``read_zip_lines`` opens each archive in a Python task (ZIP has no Spark
   codec) and yields the text lines of every member as rows
   ``(archive, member, line_no, line)``.  A ZIP cannot be split, so unzipping
   runs one task per archive, with rows leaving in bounded chunks; the lines
   are then rebalanced so that parsing spreads over the whole cluster.
2. ``archive_records`` turns those lines into typed trip records with
   built-in expressions: header names are cleaned per member and every record
   is mapped to the 13 trip columns by its member's header.

Tables that already hold archive lines in that shape go straight to step 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.names import clean_name_column
from pedalflow.operators.joins import join_small
from pedalflow.operators.trips import coerce_trips, with_staging_partition
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.session import scratch_path

LINE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Year and month of an archive, from its landing path.
_PATH_YEAR = r"year=(\d{4})"
_PATH_MONTH = r"month=(\d{2})"

_CHUNK_ROWS = 50_000


def _unzip_lines(batches):
    """Executor side of ``read_zip_lines``: self-contained, standard library only."""
    import io
    import zipfile

    import pandas as pd

    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            buf = {"archive": [], "member": [], "line_no": [], "line": []}
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    with zf.open(info) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8", errors="replace", newline="")
                        for no, line in enumerate(text, start=1):
                            buf["archive"].append(path)
                            buf["member"].append(info.filename)
                            buf["line_no"].append(no)
                            buf["line"].append(line.rstrip("\r\n"))
                            if len(buf["line"]) >= _CHUNK_ROWS:
                                yield pd.DataFrame(buf)
                                buf = {"archive": [], "member": [], "line_no": [], "line": []}
            if buf["line"]:
                yield pd.DataFrame(buf)


def read_zip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every member of the ZIP archives under ``path`` (a file, folder or glob)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return _unzip(files)


def _unzip(files: DataFrame) -> DataFrame:
    """Lines of ``(path, content)`` archive rows, spread evenly for the parse.

    They are written once to the shared checkpoint folder: parsing looks at headers
    first and at records later, and must not open each archive again.
    """
    path = scratch_path(files.sparkSession, "archive-lines")
    files.mapInPandas(_unzip_lines, LINE_SCHEMA).hint("rebalance").write.parquet(path)
    return files.sparkSession.read.schema(LINE_SCHEMA).parquet(path)


def read_months(spark: SparkSession, root: str, first_month: str | None = None,
                last_month: str | None = None) -> DataFrame:
    """Text lines of the archives landed under ``root/year=YYYY/month=MM/`` whose
    month lies in the inclusive ``YYYY-MM`` range (a backfill, or one run month).

    Partition discovery turns the folder names into ``year`` and ``month``
    columns, so the range prunes whole folders before any archive is opened; a
    month that was never landed is simply absent.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("basePath", root)
        .load(root)
    )
    month_no = F.col("year").cast("int") * 100 + F.col("month").cast("int")
    if first_month:
        files = files.where(month_no >= F.lit(_month_number(first_month)))
    if last_month:
        files = files.where(month_no <= F.lit(_month_number(last_month)))
    return _unzip(files.select("path", "content"))


def _month_number(month: str) -> int:
    """``YYYY-MM`` as the integer YYYYMM."""
    year, mon = month.split("-")
    return int(year) * 100 + int(mon)


def is_csv_member(member: Column) -> Column:
    """A ``.csv`` member that is neither hidden nor under ``__MACOSX/``."""
    last_part = F.element_at(F.split(member, "/"), -1)
    return (
        member.endswith(".csv")
        & ~last_part.startswith(".")
        & ~member.startswith("__MACOSX/")
        & ~member.contains("/__MACOSX/")
    )


def archive_month_of(archive: Column) -> Column:
    """``YYYY-MM`` of an archive path (NULL when the path carries no month)."""
    y = F.regexp_extract(archive, _PATH_YEAR, 1)
    m = F.regexp_extract(archive, _PATH_MONTH, 1)
    return F.when((y != "") & (m != ""), F.concat_ws("-", y, m))


def _split_csv(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line (comma separated, double-quote quoting) as an array."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE", "maxColumns": str(max(width + 1, 20480))})
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def csv_width(lines: DataFrame) -> int:
    """The most fields that any CSV header among ``lines`` can name: its commas plus one."""
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    headers = lines.where((F.col("line_no") == 1) & is_csv_member(F.col("member")))
    return (headers.agg(F.max(commas)).first()[0] or 0) + 1


def select_months(lines: DataFrame, first_month: str | None = None,
                  last_month: str | None = None) -> DataFrame:
    """Lines of archives whose ``YYYY-MM`` lies in the inclusive range; absent months are skipped."""
    month = archive_month_of(F.col("archive"))
    cond = F.lit(True)
    if first_month:
        cond = cond & (month >= F.lit(first_month))
    if last_month:
        cond = cond & (month <= F.lit(last_month))
    return lines.where(cond)


def member_headers(lines: DataFrame, width: int) -> DataFrame:
    """Cleaned header names of every CSV member: one small row per file.

    A name that is empty or cleans to nothing is NULL and keeps its position.
    Raises when an archive holds no CSV member, or when two header names of one
    member clean to the same text.
    """
    firsts = lines.where(F.col("line_no") == 1).select(
        "archive", "member", F.col("line").alias("header")
    )
    firsts = firsts.withColumn("is_csv", is_csv_member(F.col("member")))

    no_csv = (
        firsts.groupBy("archive").agg(F.max("is_csv").alias("has_csv"))
        .where(~F.col("has_csv")).select("archive").collect()
    )
    if no_csv:
        names = ", ".join(sorted(r["archive"] for r in no_csv))
        raise ValueError(f"no CSV member in archive(s): {names}")

    names = F.transform(_split_csv(F.col("header"), width), lambda x: F.nullif(clean_name_column(x), F.lit("")))
    headers = firsts.where("is_csv").select("archive", "member", names.alias("names"))
    named = F.array_compact("names")
    clashes = headers.where(F.size(F.array_distinct(named)) < F.size(named)).collect()
    if clashes:
        bad = ", ".join(f"{r['archive']}:{r['member']}" for r in clashes)
        raise ValueError(f"header names collide after cleaning in {bad}")
    # The field position of every trip column is resolved here, once per file,
    # so records only index their fields instead of searching the header.
    positions = [F.array_position("names", c).cast("int").alias(_position(c)) for c in TRIP_COLUMNS]
    return headers.select("archive", "member", "names", *positions)


def _position(column: str) -> str:
    return f"pos_{column}"


def archive_records(lines: DataFrame, first_month: str | None = None,
                    last_month: str | None = None, keep_archive: bool = False) -> DataFrame:
    """Typed trip records of archive lines, with text ``year`` and two-digit ``month``.

    Only CSV members are read.  Empty fields are NULL, times must read
    ``YYYY-MM-DD HH:MM:SS[.fraction]``, ids and names stay text, coordinates are
    doubles.  ``year``/``month`` come from ``started_at``, or from the archive
    path when it is NULL.  ``keep_archive`` keeps the ``archive`` path column.
    """
    lines = select_months(lines, first_month, last_month)
    width = csv_width(lines)
    headers = member_headers(lines, width)
    body = lines.where(
        (F.col("line_no") > 1) & (F.col("line") != "") & is_csv_member(F.col("member"))
    ).select("archive", "member", "line")
    # One header row per file: broadcast when the count allows, else a shuffle join.
    joined = join_small(body, headers, ["archive", "member"], "inner")
    fields = joined.select(
        "archive",
        _split_csv(F.col("line"), width).alias("fields"),
        *[_position(c) for c in TRIP_COLUMNS],
    )

    def field(name: str) -> Column:
        pos = F.col(_position(name))
        value = F.when(pos > 0, F.element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
        return F.nullif(value, F.lit(""))

    typed = coerce_trips(fields.select(*[field(c).alias(c) for c in TRIP_COLUMNS], "archive"))
    landed = F.concat(archive_month_of(F.col("archive")), F.lit("-01")).try_cast("date")
    staged = with_staging_partition(typed, landed)
    return staged if keep_archive else staged.drop("archive")
