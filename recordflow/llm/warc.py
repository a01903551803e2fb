"""Web archives (WARC 1.1) in which repeated payloads are revisit records.

Headers meet by payload digest; of equal payloads one record keeps the content
and the others refer to it.  Archives are text parts that any WARC reader can
read one after another.

The reader takes the archives of any number of runs and writers.  It splits them
where a record may begin.  A payload can look like that too; then the length that
its record declares tells which pieces belong together.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import sized, stored
from recordflow.session import new_output_dir
from recordflow.sources.tables import read_table

_LINE, _GAP = "\r\n", "\r\n\r\n"
#: What stands between two records, up to the last digit of the version.
_NEXT = f"{_GAP}WARC/1."
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(digest, original): the largest ``page_id`` of each payload that several records share."""
    return (pages.filter(F.col("_bytes") >= least_bytes).groupBy(F.col("_digest").alias("digest"))
            .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1 AND original IS NOT NULL").drop("n"))


def _line(name: str, value: Column | str) -> Column:
    """A header line; none for a null value.  Line ends inside values are percent-encoded."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_LINE)), F.lit(""))


def write_archives(pages: DataFrame, path: str | None = None, least_bytes: int = 1000) -> str:
    """Write one record per row of (page_id, url, html); returns the folder.

    Of equal payloads of ``least_bytes`` or more, the one with the largest
    ``page_id`` is a response and the rest are revisits of it.  Null html is an
    empty payload.  Rows that repeat the largest id are responses too, and rows
    without id revisit like others.
    """
    spark = pages.sparkSession
    run = uuid.uuid4()
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("_digest"),
                        F.octet_length(payload).cast("long").alias("_bytes"))
    known = stored(originals(rows, least_bytes), "warc-originals")
    found = rows.join(sized(known, 80), rows["_digest"] == known["digest"], "left")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit(f"<urn:page:{run}:"), F.coalesce(page.cast("string"), F.lit("")),
                        F.lit(">"))

    revisit = original.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", F.col("_bytes")), F.lit(_LINE))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                        "yyyy-MM-dd'T'HH:mm:ss'Z'")
    start = F.concat(F.lit("WARC/1.1\r\n"), _line("WARC-Warcinfo-ID", f"<urn:uuid:{run}>"))
    records = found.select(F.concat(
        start, _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", record_id(F.col("page_id"))), _line("WARC-Date", now),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        F.when(revisit, F.concat(_line("WARC-Profile", _PROFILE),
                                 _line("WARC-Refers-To", record_id(original)))).otherwise(""),
        _line("Content-Type", "application/http;msgtype=response"),
        _line("Content-Length", F.octet_length(block)), F.lit(_LINE), block).alias("value"))
    about = "software: recordflow\r\nformat: WARC File Format 1.1\r\n"
    info = spark.range(1, numPartitions=1).select(F.concat(
        start, _line("WARC-Type", "warcinfo"), _line("WARC-Record-ID", f"<urn:uuid:{run}>"),
        _line("WARC-Date", now), _line("Content-Type", "application/warc-fields"),
        _line("Content-Length", str(len(about))), F.lit(_LINE + about)).alias("value"))
    path = path or new_output_dir(spark, "warc")
    records.union(info).write.option("lineSep", _GAP).text(path)
    return path


def _header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)(?:^|\n){name}: *([^\r]*)", 1)


def _number_records(pieces: pd.DataFrame) -> pd.DataFrame:
    """Give the pieces of one file, of which only sizes are here, the number of their record."""
    pieces = pieces.sort_values(["block", "at"])
    records, record, missing = [], -1, 0
    for size, short in zip(pieces["size"], pieces["missing"]):
        if missing > 0:
            missing -= len(_NEXT) + size
        else:
            record, missing = record + 1, short
        records.append(record)
    return pieces.assign(record=records)[["file", "at", "record"]]


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(value, head, missing) of every record; ``missing`` is below 0 if bytes follow the content.

    Only files with a record that goes on beyond its piece are put together anew.
    """
    def measured(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("head", F.substring_index("value", _GAP, 1))
        size = F.octet_length("head") + len(_GAP) + F.coalesce(
            _header("Content-Length").try_cast("long"), F.lit(0))
        return rows.withColumn("missing", size - F.octet_length("value"))

    pieces = measured(spark.read.option("lineSep", _NEXT).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")))
    torn = stored(pieces.filter("missing > 0").select("file").distinct(), "torn-archives")
    whole = pieces.join(torn, "file", "left_anti").select("value", "head", "missing")
    if not torn.limit(1).count():
        return whole
    parts = pieces.join(torn, "file", "left_semi")
    numbers = parts.select("file", "block", "at", F.octet_length("value").alias("size"), "missing") \
        .groupBy("file").applyInPandas(_number_records, "file string, at long, record long")
    joined = parts.join(numbers, ["file", "at"]).groupBy("file", "record").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("block", "at", "value"))), lambda p: p["value"]), _NEXT)
        .alias("value"))
    return whole.unionAll(measured(joined).select("value", "head", "missing"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_digest, payload_bytes, html) of all pages.

    Size and digest of a response come from its content, those of a revisit
    from its headers; a revisit has no html.  Pages of other writers have no
    ``page_id``.  Records of other types are left out.
    """
    page = r"<urn:page:[^:]*:(-?\d*)>"
    parsed = (_records(spark, path).withColumn("record_type", _header("WARC-Type"))
              .filter(F.col("record_type").isin("response", "revisit"))
              .withColumn("block", F.expr("substr(value, length(head) + 5, "
                                          "length(value) - length(head) - 4 + least(missing, 0))"))
              .withColumn("http", F.substring_index("block", _GAP, 1)))
    response = F.col("record_type") == "response"
    content = F.expr("substr(block, length(http) + 5)")
    length = F.regexp_extract("http", r"(?i)Content-Length: *(\d+)", 1).try_cast("long")

    def number(name: str) -> Column:
        return F.regexp_extract(_header(name), page, 1).try_cast("long")

    return (parsed.withColumn("html", F.when(response, content)).select(
        number("WARC-Record-ID").alias("page_id"), _header("WARC-Target-URI").alias("url"),
        "record_type", number("WARC-Refers-To").alias("refers_to"),
        F.coalesce(F.sha1(F.col("html").cast("binary")),
                   F.substring_index(_header("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        F.coalesce(F.octet_length("html").cast("long"), length).alias("payload_bytes"), "html"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the written archives say of each page: payload, digest and whether it is a revisit."""
    path = write_archives(read_table(spark, data_dir, "pages"))
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest",
                                             "record_type", "refers_to")
