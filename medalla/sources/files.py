"""Read fetched CSV files (plain or gzip, any of the probed encodings) from storage as
numbered physical lines, ready for ``csv_lines``.

Line numbers without a window: the text source reads each split sequentially, so
within a split ``monotonically_increasing_id`` grows by one per line. Per split only
the first id and the line count are aggregated (a small table); a running sum over a
file's splits gives each split's offset, and a line's number is offset + (id - first
id) + 1. A gzip file is one split, which the codec forces anyway.

Text comes back as the raw bytes of each line (the text source does not re-encode), so
each file is decoded with its own encoding: UTF-8 (the line reader already drops a
UTF-8 byte-order mark, so such files probe as utf-8 with the same text), or
ISO-8859-1 with bytes 0x80-0x9F mapped to their cp1252 characters for cp1252.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medalla.operators.joins import sized_broadcast


def _cp1252_high() -> tuple[str, str]:
    """Latin-1 characters U+0080..U+009F and the cp1252 characters of the same bytes
    (bytes cp1252 leaves undefined keep their Latin-1 code point)."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        src.append(chr(b))
        try:
            dst.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            dst.append(chr(b))
    return "".join(src), "".join(dst)


CP1252_FROM, CP1252_TO = _cp1252_high()
CP1252_UNDEFINED = r"[\x81\x8D\x8F\x90\x9D]"
BOM = "﻿"


def read_raw_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file_path, line_number, raw): every physical line of the files, 1-based, with
    its bytes (line terminators removed)."""
    scan = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").cast("binary").alias("raw"),
    )
    splits = scan.groupBy("file_path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    lines = scan.join(sized_broadcast(offsets), ["file_path", "_split"])
    return lines.select("file_path", (F.col("_off") + F.col("_id") - F.col("_first") + 1).cast("int").alias(
        "line_number"), "raw")


def probe_encodings(raw_lines: DataFrame) -> DataFrame:
    """(file_path, encoding) from all bytes of each file: utf-8 when every line is valid
    UTF-8, else cp1252, or latin-1 when a line holds a byte that cp1252 leaves undefined."""
    undefined = F.decode("raw", "ISO-8859-1").rlike(CP1252_UNDEFINED)
    g = raw_lines.groupBy("file_path").agg(
        F.bool_and(F.is_valid_utf8(F.col("raw").cast("string"))).alias("_utf8"), F.bool_or(undefined).alias("_undefined"))
    return g.select("file_path", F.when(F.col("_utf8"), "utf-8").when(F.col("_undefined"), "latin-1").otherwise(
        "cp1252").alias("encoding"))


def decode_line(raw: Column, encoding: Column, line_number: Column) -> Column:
    """Text of a raw line in the file's encoding. Bytes that are not valid UTF-8 in a file
    read as such become replacement characters."""
    utf8 = F.make_valid_utf8(raw.cast("string"))
    latin = F.decode(raw, "ISO-8859-1")
    sig = F.when(line_number == 1, F.regexp_replace(utf8, f"^{BOM}", "")).otherwise(utf8)
    return (
        F.when(encoding == "utf-8-sig", sig)
        .when(encoding == "cp1252", F.translate(latin, CP1252_FROM, CP1252_TO))
        .when(encoding == "latin-1", latin)
        .otherwise(utf8)
    )


def read_lines(spark: SparkSession, path: str | list[str], encoding: str | None = None) -> DataFrame:
    """(file_path, line_number, line_text, encoding): the files' lines decoded with one
    given encoding, or with each file's probed encoding when ``encoding`` is None."""
    raw = read_raw_lines(spark, path)
    if encoding is None:
        enc = sized_broadcast(probe_encodings(raw))
        raw = raw.join(enc, "file_path", "left")
    else:
        raw = raw.withColumn("encoding", F.lit(encoding))
    return raw.select("file_path", "line_number",
                      decode_line(F.col("raw"), F.col("encoding"), F.col("line_number")).alias("line_text"),
                      "encoding")


def lines_for_downloads(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach download ids to read lines: ``files`` maps file_path to download_id."""
    return lines.join(sized_broadcast(files.select("file_path", "download_id")), "file_path").select(
        "download_id", "line_number", "line_text")
