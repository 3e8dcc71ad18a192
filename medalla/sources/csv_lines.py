"""Parse fetched CSV files held as physical lines (download_id, line_number, line_text).

Line 1 of a file is its header. The delimiter is ';' when the header has strictly more
';' than ',', else ','. Cells follow CSV quoting with '"' (a doubled quote inside a
quoted cell is one quote; quoted cells may hold the delimiter). Empty lines are
skipped and not numbered; other data lines are numbered 1, 2, ... in line order.

Everything is built from JVM expressions: cells are cut with one compiled regular
expression per delimiter, row numbers come from ``number_in_order`` (no single-task
window per file), and per-file header facts (one row per file) meet the lines in a
join that is broadcast when the number of files is within a bound and otherwise left to
AQE, which splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.functions.text import normalize_name, strip_ws
from medalla.operators.joins import sized_broadcast
from medalla.operators.sequence import DEFAULT_BLOCK, number_in_order

# Per-file layouts hold a header array each; broadcast them up to this many files.
LAYOUT_BROADCAST_ROWS = 200_000

# One cell after its delimiter: a quoted cell ("" escapes a quote) with any text after its
# closing quote, or an unquoted run. Possessive, so long cells need no backtracking stack.
CELL_AFTER_SEMICOLON = r';("[^"]*+(?:""[^"]*+)*+"[^;]*|[^;]*)'
CELL_AFTER_COMMA = r',("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'
QUOTED_CELL = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def detect_delimiter(header: Column) -> Column:
    """';' when the header line has strictly more ';' than ',', else ','."""
    return F.when(count_char(header, ";") > count_char(header, ","), F.lit(";")).otherwise(F.lit(","))


def unquote(cell: Column) -> Column:
    """Strip the quotes of a quoted cell and turn doubled quotes inside into one; text after
    the closing quote stays."""
    inner = F.replace(F.regexp_extract(cell, QUOTED_CELL, 1), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"') & cell.rlike(QUOTED_CELL),
                  F.concat(inner, F.regexp_extract(cell, QUOTED_CELL, 2))).otherwise(cell)


def split_cells(line: Column, delimiter: Column) -> Column:
    """The line's cells (array<string>), unquoted and untrimmed. Lines without a quote
    character (the common case) are split on the literal delimiter, keeping trailing
    empty cells; only lines with quotes go through the quote-aware expression."""
    semi = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(CELL_AFTER_SEMICOLON), 1)
    comma = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_AFTER_COMMA), 1)
    quoted = F.transform(F.when(delimiter == ";", semi).otherwise(comma), unquote)
    plain = F.when(delimiter == ";", F.split(line, ";", -1)).otherwise(F.split(line, ",", -1))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def header_cells(lines: DataFrame) -> DataFrame:
    """One row per file: download_id, delimiter, header (array of raw header cells)."""
    head = lines.filter(F.col("line_number") == 1).select("download_id", "line_text").dropDuplicates(["download_id"])
    delim = detect_delimiter(F.col("line_text"))
    return head.select("download_id", delim.alias("delimiter"), split_cells(F.col("line_text"), delim).alias("header"))


def header_log(lines: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Header log per file: position (1-based), label (trimmed cell), normalized column
    name and delimiter. ``aliases`` maps exact labels to column names that the
    normalizing rule alone would not give. The Unicode fold runs on header cells only."""
    h = header_cells(lines).select("download_id", "delimiter", F.posexplode("header").alias("pos", "cell"))
    label = strip_ws(F.col("cell"))
    norm = normalize_name(label)
    if aliases:
        alias_map = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
        norm = F.coalesce(F.element_at(alias_map, label), norm)
    return h.select(
        "download_id", (F.col("pos") + 1).cast("int").alias("column_position"), label.alias("column_name"),
        norm.alias("normalized_column_name"), "delimiter",
    )


def numbered_data_lines(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Data lines (line_number > 1) with source_row_number; empty lines dropped."""
    data = lines.filter(F.col("line_number") > 1).select("download_id", "line_number", "line_text")
    numbered = number_in_order(data, ["download_id"], "line_number", F.col("line_text") != "",
                               "source_row_number", block_size)
    return numbered.filter(F.col("source_row_number").isNotNull())


def file_layouts(lines: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """One row per file: delimiter, normalized header names in order, header width."""
    log = header_log(lines, aliases)
    g = log.groupBy("download_id", "delimiter").agg(
        F.array_sort(F.collect_list(F.struct("column_position", "normalized_column_name"))).alias("_h"))
    return g.select("download_id", "delimiter",
                    F.transform("_h", lambda x: x["normalized_column_name"]).alias("names"),
                    F.size("_h").alias("width"))


def parsed_lines(lines: DataFrame, aliases: Mapping[str, str] | None = None,
                 block_size: int = DEFAULT_BLOCK, files: DataFrame | None = None) -> DataFrame:
    """Numbered data lines joined with their file layout and split into cells.
    ``files`` (one row per download_id) adds per-file columns such as run lineage; it
    is joined to the small layout table, not to the lines."""
    layouts = file_layouts(lines, aliases)
    if files is not None:
        layouts = layouts.join(files, "download_id", "left")
    data = numbered_data_lines(lines, block_size).join(
        sized_broadcast(layouts, LAYOUT_BROADCAST_ROWS), "download_id", "inner")
    return data.withColumn("cells", split_cells(F.col("line_text"), F.col("delimiter")))


def clean_value(cell: Column) -> Column:
    """Raw cell value: trimmed, empty becomes null."""
    return F.nullif(strip_ws(cell), F.lit(""))


def cells_long(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per data line and header position: (download_id, source_row_number,
    column_position, column_name, value, *keep). Short lines give nulls; extra cells
    are not output."""
    exploded = parsed.select("download_id", "source_row_number", "cells", *keep,
                             F.posexplode("names").alias("_pos", "column_name"))
    return exploded.select(
        "download_id", "source_row_number", (F.col("_pos") + 1).cast("int").alias("column_position"),
        "column_name", clean_value(F.get(F.col("cells"), F.col("_pos"))).alias("value"), *keep,
    )


def extra_cells(parsed: DataFrame) -> DataFrame:
    """Data lines with more cells than the header: extra values in order, untrimmed,
    empty strings kept (a trailing delimiter gives one empty extra)."""
    n = F.size("cells")
    return parsed.filter(n > F.col("width")).select(
        "download_id", "source_row_number", F.lit("csv_extra_columns").alias("error_type"),
        F.slice("cells", F.col("width") + 1, n - F.col("width")).alias("extra_values"),
        F.col("line_text").alias("raw_line_text"),
    )


def cells_wide(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per data line with one column per target raw column: the cell at the
    first header position whose normalized name is that column (null when the file
    has no such header or the line is short), trimmed, empty as null."""

    def cell_for(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name))
        return F.when(pos > 0, clean_value(F.get(F.col("cells"), (pos - 1).cast("int"))))

    return parsed.select(
        *[c for c in parsed.columns if c not in ("cells", "names", "width", "delimiter")],
        *[cell_for(c).alias(c) for c in columns],
    )
