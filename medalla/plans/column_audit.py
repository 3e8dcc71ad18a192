"""Which columns of fetched files landing keeps, drops or misses.

Files change their format from year to year. A renamed column is dropped silently, and its raw column stays empty; this
audit counts the values at stake before the files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla import spec
from medalla.operators.joins import sized_broadcast
from medalla.sources import csv_lines
from medalla.sources.tables import TableSet


def expected_columns(tables: TableSet) -> DataFrame:
    """(tipo_microdados, expected) of the business columns of the four raw tables."""
    rows = [(d.tipo, c) for d in spec.DOMAINS for c in tables[d.raw_table].columns if c not in spec.LINEAGE_COLUMNS]
    return tables.spark.createDataFrame(rows, "tipo_microdados string, expected string")


def filled_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """(download_id, column_name, filled_values): data lines with a value in the column.

    `layouts` has one row per file: delimiter and names, the column of each header cell. Header cells with the same name
    are one column, for which a line counts once. Lines are counted where they are read; one row a column is shuffled.
    """
    data = lines.where("line_number > 1 and line_text != ''").join(
        sized_broadcast(layouts, csv_lines.LAYOUT_BROADCAST_ROWS), "download_id")
    cells = data.select("download_id", "names", csv_lines.split_cells(F.col("line_text"), F.col("delimiter")).alias("cells"))
    named = F.transform("names", lambda name, at: F.when(csv_lines.clean_value(F.get(F.col("cells"), at)).isNotNull(), name))
    filled = cells.select("download_id", F.explode(F.array_distinct(named)).alias("column_name")).where("column_name is not null")
    return filled.groupBy("download_id", "column_name").agg(F.count("*").alias("filled_values"))


def audit_source_columns(tables: TableSet) -> DataFrame:
    """One row per fetched file and column that it has or should have.

    status is 'landed' for a column in both the file and its raw table, 'dropped' for one only in the file, and 'missing' for
    one only in the raw table. Names match if they differ in '_' at most. Files of unknown domains are left out.
    """
    plain = lambda name: F.replace(name, F.lit("_"), F.lit(""))
    lines, expected = tables["source_lines"], F.broadcast(expected_columns(tables))
    domains = expected.select("tipo_microdados").distinct()
    files = tables["file_downloads"].select("download_id", "tipo_microdados").dropDuplicates(["download_id"]).join(domains, "tipo_microdados", "left_semi")
    header = csv_lines.header_log(lines).join(files, "download_id")
    matched = header.join(expected.withColumn("_plain", plain("expected")).withColumnRenamed("tipo_microdados", "_tipo"),
                          (F.col("tipo_microdados") == F.col("_tipo")) & (plain("normalized_column_name") == F.col("_plain")), "left")
    columns = matched.select("download_id", "delimiter", "column_position", F.coalesce("expected", "normalized_column_name").alias("column_name"),
                             F.col("expected").isNotNull().alias("_known"))
    layouts = columns.groupBy("download_id", "delimiter").agg(F.array_sort(F.collect_list(F.struct("column_position", "column_name"))).alias("_h")).select(
        "download_id", "delimiter", F.col("_h.column_name").alias("names"))
    present = columns.groupBy("download_id", "column_name").agg(F.when(F.bool_or("_known"), "landed").otherwise("dropped").alias("status"))
    wanted = header.select("download_id", "tipo_microdados").distinct().join(expected, "tipo_microdados").select("download_id", F.col("expected").alias("column_name"))
    both = present.join(wanted, ["download_id", "column_name"], "full").join(filled_lines(lines, layouts), ["download_id", "column_name"], "left")
    return both.select("download_id", "column_name", F.coalesce("status", F.lit("missing")).alias("status"),
                       F.coalesce("filled_values", F.lit(0).cast("long")).alias("filled_values"))
