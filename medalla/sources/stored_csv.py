"""Records of CSV files held as bytes, one file per row.

Whole files are parsed, so quoted cells may hold line breaks. A file is read twice as a stream: once to see that it
unpacks and which encoding fits all its bytes, and once for its records, so memory does not grow with unpacked size.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODINGS = ("utf-8-sig", "cp1252", "latin-1")
_CHUNK = 1 << 20
_RECORDS_AT_ONCE = 2_000


def _open(content: bytes, packed: bool) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if packed else io.BytesIO(content)


def file_encoding(content: bytes, packed: bool) -> str:
    """The first of UTF-8, windows-1252 and ISO-8859-1 in which all bytes of a file are valid.

    Raises OSError, EOFError or zlib.error for a damaged gzip file.
    """
    decoders = {name: codecs.getincrementaldecoder(name)() for name in ENCODINGS}
    with _open(content, packed) as file:
        final = False
        while not final:
            chunk = file.read(_CHUNK)
            final = not chunk
            for name in list(decoders):
                try:
                    decoders[name].decode(chunk, final)
                except UnicodeDecodeError:
                    del decoders[name]
    return next(iter(decoders))


def file_records(content: bytes, packed: bool) -> Iterator[list[str]]:
    """Cells of each record, the header first, without empty lines."""
    encoding = file_encoding(content, packed)
    text = lambda: io.TextIOWrapper(_open(content, packed), encoding, newline="")
    with text() as file:
        first = file.readline().rstrip("\r\n")
    csv.field_size_limit(1 << 31)
    with text() as file:
        yield from filter(None, csv.reader(file, delimiter=";" if first.count(";") > first.count(",") else ","))


def read_records(files: DataFrame) -> DataFrame:
    """(file_id, source_row_number, cells, extra_cells, error) of the files (file_id, content, packed).

    Row 0 is the header, or has no cells if the file is empty; error tells what is wrong with a damaged file, which has no
    other rows. cells has a trimmed value for each header cell, null if empty or missing; extra_cells are further ones.
    """

    def rows(file_id: int, content: bytes, packed: bool) -> Iterator[tuple]:
        try:
            records = file_records(bytes(content), packed)
            header = next(records, None)
        except (OSError, EOFError, zlib.error) as problem:
            yield file_id, 0, None, [], str(problem) or "damaged file"
            return
        yield file_id, 0, header, [], None
        for number, record in enumerate(records, 1):
            cells = [cell.strip() or None for cell in record[: len(header)]]
            yield file_id, number, cells + [None] * (len(header) - len(cells)), record[len(header) :], None

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file_id", "source_row_number", "cells", "extra_cells", "error"]
        for batch in batches:
            waiting = []
            for file in zip(batch["file_id"], batch["content"], batch["packed"]):
                for row in rows(*file):
                    waiting.append(row)
                    if len(waiting) == _RECORDS_AT_ONCE:
                        yield pd.DataFrame(waiting, columns=columns)
                        waiting = []
            yield pd.DataFrame(waiting, columns=columns)

    schema = "file_id long, source_row_number int, cells array<string>, extra_cells array<string>, error string"
    return files.select("file_id", "content", F.col("packed").cast("boolean")).mapInPandas(parsed, schema)
