import gzip

import pytest

from medalla import jobs, spec
from medalla.plans import stored_files
from medalla.sources.stored_csv import file_encoding, file_records
from tests.helpers import table_set

FILES = "file_id long, instance_key string, ano_base string, tipo_microdados string, microdados_url string, stored_at timestamp_ntz, content binary"


def file(number, content, tipo=spec.FINANCE, packed=False, day=1):
    """A stored file made up for the test."""
    import datetime as dt

    url = f"https://files.example/2020/file_{number}.csv" + ".gz" * packed
    return 9_000_000_000 + number, "one", "2020", tipo, url, dt.datetime(2025, 1, day), bytearray(gzip.compress(content) if packed else content)


@pytest.mark.parametrize("content, encoding", [
    ("Região".encode(), "utf-8-sig"), ("﻿Região".encode(), "utf-8-sig"), ("Região €".encode("cp1252"), "cp1252"),
    ("Região".encode("latin-1") + b"\x81", "latin-1"), (b"a" * 3_000_000 + "ã".encode("cp1252"), "cp1252"), ("ã".encode() * 1_048_577, "utf-8-sig")])
def test_encoding_of_all_bytes(content, encoding):
    assert file_encoding(content, False) == encoding
    assert file_encoding(gzip.compress(content), True) == encoding


def test_records_with_quotes_and_line_breaks():
    text = 'a;"b;c";d\r\n\r\n"x\r\ny";"say ""no""" more;z"z\r\n"left open;\n'
    assert list(file_records(text.encode(), False)) == [["a", "b;c", "d"], ["x\r\ny", 'say "no" more', 'z"z'], ["left open;\n"]]
    long = "w" * 500_000
    assert list(file_records(f"a,b;c,d\n{long}\n".encode(), False)) == [["a", "b;c", "d"], [long]]
    assert list(file_records(b"", False)) == list(file_records(b"\n\n", False)) == []


def stored(spark):
    plain = b"UO;nomeUO;liquidacoesTotais\n1; IFX ;\"1.234,5\"\n\n2;;7;extra; \n3\n"
    broken = file(3, plain * 50, packed=True)
    files = [file(1, plain), file(2, "UO,nomeUO\n4,\"Açaí\nSul\"\n".encode("cp1252"), packed=True, day=2), (*broken[:-1], broken[-1][:40]),
             file(4, b""), file(5, b"UO;nomeUO\n"), file(6, b"a;b\n1;2\n", "Egressos"), file(7, b"not gzip", packed=False)]
    raw = {d.raw_table: spark.createDataFrame([], ", ".join(f"{c} string" for c in [*spec.LINEAGE_COLUMNS, *sorted({s.raw for s in d.columns if s.kind != 'null'} - set(spec.LINEAGE_COLUMNS))])) for d in spec.DOMAINS}
    return table_set(spark, {"stored_files": spark.createDataFrame(files, FILES), **raw})


def test_rows_are_routed(spark):
    rows = stored_files.routed_rows(stored(spark)).orderBy("file_id", "source_row_number").collect()
    assert [(r.file_id - 9_000_000_000, *r[1:]) for r in rows] == [
        (1, 1, "finance_src", None, ["1", "IFX", "1.234,5"], []),
        (1, 2, "finance_src", "csv_extra_columns", ["2", None, "7"], ["extra", " "]),
        (1, 3, "finance_src", None, ["3", None, None], []),
        (2, 1, "finance_src", None, ["4", "Açaí\nSul"], []),
        (6, 1, "quarantine", "unsupported_domain", ["1", "2"], [])]


def test_landing_twice_adds_nothing(spark, scratch):
    tables = stored(spark)
    for _ in range(2):
        done = {r.download_id - 9_000_000_000: (r.status, r.row_count_raw) for r in stored_files.land_stored_files(tables, scratch, "r1").collect()}
        assert done == {1: ("success", 3), 2: ("success", 1), 3: ("failed", 0), 4: ("success", 0), 5: ("success", 0), 6: ("failed", 1), 7: ("success", 0)}
        landed = spark.read.parquet(f"{scratch}/raw/finance_src").orderBy("raw_record_id").collect()
        assert [(r.uo, r.nome_uo, r.liquidacoes_totais) for r in landed] == [("1", "IFX", "1.234,5"), ("2", None, "7"), ("3", None, None), ("4", "Açaí\nSul", None)]
        assert len({r.raw_record_id for r in landed}) == 4
        assert spark.read.parquet(f"{scratch}/quarantine").count() == 2
        assert spark.read.parquet(f"{scratch}/download_columns").count() == 3 + 2 + 2 + 2 + 1
        assert spark.read.parquet(f"{scratch}/downloads").count() == 7


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_files(spark, which, request):
    rows = jobs.land_stored_files(spark, request.getfixturevalue(which)).collect()
    assert rows and len({(r.file_id, r.source_row_number) for r in rows}) == len(rows)
    assert not any("�" in (cell or "") for r in rows for cell in r.cells)
