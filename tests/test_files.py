import gzip
import os

from medalla.sources import csv_lines, files


def _write(folder):
    os.makedirs(folder, exist_ok=True)
    # Made-up file contents for the test.
    with open(f"{folder}/servidores_2024.csv", "wb") as f:
        f.write("Classe;Instituição;Número_de_registros\r\nD;IFPR – X;1\r\n\r\nE;IFSC;2\r\n".encode("cp1252"))
    with gzip.open(f"{folder}/microdados_2024_matriculas.csv.gz", "wb") as f:
        f.write("Código da Matricula;Nome\n123;Alice\n456;Bruno\n".encode("utf-8"))
    with open(f"{folder}/bom.csv", "wb") as f:
        f.write("﻿a,b\n1,2\n".encode("utf-8"))


def test_read_lines_numbers_and_decodes(spark, scratch):
    _write(scratch)
    lines = files.read_lines(spark, scratch).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.file_path), []).append((r.line_number, r.line_text, r.encoding))
    cp = sorted(by_file["servidores_2024.csv"])
    assert [x[2] for x in cp] == ["cp1252"] * 4
    assert [x[1] for x in cp] == ["Classe;Instituição;Número_de_registros", "D;IFPR – X;1", "", "E;IFSC;2"]
    gz = sorted(by_file["microdados_2024_matriculas.csv.gz"])
    assert gz == [(1, "Código da Matricula;Nome", "utf-8"), (2, "123;Alice", "utf-8"), (3, "456;Bruno", "utf-8")]
    # The line reader drops a UTF-8 byte-order mark itself; the text is the same.
    assert [x[1] for x in sorted(by_file["bom.csv"])] == ["a,b", "1,2"]


def test_files_feed_the_parser(spark, scratch):
    _write(scratch)
    lines = files.read_lines(spark, scratch)
    ids = lines.select("file_path").distinct().selectExpr(
        "file_path", "cast(crc32(file_path) as bigint) as download_id")
    parsed = csv_lines.parsed_lines(files.lines_for_downloads(lines, ids))
    rows = sorted((r.source_row_number, r.cells[0]) for r in parsed.collect() if r.names[0] == "classe")
    assert rows == [(1, "D"), (2, "E")]


def test_line_numbers_across_splits(spark, scratch):
    path = f"{scratch}/big.csv"
    with open(path, "w") as f:
        for i in range(1, 20001):
            f.write(f"{i};{'x' * (i % 7)}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = files.read_raw_lines(spark, path).selectExpr("line_number", "cast(raw as string) as t").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000
    assert all(int(r.t.split(";")[0]) == r.line_number for r in got)


def test_encoding_is_decided_by_all_bytes(spark, scratch):
    # Made-up files: the first accented letter comes after 64 KiB; a byte that cp1252 lacks; a broken UTF-8 file.
    plain = b"1;plain\n" * 10_000
    for name, last in [("late", "é – ü".encode("cp1252")), ("undefined", b"\xe9\x81"), ("utf8", "é – ü".encode())]:
        with open(f"{scratch}/{name}.csv", "wb") as f:
            f.write(plain + last + b"\n")
    last = files.read_lines(spark, scratch).filter("line_number = 10001").collect()
    got = {os.path.basename(r.file_path): (r.encoding, r.line_text) for r in last}
    assert got == {"late.csv": ("cp1252", "é – ü"), "undefined.csv": ("latin-1", "é\x81"), "utf8.csv": ("utf-8", "é – ü")}
    forced = files.read_lines(spark, f"{scratch}/late.csv", "utf-8").filter("line_number = 10001").first()
    assert forced.line_text == "\ufffd \ufffd \ufffd"


def test_land_stored_files(spark, scratch):
    import datetime as dt

    from medalla import spec
    from medalla.plans import ingest
    from tests.helpers import table_set

    folder = f"{scratch}/in"
    _write(folder)
    staff_path = f"file:{folder}/servidores_2024.csv"
    enrol_path = f"file:{folder}/microdados_2024_matriculas.csv.gz"
    paths = spark.createDataFrame([(staff_path, 11), (enrol_path, 12)], "file_path string, download_id long")
    t0 = dt.datetime(2026, 1, 1)
    downloads = spark.createDataFrame(
        [(11, "r", "i", "2024", spec.STAFF, "u11", "servidores_2024.csv", "", None, "running", t0, None),
         (12, "r", "i", "2024", spec.ENROLMENT, "u12", "microdados_2024_matriculas.csv.gz", "", None, "running", t0, None)],
        "download_id long, run_id string, instance_key string, ano_base string, tipo_microdados string, "
        "microdados_url string, source_file_name string, source_file_sha256 string, row_count_raw long, status string, "
        "started_at timestamp, finished_at timestamp")
    raw_schema = {d.raw_table: ", ".join(
        [f"{c} {'bigint' if c in ('raw_record_id', 'download_id') else 'int' if c == 'source_row_number' else 'timestamp' if c == 'ingested_at' else 'string'}"
         for c in spec.LINEAGE_COLUMNS] + [f"{c} string" for c in cols])
        for d, cols in [(spec.ENROLMENT_DOMAIN, ["codigo_da_matricula", "nome"]),
                        (spec.EFFICIENCY_DOMAIN, ["ano"]),
                        (spec.STAFF_DOMAIN, ["classe", "instituicao", "numero_de_registros"]),
                        (spec.FINANCE_DOMAIN, ["uo"])]}
    frames = {name: spark.createDataFrame([], schema) for name, schema in raw_schema.items()}
    frames["file_downloads"] = downloads
    t = table_set(spark, frames)
    landed = {r.download_id: r.landed_rows for r in ingest.land_stored_files(t, paths, f"{scratch}/out").collect()}
    assert landed == {11: 2, 12: 2}
    staff = spark.read.parquet(f"{scratch}/out/raw/staff_src").orderBy("source_row_number").collect()
    assert [(r.classe, r.instituicao, r.numero_de_registros) for r in staff] == [("D", "IFPR – X", "1"), ("E", "IFSC", "2")]
    enrol = spark.read.parquet(f"{scratch}/out/raw/enrol_src").orderBy("source_row_number").collect()
    assert [(r.codigo_da_matricula, r.source_record_id, r.source_row_number) for r in enrol] == [
        ("123", "123", 1), ("456", "456", 2)]
