import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medalla.operators.sequence import number_in_order
from medalla.sources import csv_lines

SCHEMA = "download_id long, line_number int, line_text string"


def _lines(spark, files):
    rows = [(fid, i + 1, text) for fid, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


def test_malformed_rows(spark):
    lines = _lines(spark, {1: ["a;b;c", "1;2;3", "1;2", "", "1;2;3;;x", "1;2;3;", '"x;y";2;3', 'q;"he said ""hi""";z']})
    parsed = csv_lines.parsed_lines(lines, block_size=3)
    long = csv_lines.cells_long(parsed).orderBy("source_row_number", "column_position").collect()
    by_row = {}
    for r in long:
        by_row.setdefault(r.source_row_number, []).append(r.value)
    assert by_row == {1: ["1", "2", "3"], 2: ["1", "2", None], 3: ["1", "2", "3"], 4: ["1", "2", "3"],
                      5: ["x;y", "2", "3"], 6: ["q", 'he said "hi"', "z"]}
    extras = {r.source_row_number: (r.extra_values, r.raw_line_text) for r in csv_lines.extra_cells(parsed).collect()}
    assert extras == {3: (["", "x"], "1;2;3;;x"), 4: ([""], "1;2;3;")}


def test_delimiters(spark):
    heads = {1: ["a,b,c"], 2: ["a;b;c"], 3: ["a;b,c"], 4: ["a"]}
    got = {r.download_id: r.delimiter for r in csv_lines.header_cells(_lines(spark, heads)).collect()}
    assert got == {1: ",", 2: ";", 3: ",", 4: ","}


def test_header_log_and_wide_rows(spark):
    # Made-up file content for the test.
    lines = _lines(spark, {7: ["Código da Matricula;Nome;Nome", "123;Alice;Ana"], 8: ["nomeUO,UO", "Reitoria,26"]})
    log = csv_lines.header_log(lines, {"nomeUO": "nome_uo", "UO": "uo"}).orderBy("download_id", "column_position").collect()
    assert [(r.download_id, r.column_position, r.normalized_column_name) for r in log] == [
        (7, 1, "codigo_da_matricula"), (7, 2, "nome"), (7, 3, "nome"), (8, 1, "nome_uo"), (8, 2, "uo")]
    wide = csv_lines.cells_wide(csv_lines.parsed_lines(lines, {"nomeUO": "nome_uo", "UO": "uo"}),
                                ["codigo_da_matricula", "nome", "uo"]).orderBy("download_id").collect()
    assert [(r.codigo_da_matricula, r.nome, r.uo) for r in wide] == [("123", "Alice", None), (None, None, "26")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 60), st.booleans()), min_size=1, max_size=80),
       st.integers(1, 7))
def test_number_in_order_matches_brute_force(spark, rows, block):
    seen = {}
    for g, pos, keep in rows:
        seen[(g, pos)] = keep
    data = [(g, pos, keep) for (g, pos), keep in seen.items()]
    random.shuffle(data)
    df = spark.createDataFrame(data, "g int, pos int, keep boolean")
    got = {(r.g, r.pos): r.n for r in number_in_order(df, ["g"], "pos", F.col("keep"), "n", block).collect()}
    expected = {}
    for g in {k[0] for k in seen}:
        n = 0
        for pos in sorted(p for (gg, p) in seen if gg == g):
            if seen[(g, pos)]:
                n += 1
                expected[(g, pos)] = n
            else:
                expected[(g, pos)] = None
    assert got == expected


def test_long_quoted_cells_and_text_after_a_closing_quote(spark):
    long = "x" * 1_000_000
    lines = [f'"{long}";b', '"ab"c;d', '"a ""q"" z";"";e', '"open;f']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    out = [r.cells for r in df.select("i", csv_lines.split_cells(F.col("line"), F.lit(";")).alias("cells")).orderBy("i").collect()]
    assert out == [[long, "b"], ["abc", "d"], ['a "q" z', "", "e"], ['"open', "f"]]
