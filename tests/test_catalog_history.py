import json

import pytest

from medalla import jobs
from medalla.operators.sequence import number_all, unbroken_runs
from medalla.plans import catalog
from medalla.sources.tables import TableSet
from tests.helpers import table_set


def plain_entries(text):
    """Entries of one capture, decoded cell by cell."""
    try:
        results = json.loads(text).get("results") or []
    except ValueError:
        return set()
    found = set()
    for data in (r["result"]["data"]["dsr"]["DS"] for r in results):
        for part in (p for ds in data for p in ((h, ds.get("ValueDicts", {})) for h in ds["PH"])):
            for rows in (v for k, v in part[0].items() if k.startswith("DM")):
                columns, last = [], []
                for row in rows:
                    if "S" in row:
                        columns, last = row["S"], [None] * len(row["S"])
                    if "C" in row:
                        start = row.get("R", len(columns) - len(row["C"]))
                        last = [*last[:start], *row["C"], *last[start + len(row["C"]) :]]
                    else:
                        last = [row.get(c["N"]) for c in columns]
                    texts = []
                    for value, column in zip(last, columns):
                        value = part[1][column["DN"]][value] if isinstance(value, int) and "DN" in column else value
                        value = str(value if value is not None else "").strip(" ")
                        texts.append(value[1:-1] if len(value) > 1 and value[0] == value[-1] and value[0] in "'\"" else value)
                    if all(texts):
                        found.add(tuple(texts))
    return found


def plain_history(captures):
    listed = [(at, found) for at, _, text in sorted(captures) if (found := plain_entries(text))]
    out = []
    for link in set().union(*(found for _, found in listed)):
        period, since = 0, None
        for k, (at, found) in enumerate([*listed, (None, set())]):
            if link in found and since is None:
                since, period = k, period + 1
            elif link not in found and since is not None:
                out.append((*link, period, listed[since][0], listed[k - 1][0], k - since, at))
                since = None
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_link_history_of_real_captures(spark, which, request):
    base = request.getfixturevalue(which)
    captures = TableSet(spark, base)["catalog_captures"].select("captured_at", "capture_id", "payload_json").collect()
    got = [tuple(r) for r in jobs.catalog_link_history(spark, base).collect()]
    assert max(r[3] for r in got) > 1
    assert sorted(got, key=repr) == plain_history(map(tuple, captures))


def capture(*links):
    """A capture made up for the test."""
    rows = [{"C": ["2020", "Servidores", link]} for link in links]
    rows[0]["S"] = [{"N": "G0"}, {"N": "G1"}, {"N": "M0"}]
    return json.dumps({"results": [{"result": {"data": {"dsr": {"DS": [{"PH": [{"DM0": rows}]}]}}}}]})


def test_vanished_links_get_new_periods_and_failures_end_none(spark):
    texts = [capture("a", "b", "a"), "{cut", capture("a"), capture("b", " "), '{"results":[]}', capture("a", "b")]
    frame = spark.createDataFrame(list(enumerate(texts)), "capture_id long, payload_json string").selectExpr("*", "timestamp_seconds(capture_id div 2) captured_at")
    got = catalog.link_history(table_set(spark, {"catalog_captures": frame})).orderBy("microdados_url", "period").collect()
    assert [(r.microdados_url, r.period, r.capture_count, r.gone_at is None) for r in got] == [("a", 1, 2, False), ("a", 2, 1, True), ("b", 1, 1, False), ("b", 2, 2, True)]
    assert catalog.link_history(table_set(spark, {"catalog_captures": frame.limit(0)})).count() == 0


def test_numbers_and_runs(spark):
    ids = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 as id", "'x' as other")
    assert number_all(ids, ["id"], "n").where("n != id + 1").count() == 0
    some = ids.where("id % 100 not in (0, 1, 50)").selectExpr("'hot' as key", "id")
    runs = unbroken_runs(some, ["key"], "id").orderBy("run").collect()
    assert [(r["first"], r["last"]) for r in runs[:3]] == [(2, 49), (51, 99), (102, 149)] and len(runs) == 100
