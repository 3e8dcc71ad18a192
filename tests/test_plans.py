"""Plan shapes the jobs rely on at scale, read from explain() output."""

import contextlib
import io
import re

from medalla import jobs
from medalla.sources import report_payload


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staging_semi_join_is_broadcast_and_scan_is_pruned(spark, sf001):
    plan = plan_of(jobs.build_staging_enrolment(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "raw_record_id" in line]
    assert scans and all(",carga_horaria:" not in s and ",idade:" not in s for s in scans)


def test_report_filters_reach_the_scan_and_top_k_is_bounded(spark, sf001, scratch):
    from medalla.plans import curated, reports
    from medalla.sources.tables import TableSet

    t = TableSet(spark, sf001)
    curated.enrolment_dashboard_table(t).write.partitionBy("ano").parquet(f"{scratch}/fast")
    bound = t.with_table("enrolment_dashboard_table", spark.read.parquet(f"{scratch}/fast"))
    plan = plan_of(reports.top_courses_by_offer(bound, filters={"uf": ["PR"], "ano": [2024]}))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(uf,PR)" in plan
    assert "PartitionFilters: [isnotnull(ano" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("sexo" not in s for s in scans)


def test_aggregations_combine_map_side(spark, sf001):
    plan = plan_of(jobs.enrolment_profile(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_line_parsing_shuffles_lines_once(spark, sf001):
    plan = plan_of(jobs.ingest_source_files(spark, sf001))
    top = plan.split("\n\n")[0]
    assert "SortMergeJoin" not in top


def test_staged_counts_need_no_dedup_window(spark, sf001):
    for name in ("run_quality_checks", "staging_loss_breakdown", "ingestion_admin"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "Window (" not in plan and "WindowGroupLimit" not in plan, name


def test_payload_dictionaries_are_not_shuffled_with_each_cell(spark):
    payloads = spark.createDataFrame([(1, "{}")], "capture_id long, payload string")
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: (.*)", plan_of(report_payload.decoded_rows(payloads)))
    assert shuffled and not [columns for columns in shuffled if "dicts" in columns]
