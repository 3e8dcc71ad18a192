"""Named jobs: each takes (spark, base_dir) and returns the job's result as a lazy
DataFrame read from the Parquet tables under ``base_dir``.

These are the entry points a scheduler or notebook calls. Parameterised jobs use their
defaults here; call the functions in ``medalla.plans`` directly for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalla.plans import (adhoc, catalog, cleansing, column_audit, curated, dashboards, ingest, institutions, publish, quality, repair,
                           reports, runs, staging, stored_files, sync)
from medalla.sources import report_payload
from medalla.sources.tables import TableSet


def _t(spark: SparkSession, base_dir: str) -> TableSet:
    return TableSet(spark, base_dir)


# Staging -----------------------------------------------------------------------------

def build_staging_enrolment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, selection-filtered, deduplicated enrolment rows."""
    return staging.build_staging(_t(spark, base_dir), "enrolment")


def build_staging_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, selection-filtered, deduplicated academic-efficiency rows."""
    return staging.build_staging(_t(spark, base_dir), "efficiency")


def build_staging_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, selection-filtered, deduplicated staff rows."""
    return staging.build_staging(_t(spark, base_dir), "staff")


def build_staging_finance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, selection-filtered, deduplicated finance rows."""
    return staging.build_staging(_t(spark, base_dir), "finance")


# Curated -----------------------------------------------------------------------------

def enrolment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolments by run, institution, geography and student profile."""
    return curated.enrolment_profile(_t(spark, base_dir))


def enrolment_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolments by run, institution, geography and course offer."""
    return curated.enrolment_offer(_t(spark, base_dir))


def efficiency_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Academic-efficiency records by profile and completion status."""
    return curated.efficiency_status(_t(spark, base_dir))


def staff_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff rows and record counts by class, workload, degree and bond."""
    return curated.staff_headcount(_t(spark, base_dir))


def finance_execution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finance rows and settled payments by budget unit, action and expense group."""
    return curated.finance_execution(_t(spark, base_dir))


def enrolment_dashboard_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fast enrolment fact table over 17 dimensions."""
    return curated.enrolment_dashboard_table(_t(spark, base_dir))


def efficiency_dashboard_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Materialized academic-efficiency table."""
    return curated.efficiency_dashboard_table(_t(spark, base_dir))


def staff_dashboard_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Materialized staff table without rsc."""
    return curated.staff_dashboard_table(_t(spark, base_dir))


def finance_dashboard_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Materialized finance table."""
    return curated.finance_dashboard_table(_t(spark, base_dir))


def kpi_summary_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long KPI table across the four domains."""
    return curated.kpi_summary_long(_t(spark, base_dir))


def enrolment_profile_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment profile over all runs together."""
    return curated.enrolment_profile_all_runs(_t(spark, base_dir))


def staff_headcount_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff table over all runs together, without rsc."""
    return curated.staff_headcount_all_runs(_t(spark, base_dir))


def data_quality_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness per run, instance and domain."""
    return curated.data_quality_by_run(_t(spark, base_dir))


def quality_by_domain_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness per domain over all runs."""
    return curated.quality_by_domain_all_runs(_t(spark, base_dir))


def enrolment_one_dim_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven one-dimension enrolment rollups in one pass."""
    return curated.enrolment_one_dim_rollups(_t(spark, base_dir))


def ingestion_admin(spark: SparkSession, base_dir: str) -> DataFrame:
    """One operational row per load run."""
    return curated.ingestion_admin(_t(spark, base_dir))


def ingestion_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operational table of load runs without the summary JSON."""
    return curated.ingestion_dashboard(_t(spark, base_dir))


# Reports -----------------------------------------------------------------------------

def enrolment_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline enrolment figures (no filters)."""
    return reports.enrolment_kpis(_t(spark, base_dir))


def enrolment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolments by enrolment status."""
    return reports.enrolment_breakdown(_t(spark, base_dir), "situacao_matricula")


def top_courses_by_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 25 courses by enrolments."""
    return reports.top_courses_by_offer(_t(spark, base_dir))


def enrolment_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment totals per year."""
    return reports.enrolment_by_year(_t(spark, base_dir))


def top_institutions_enrolment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 institutions by enrolments."""
    return reports.top_institutions_enrolment(_t(spark, base_dir))


def status_by_course_type_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 30 (status, course type) pairs."""
    return reports.status_by_course_type_top(_t(spark, base_dir))


def status_by_institution_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 (institution, status) pairs."""
    return reports.status_by_institution_top(_t(spark, base_dir))


def efficiency_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline efficiency figures."""
    return reports.efficiency_kpis(_t(spark, base_dir))


def efficiency_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Efficiency records by completion category."""
    return reports.efficiency_breakdown(_t(spark, base_dir), "categoria_situacao")


def efficiency_institution_category_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 25 (institution, completion category) pairs."""
    return reports.efficiency_institution_category_top(_t(spark, base_dir))


def staff_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline staff figures."""
    return reports.staff_kpis(_t(spark, base_dir))


def staff_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff totals by degree."""
    return reports.staff_breakdown(_t(spark, base_dir), "titulacao")


def finance_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline finance figures."""
    return reports.finance_kpis(_t(spark, base_dir))


def finance_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled payments by expense group."""
    return reports.finance_breakdown(_t(spark, base_dir), "grupo_despesa")


def latest_ingestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most recent load runs."""
    return reports.latest_ingestions(_t(spark, base_dir))


def kpi_totals_by_domain_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, rows and averages of the long KPI table by domain, indicator and year."""
    return reports.kpi_totals_by_domain_year(_t(spark, base_dir))


def filtered_enrolment_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment totals per institution, municipality and course (no filters)."""
    return reports.filtered_enrolment_search(_t(spark, base_dir))


def routed_enrolment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment totals by year, institution, state and sex, routed to the fast table."""
    return reports.routed_enrolment_totals(_t(spark, base_dir))


# Quality and monitoring --------------------------------------------------------------

def run_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run layer counts."""
    return quality.run_quality_checks(_t(spark, base_dir))


def core_validity_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core validity counts per run over landed rows."""
    return quality.core_validity_checks(_t(spark, base_dir))


def payload_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the business columns of the latest run with enrolment rows."""
    return quality.payload_column_profile(_t(spark, base_dir))


def manifest_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest row counts against landed rows per file."""
    return quality.manifest_reconciliation(_t(spark, base_dir))


def validate_raw_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named validation failures of the latest run."""
    return quality.validate_raw_run(_t(spark, base_dir))


def uniqueness_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated key values of the stores' unique keys."""
    return quality.uniqueness_checks(_t(spark, base_dir))


def referential_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan counts per reference."""
    return quality.referential_checks(_t(spark, base_dir))


def staging_loss_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """How landed rows became staged rows, per run and domain."""
    return quality.staging_loss_breakdown(_t(spark, base_dir))


def staging_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One staging summary row per run."""
    return quality.staging_run_summary(_t(spark, base_dir))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows per run and error type."""
    return quality.quarantine_summary(_t(spark, base_dir))


def raw_rows_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows per run, domain and file."""
    return quality.raw_rows_by_file(_t(spark, base_dir))


def business_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment rows repeated at different row numbers of one file."""
    return quality.business_duplicate_rows(_t(spark, base_dir))


def approx_distinct_enrolment_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct enrolment codes per institution and base year."""
    return quality.approx_distinct_enrolment_codes(_t(spark, base_dir))


# Run metadata ------------------------------------------------------------------------

def current_step_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current row per run step from status events."""
    return runs.current_step_status(_t(spark, base_dir))


def finalize_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status per run and downloads to mark failed."""
    return runs.finalize_run_status(_t(spark, base_dir))


def run_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step timeline of every run, newest first."""
    return runs.run_timeline(_t(spark, base_dir))


def ingestion_stage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: latest status per stage and latest successful stage."""
    return runs.ingestion_stage_summary(_t(spark, base_dir))


def last_run_per_instance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last run start and running flag per active instance."""
    return runs.last_run_per_instance(_t(spark, base_dir))


def endpoint_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest run per instance and selected domain with its operational status."""
    return runs.endpoint_diagnostics(_t(spark, base_dir))


def instance_config_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each instance's load configuration from its active selections."""
    return runs.instance_config_assembly(_t(spark, base_dir))


def connection_grouping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instances grouped under their connection."""
    return runs.connection_grouping(_t(spark, base_dir))


def successful_download_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful downloads of each run in processing order."""
    return runs.successful_download_batches(_t(spark, base_dir))


def selection_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active selections not yet delivered by a successful download."""
    return runs.selection_gaps(_t(spark, base_dir))


def sync_endpoints_to_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wanted endpoint state per instance and domain."""
    return runs.sync_endpoints_to_selection(_t(spark, base_dir))


def route_domain_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw table (or quarantine) per fetched file."""
    return runs.route_domain_files(_t(spark, base_dir))


# Landing -----------------------------------------------------------------------------

def ingest_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text cells of every fetched file held as lines."""
    return ingest.ingest_source_files(_t(spark, base_dir))


def capture_file_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header log per fetched file."""
    return ingest.capture_file_headers(_t(spark, base_dir))


def quarantine_extra_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines with more cells than their header."""
    return ingest.quarantine_extra_cells(_t(spark, base_dir))


def land_raw_rows_insert_ignore(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-arrival-wins landing of enrolment raw rows per file row."""
    return ingest.land_raw_rows_insert_ignore(_t(spark, base_dir))


def detect_file_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoding of each fetched file from its first 64 KiB."""
    return ingest.detect_file_encoding(_t(spark, base_dir))


# Cleansing and ad-hoc ----------------------------------------------------------------

def canonicalize_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical value of each raw category spelling in enrolment rows."""
    return cleansing.canonicalize_categories(_t(spark, base_dir))


ADHOC_EXAMPLE = (
    "SELECT instituicao, ano_base, COUNT(*) AS linhas FROM enrol_src "
    "GROUP BY instituicao, ano_base ORDER BY linhas DESC, instituicao, ano_base"
)


def bounded_adhoc_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """An example ad-hoc query over enrolment rows, bounded to 500 rows plus a flag."""
    return adhoc.bounded_query(_t(spark, base_dir), ADHOC_EXAMPLE, 500, views=["enrol_src"])


# Publishing and catalogue -------------------------------------------------------------

def publish_curated_layer(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staging and every curated relation (under ``out_dir``, by default a fresh
    folder under the checkpoint folder) and return each relation's row count."""
    from medalla.operators.sinks import scratch_path

    return publish.publish_curated_layer(_t(spark, base_dir), out_dir or scratch_path(spark, "curated"))


def select_catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue entries each instance's active selections pick, missing ones flagged."""
    return catalog.select_catalog_entries(_t(spark, base_dir))


def build_download_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON manifest of downloads per run with its SHA-256."""
    return catalog.build_download_manifest(_t(spark, base_dir))


def sync_instance_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end sync of the run owning the latest fetched file; returns the step report."""
    from medalla.operators.sinks import scratch_path

    return sync.sync_instance_run(_t(spark, base_dir), out_dir or scratch_path(spark, "sync"))


# Run-less relations, run reports and catalogue checks ---------------------------------

def enrolment_offer_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment offer over all runs together."""
    return curated.enrolment_offer_all_runs(_t(spark, base_dir))


def efficiency_status_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Efficiency status over all runs together."""
    return curated.efficiency_status_all_runs(_t(spark, base_dir))


def finance_execution_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finance execution over all runs together."""
    return curated.finance_execution_all_runs(_t(spark, base_dir))


def ingestion_raw_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: landed rows, distinct payloads, fetched and successful files."""
    return quality.ingestion_raw_report(_t(spark, base_dir))


def enrolment_totals_by_year_institution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment totals by year and institution, newest years first."""
    return reports.enrolment_totals_by_year_institution(_t(spark, base_dir))


def catalog_selection_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue entry flagged with whether an active selection asks for it."""
    return catalog.catalog_selection_flags(_t(spark, base_dir))


def selection_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected years missing from the catalogue and selected pairs without a link."""
    return catalog.selection_validation(_t(spark, base_dir))


def enrolment_by_axis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolments per technological axis and sub-axis."""
    return reports.enrolment_by_axis(_t(spark, base_dir))


def relation_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the curated layer and list its relations with group, description and rows."""
    from medalla.operators.sinks import scratch_path

    t = _t(spark, base_dir)
    counts = publish.publish_curated_layer(t, out_dir or scratch_path(spark, "curated"))
    return publish.relation_catalog(t, counts)


def land_stored_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the files handed in as bytes, with the raw table or quarantine each belongs to."""
    return stored_files.routed_rows(_t(spark, base_dir))


def decode_catalog_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue entries (year, domain, file URL) of every capture of the public report."""
    return report_payload.decode_catalog(_t(spark, base_dir)["catalog_captures"], "capture_id", "payload_json")


def catalog_link_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each file link appeared in the public catalogue, vanished and came back."""
    return catalog.link_history(_t(spark, base_dir))


def institution_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly scorecard per institution across all four domains, each from its newest file."""
    return institutions.institution_scorecard(_t(spark, base_dir))


def source_revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each refetched file changed per institution against the fetch before it."""
    return institutions.source_revision_impact(_t(spark, base_dir))


def dashboard_breakdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distribution of the four dashboards in one job."""
    return dashboards.dashboard_breakdowns(_t(spark, base_dir))


def answer_enrolment_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to all logged questions about enrolments."""
    return dashboards.answer_enrolment_questions(_t(spark, base_dir))


def course_offer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each institution started, stopped and resumed a course in a municipality."""
    return institutions.course_offer_history(_t(spark, base_dir))


def outcome_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion and dropout rates of student groups against those of all students of the place."""
    return institutions.outcome_gaps(_t(spark, base_dir))


def audit_source_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of each fetched file landing keeps, drops or misses, with the values concerned."""
    return column_audit.audit_source_columns(_t(spark, base_dir))


def backfill_instance_keys(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Right instance keys for landed rows, written with the staging rows of their runs under ``store_dir``."""
    from medalla.operators.sinks import scratch_path

    return repair.backfill_instance_keys(_t(spark, base_dir), store_dir or scratch_path(spark, "repaired"))


def backfill_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connection records from the instances' configuration, new ones for instances without any."""
    return repair.backfill_connections(_t(spark, base_dir))
