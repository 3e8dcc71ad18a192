"""Curated relations: grouped views of staging, dashboard tables and the long KPI table.

Every relation is a lazy DataFrame over the staging rows (or over another relation for
the re-aggregated tables). ``publish.py`` writes them in a safe order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.metrics import DECIMAL_TYPE, duration_seconds, pct
from medalla.operators.aggregate import count_where, grouping_sets, reaggregate, rollup_by
from medalla.plans.staging import all_staging, staging
from medalla.sources.tables import TableSet

ENROLMENT_SUMS = {"vagas_ofertadas": "vagas_ofertadas", "inscritos": "total_inscritos"}


def _bound_or(tables: TableSet, name: str, build) -> DataFrame:
    return tables[name] if tables.is_bound(name) else build()


def rows_or_table(tables: TableSet, table: str, domain: str, measures: dict) -> DataFrame:
    """Rows to aggregate further: the relation ``table`` when a written one is bound;
    else the staging rows of ``domain`` with each measure as its per-row contribution
    (1 for a count). Sums of group sums equal sums over rows, so any coarser grouping
    gives the same result either way, and the second skips one wide aggregation."""
    if tables.is_bound(table):
        return tables[table]
    rows = staging(tables, domain)
    return rows.select(*rows.columns, *[e.alias(n) for n, e in measures.items() if n not in rows.columns])


def enrolment_profile(tables: TableSet) -> DataFrame:
    """Enrolments and offered/applicant sums by run, institution, geography and profile."""
    return _bound_or(tables, "enrolment_profile", lambda: rollup_by(
        staging(tables, "enrolment"), spec.ENROLMENT_PROFILE_DIMS, "matriculas", ENROLMENT_SUMS))


def enrolment_offer(tables: TableSet) -> DataFrame:
    """Enrolments and sums by run, institution, geography and course offer."""
    return _bound_or(tables, "enrolment_offer", lambda: rollup_by(
        staging(tables, "enrolment"), spec.ENROLMENT_OFFER_DIMS, "matriculas", ENROLMENT_SUMS))


def efficiency_status(tables: TableSet) -> DataFrame:
    """Academic-efficiency records by run, institution, geography, profile and status."""
    return _bound_or(tables, "efficiency_status", lambda: rollup_by(
        staging(tables, "efficiency"), spec.EFFICIENCY_DIMS, "registros"))


def staff_headcount(tables: TableSet) -> DataFrame:
    """Staff rows and summed record counts by run, institution, class, workload, degree, bond."""
    return _bound_or(tables, "staff_headcount", lambda: rollup_by(
        staging(tables, "staff"), spec.STAFF_DIMS, "servidores", {"total_registros": "numero_registros"}))


def finance_execution(tables: TableSet) -> DataFrame:
    """Finance rows and summed settled payments by run, budget unit, action, expense group."""
    return _bound_or(tables, "finance_execution", lambda: rollup_by(
        staging(tables, "finance"), spec.FINANCE_DIMS, "registros", {"liquidacoes_totais": "liquidacoes_totais"}))


def enrolment_dashboard_table(tables: TableSet) -> DataFrame:
    """The fast enrolment fact table: counts and sums over 17 dimensions. Stored
    partitioned by ``ano`` so year filters prune files."""
    return _bound_or(
        tables, "enrolment_dashboard_table",
        lambda: rollup_by(staging(tables, "enrolment"), spec.ENROLMENT_FAST_DIMS, "matriculas", ENROLMENT_SUMS),
    )


def efficiency_dashboard_table(tables: TableSet) -> DataFrame:
    """efficiency_status re-aggregated over the same 14 dimensions (equal row for row).
    Built from the written efficiency_status when one is bound, else in one aggregation
    of staging rows."""
    one = F.lit(1).cast("bigint")
    return _bound_or(
        tables, "efficiency_dashboard_table",
        lambda: reaggregate(rows_or_table(tables, "efficiency_status", "efficiency", {"registros": one}),
                            spec.EFFICIENCY_DIMS, {"registros": "registros"}, {"registros": "bigint"}),
    )


STAFF_DASH_DIMS = tuple(d for d in spec.STAFF_DIMS if d != "rsc")


def staff_dashboard_table(tables: TableSet) -> DataFrame:
    """staff_headcount re-aggregated without the rsc dimension (from the written
    staff_headcount when bound, else in one aggregation of staging rows)."""
    measures = {"servidores": F.lit(1).cast("bigint"), "total_registros": F.col("numero_registros")}
    return _bound_or(
        tables, "staff_dashboard_table",
        lambda: reaggregate(rows_or_table(tables, "staff_headcount", "staff", measures), STAFF_DASH_DIMS,
                            {"servidores": "servidores", "total_registros": "total_registros"},
                            {"servidores": "bigint", "total_registros": DECIMAL_TYPE}),
    )


def finance_dashboard_table(tables: TableSet) -> DataFrame:
    """finance_execution at its own grain, as a materialized table (from the written
    finance_execution when bound, else in one aggregation of staging rows)."""
    return _bound_or(
        tables, "finance_dashboard_table",
        lambda: reaggregate(rows_or_table(tables, "finance_execution", "finance", {"registros": F.lit(1).cast("bigint")}),
                            spec.FINANCE_DIMS, {"registros": "registros", "liquidacoes_totais": "liquidacoes_totais"},
                            {"registros": "bigint", "liquidacoes_totais": DECIMAL_TYPE}),
    )


LONG_KEYS = ["run_id", "instance_key", "ano", "instituicao", "regiao", "uf", "municipio"]


def _kpi_summary_long(tables: TableSet) -> DataFrame:
    """One value per run, domain indicator, year, institution and geography, across the
    four domains. Enrolment totals come from the fast table, so it is built first."""
    null = F.lit(None).cast("string")

    def part(df: DataFrame, keys: list[str], measure: str, dominio: str, indicador: str) -> DataFrame:
        g = df.groupBy(*keys).agg(F.sum(measure).cast(DECIMAL_TYPE).alias("valor"))
        return g.select(
            "run_id", "instance_key", F.lit(dominio).alias("dominio"), F.lit(indicador).alias("indicador"),
            *[F.col(k) if k in keys else null.alias(k) for k in LONG_KEYS[2:]],
            "valor",
        )

    one = F.lit(1).cast("bigint")
    enrol_rows = rows_or_table(tables, "enrolment_dashboard_table", "enrolment", {"matriculas": one})
    eff_rows = rows_or_table(tables, "efficiency_status", "efficiency", {"registros": one})
    staff_rows = rows_or_table(tables, "staff_headcount", "staff", {"total_registros": F.col("numero_registros")})
    fin_rows = rows_or_table(tables, "finance_execution", "finance", {})
    enrol = part(enrol_rows, LONG_KEYS, "matriculas", "matriculas", "matriculas")
    eff = part(eff_rows, LONG_KEYS, "registros", "eficiencia", "registros")
    staff = part(staff_rows, LONG_KEYS[:5], "total_registros", "servidores", "total_registros")
    fin = part(fin_rows.withColumnRenamed("nome_uo", "instituicao"), LONG_KEYS[:4],
               "liquidacoes_totais", "financeiro", "liquidacoes_totais")
    return enrol.unionByName(eff).unionByName(staff).unionByName(fin)


def enrolment_profile_all_runs(tables: TableSet) -> DataFrame:
    """Run-less enrolment profile over every staged run together."""
    dims = [d for d in spec.ENROLMENT_PROFILE_DIMS if d not in spec.RUN_KEYS]
    return rollup_by(staging(tables, "enrolment"), dims, "matriculas", ENROLMENT_SUMS)


def staff_headcount_all_runs(tables: TableSet) -> DataFrame:
    """Run-less staff table over every staged run, without rsc."""
    dims = [d for d in STAFF_DASH_DIMS if d not in spec.RUN_KEYS]
    return rollup_by(staging(tables, "staff"), dims, "servidores", {"total_registros": "numero_registros"})


ACADEMIC = [spec.ENROLMENT, spec.EFFICIENCY]


def _data_quality_by_run(tables: TableSet) -> DataFrame:
    """Completeness per run, instance and domain over the four staging tables.

    Attribute gaps count only where the domain has the attribute (institution outside
    finance; state and profile in the academic domains); measure gaps are per domain.
    """
    u = all_staging(tables)
    tipo = F.col("tipo_microdados")
    academic = tipo.isin(ACADEMIC)

    def gap(c):
        return academic & F.col(c).isNull()

    counts = count_where(
        u,
        ["run_id", "instance_key", "tipo_microdados"],
        {
            "registros_sem_instituicao": (tipo != F.lit(spec.FINANCE)) & F.col("instituicao").isNull(),
            "registros_sem_uf": gap("uf"),
            "registros_sem_sexo": gap("sexo"),
            "registros_sem_cor_raca": gap("cor_raca"),
            "registros_sem_renda_familiar": gap("renda_familiar"),
            "registros_sem_faixa_etaria": gap("faixa_etaria"),
            "registros_financeiros_sem_valor": (tipo == F.lit(spec.FINANCE)) & F.col("liquidacoes_totais").isNull(),
            "registros_servidores_sem_quantidade": (tipo == F.lit(spec.STAFF)) & F.col("numero_registros").isNull(),
        },
        total="registros",
    )
    return counts.select(
        "run_id", "instance_key", "tipo_microdados", "registros",
        "registros_sem_instituicao", "registros_sem_uf", "registros_sem_sexo", "registros_sem_cor_raca",
        "registros_sem_renda_familiar", "registros_sem_faixa_etaria", "registros_financeiros_sem_valor",
        "registros_servidores_sem_quantidade",
        pct("registros_sem_instituicao", "registros").alias("pct_sem_instituicao"),
        pct("registros_sem_uf", "registros").alias("pct_sem_uf"),
    )


def quality_by_domain_all_runs(tables: TableSet) -> DataFrame:
    """Run-less completeness per domain, without domain gating: a column a domain lacks
    is null in all its rows and counts as missing."""
    u = all_staging(tables)
    tipo = F.col("tipo_microdados")
    measure = (
        F.when(tipo == spec.ENROLMENT, F.col("total_inscritos").isNull())
        .when(tipo == spec.STAFF, F.col("numero_registros").isNull())
        .when(tipo == spec.FINANCE, F.col("liquidacoes_totais").isNull())
        .otherwise(F.lit(False))
    )
    return count_where(
        u, ["tipo_microdados"],
        {
            "sem_instituicao": F.col("instituicao").isNull(),
            "sem_uf": F.col("uf").isNull(),
            "sem_sexo": F.col("sexo").isNull(),
            "sem_valor": measure,
        },
        total="registros",
    )


ROLLUP_ORG = ["run_id", "instance_key", "ano", "instituicao", "regiao"]
# Rollup name -> extra dimensions, each grouped together with the organisation keys.
ROLLUP_SETS = {
    "org": (),
    "sexo": ("sexo",),
    "cor_raca": ("cor_raca",),
    "faixa_etaria": ("faixa_etaria",),
    "renda": ("renda_familiar",),
    "tipo_curso": ("tipo_curso",),
    "modalidade": ("modalidade_ensino",),
    "turno": ("turno",),
    "curso": ("nome_curso",),
    "situacao": ("situacao_matricula",),
    "situacao_tipo": ("situacao_matricula", "tipo_curso"),
}
ROLLUP_DIM_ORDER = ["sexo", "cor_raca", "faixa_etaria", "renda_familiar", "tipo_curso", "modalidade_ensino",
                    "turno", "nome_curso", "situacao_matricula"]


def enrolment_one_dim_rollups(tables: TableSet) -> DataFrame:
    """Eleven one-dimension enrolment rollups from the fast table in a single pass
    (grouping sets), labelled by ``rollup``."""
    out = grouping_sets(
        enrolment_dashboard_table(tables), ROLLUP_ORG, ROLLUP_SETS,
        {"matriculas": "matriculas", "vagas_ofertadas": "vagas_ofertadas", "inscritos": "inscritos"},
    )
    return out.select("rollup", *ROLLUP_ORG, *ROLLUP_DIM_ORDER, "matriculas", "vagas_ofertadas", "inscritos")


def _run_counts(tables: TableSet) -> DataFrame:
    """Per run: staged rows, distinct steps (task, map index) and quarantined rows."""
    from medalla.plans.staging import staging_counts_by_run

    staged = staging_counts_by_run(tables).groupBy("run_id").agg(F.sum("staged").alias("staging_record_count"))
    steps = (
        tables["step_events"].select("run_id", "task_id", "map_index").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("package_count"))
    )
    quarantined = tables["quarantine"].groupBy("run_id").agg(F.count(F.lit(1)).alias("quarantine_count"))
    return staged, steps, quarantined


def _ingestion_admin(tables: TableSet) -> DataFrame:
    """One operational row per load run: connection, run columns, staged rows, steps,
    quarantined rows and duration. Counts are aggregated before the joins, so the
    joins never multiply run rows."""
    runs = tables["load_runs"]
    inst = F.broadcast(
        tables["instances"].select("instance_key", "connection_key", "connection_name")
        .dropDuplicates(["instance_key"])
    )
    staged, steps, quarantined = _run_counts(tables)
    j = (
        runs.join(inst, "instance_key", "left")
        .join(staged, "run_id", "left")
        .join(steps, "run_id", "left")
        .join(quarantined, "run_id", "left")
    )
    return j.select(
        "run_id", "instance_key", "connection_key", "connection_name", "dag_id", "dag_run_id", "trigger_mode",
        "requested_by", "logical_date", "status", "catalog_entry_count", "selected_download_count",
        "raw_record_count",
        F.coalesce("staging_record_count", F.lit(0)).cast("bigint").alias("staging_record_count"),
        F.coalesce("package_count", F.lit(0)).cast("bigint").alias("package_count"),
        F.coalesce("quarantine_count", F.lit(0)).cast("bigint").alias("quarantine_count"),
        "started_at", "finished_at",
        duration_seconds("started_at", "finished_at").alias("duration_seconds"),
        "error_message", "run_summary_json",
    )


def ingestion_dashboard(tables: TableSet) -> DataFrame:
    """ingestion_admin without the summary JSON, as a materialized table."""
    return _bound_or(tables, "ingestion_dashboard", lambda: ingestion_admin(tables).drop("run_summary_json"))


def enrolment_offer_all_runs(tables: TableSet) -> DataFrame:
    """Run-less enrolment offer over every staged run together."""
    dims = [d for d in spec.ENROLMENT_OFFER_DIMS if d not in spec.RUN_KEYS]
    return rollup_by(staging(tables, "enrolment"), dims, "matriculas", ENROLMENT_SUMS)


def efficiency_status_all_runs(tables: TableSet) -> DataFrame:
    """Run-less efficiency status over every staged run together."""
    dims = [d for d in spec.EFFICIENCY_DIMS if d not in spec.RUN_KEYS]
    return rollup_by(staging(tables, "efficiency"), dims, "registros")


def finance_execution_all_runs(tables: TableSet) -> DataFrame:
    """Run-less finance execution over every staged run together."""
    dims = [d for d in spec.FINANCE_DIMS if d not in spec.RUN_KEYS]
    return rollup_by(staging(tables, "finance"), dims, "registros", {"liquidacoes_totais": "liquidacoes_totais"})


def kpi_summary_long(tables: TableSet) -> DataFrame:
    """One value per run, domain indicator, year, institution and geography, across the
    four domains (the published table when one is bound)."""
    return _bound_or(tables, "kpi_summary_long", lambda: _kpi_summary_long(tables))


def data_quality_by_run(tables: TableSet) -> DataFrame:
    """Completeness per run, instance and domain (the published table when bound)."""
    return _bound_or(tables, "data_quality_by_run", lambda: _data_quality_by_run(tables))


def ingestion_admin(tables: TableSet) -> DataFrame:
    """One operational row per load run (the published table when bound)."""
    return _bound_or(tables, "ingestion_admin", lambda: _ingestion_admin(tables))
