"""Dashboard report queries over the fast/materialized tables.

One shape covers them: optional filters (lists of exact values per dimension), a
grouping or a global KPI row, optional top-k. Ordering puts nulls last explicitly and
always ends with the group columns, so top-k cuts are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.functions.metrics import DECIMAL_TYPE, coalesce_zero, ratio
from medalla.operators.aggregate import kpis
from medalla.operators.filters import apply_filters, contains_ci
from medalla.operators.topk import top_k
from medalla import spec
from medalla.plans import curated
from medalla.sources.tables import TableSet

Filters = Mapping[str, Iterable] | None

ENROLMENT_BREAKDOWN_DIMS = ("situacao_matricula", "sexo", "tipo_curso", "cor_raca", "faixa_etaria",
                            "renda_familiar", "modalidade_ensino", "turno", "regiao", "uf")


def _report_source(tables: TableSet, table: str, domain: str, measures: dict) -> DataFrame:
    """Rows a report aggregates: the published dashboard table when one is bound, else
    staging rows (see ``curated.rows_or_table``)."""
    return curated.rows_or_table(tables, table, domain, measures)


def _enrol(tables: TableSet, filters: Filters) -> DataFrame:
    measures = {"matriculas": F.lit(1).cast("bigint"), "inscritos": F.col("total_inscritos")}
    return apply_filters(_report_source(tables, "enrolment_dashboard_table", "enrolment", measures), filters)


def _sums3() -> list[Column]:
    return [
        F.sum("matriculas").cast("bigint").alias("matriculas"),
        F.sum("vagas_ofertadas").cast(DECIMAL_TYPE).alias("vagas_ofertadas"),
        F.sum("inscritos").cast(DECIMAL_TYPE).alias("inscritos"),
    ]


def enrolment_kpis(tables: TableSet, filters: Filters = None) -> DataFrame:
    """Headline figures, exactly one row: enrolments, places, applicants (0 when nothing
    to sum) and applicants per place (null when there are no places)."""
    k = kpis(_enrol(tables, filters), {
        "matriculas": coalesce_zero(F.sum("matriculas"), "bigint"),
        "vagas_ofertadas": coalesce_zero(F.sum("vagas_ofertadas"), DECIMAL_TYPE),
        "inscritos": coalesce_zero(F.sum("inscritos"), DECIMAL_TYPE),
    })
    return k.withColumn("inscritos_por_vaga", ratio("inscritos", "vagas_ofertadas"))


def enrolment_breakdown(tables: TableSet, dim: str = "situacao_matricula", filters: Filters = None) -> DataFrame:
    """Enrolments per value of one dimension; every group is returned."""
    if dim not in ENROLMENT_BREAKDOWN_DIMS:
        raise ValueError(f"unsupported dimension: {dim}")
    return (
        _enrol(tables, filters).groupBy(F.col(dim).alias("valor"))
        .agg(F.sum("matriculas").cast("bigint").alias("matriculas"))
    )


def _with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("inscritos_por_vaga", ratio("inscritos", "vagas_ofertadas"))


def top_courses_by_offer(tables: TableSet, filters: Filters = None, k: int = 25) -> DataFrame:
    """Top courses by enrolments (then applicants), with places, applicants and ratio."""
    g = _with_ratio(_enrol(tables, filters).groupBy("nome_curso").agg(*_sums3()))
    return top_k(g, [F.col("matriculas").desc_nulls_last(), F.col("inscritos").desc_nulls_last(),
                     F.col("nome_curso").asc_nulls_last()], k)


def enrolment_by_year(tables: TableSet, filters: Filters = None) -> DataFrame:
    """Totals per year, ascending (null year last)."""
    return _enrol(tables, filters).groupBy("ano").agg(*_sums3()).orderBy(F.col("ano").asc_nulls_last())


def top_institutions_enrolment(tables: TableSet, filters: Filters = None, k: int = 50) -> DataFrame:
    """Top institutions by enrolments, with places, applicants and ratio."""
    g = _with_ratio(_enrol(tables, filters).groupBy("instituicao").agg(*_sums3()))
    return top_k(g, [F.col("matriculas").desc_nulls_last(), F.col("instituicao").asc_nulls_last()], k)


def status_by_course_type_top(tables: TableSet, filters: Filters = None, k: int = 30) -> DataFrame:
    """Top (enrolment status, course type) pairs by enrolments."""
    g = _enrol(tables, filters).groupBy("situacao_matricula", "tipo_curso").agg(
        F.sum("matriculas").cast("bigint").alias("matriculas"))
    return top_k(g, [F.col("matriculas").desc_nulls_last(), F.col("situacao_matricula").asc_nulls_last(),
                     F.col("tipo_curso").asc_nulls_last()], k)


def status_by_institution_top(tables: TableSet, filters: Filters = None, k: int = 50) -> DataFrame:
    """Top (institution, enrolment status) pairs by enrolments."""
    g = _enrol(tables, filters).groupBy("instituicao", "situacao_matricula").agg(
        F.sum("matriculas").cast("bigint").alias("matriculas"))
    return top_k(g, [F.col("matriculas").desc_nulls_last(), F.col("instituicao").asc_nulls_last(),
                     F.col("situacao_matricula").asc_nulls_last()], k)


def filtered_enrolment_search(tables: TableSet, filters: Filters = None, municipio_text: str | None = None,
                              curso_text: str | None = None) -> DataFrame:
    """Totals per institution, municipality and course after list filters and
    case-insensitive text search on municipality and course name."""
    df = _enrol(tables, filters)
    if municipio_text is not None:
        df = df.filter(contains_ci("municipio", municipio_text))
    if curso_text is not None:
        df = df.filter(contains_ci("nome_curso", curso_text))
    return df.groupBy("instituicao", "municipio", "nome_curso").agg(*_sums3())


# Efficiency completion categories (exact spellings counted by the KPI cards).
COMPLETERS, DROPOUTS, IN_PROGRESS = "Concluintes", "Evadidos", "Em curso"


def _eff(tables: TableSet, filters: Filters) -> DataFrame:
    src = _report_source(tables, "efficiency_dashboard_table", "efficiency", {"registros": F.lit(1).cast("bigint")})
    return apply_filters(src, filters)


def efficiency_kpis(tables: TableSet, filters: Filters = None) -> DataFrame:
    """Records, completers, dropouts and still enrolled; exactly one row, 0 when none."""
    cat = F.col("categoria_situacao")

    def s(pred: Column | None) -> Column:
        v = F.col("registros") if pred is None else F.when(pred, F.col("registros"))
        return coalesce_zero(F.sum(v), "bigint")

    return kpis(_eff(tables, filters), {
        "registros": s(None),
        "concluintes": s(cat == COMPLETERS),
        "evadidos": s(cat == DROPOUTS),
        "em_curso": s(cat == IN_PROGRESS),
    })


def efficiency_breakdown(tables: TableSet, dim: str = "categoria_situacao", filters: Filters = None) -> DataFrame:
    """Efficiency records by completion category or by state."""
    if dim not in ("categoria_situacao", "uf"):
        raise ValueError(f"unsupported dimension: {dim}")
    return _eff(tables, filters).groupBy(F.col(dim).alias("valor")).agg(
        F.sum("registros").cast("bigint").alias("registros"))


def efficiency_institution_category_top(tables: TableSet, filters: Filters = None, k: int = 25) -> DataFrame:
    """Top (institution, completion category) pairs by records."""
    g = _eff(tables, filters).groupBy("instituicao", "categoria_situacao").agg(
        F.sum("registros").cast("bigint").alias("registros"))
    return top_k(g, [F.col("registros").desc_nulls_last(), F.col("instituicao").asc_nulls_last(),
                     F.col("categoria_situacao").asc_nulls_last()], k)


def _staff(tables: TableSet, filters: Filters) -> DataFrame:
    src = _report_source(tables, "staff_dashboard_table", "staff",
                         {"servidores": F.lit(1).cast("bigint"), "total_registros": F.col("numero_registros")})
    return apply_filters(src, filters)


def staff_kpis(tables: TableSet, filters: Filters = None) -> DataFrame:
    """Staff total and distinct institutions, degrees and career bonds; one row."""
    return kpis(_staff(tables, filters), {
        "servidores": coalesce_zero(F.sum("servidores"), "bigint"),
        "instituicoes": F.count_distinct("instituicao"),
        "titulacoes": F.count_distinct("titulacao"),
        "vinculos": F.count_distinct("vinculo_carreira"),
    })


def staff_breakdown(tables: TableSet, dim: str = "titulacao", filters: Filters = None, k: int = 20) -> DataFrame:
    """Staff by degree, workload or career bond (all groups), or the top institutions."""
    if dim not in ("titulacao", "jornada_trabalho", "vinculo_carreira", "instituicao"):
        raise ValueError(f"unsupported dimension: {dim}")
    g = _staff(tables, filters).groupBy(F.col(dim).alias("valor")).agg(
        F.sum("servidores").cast("bigint").alias("servidores"))
    if dim == "instituicao":
        return top_k(g, [F.col("servidores").desc_nulls_last(), F.col("valor").asc_nulls_last()], k)
    return g


def _fin(tables: TableSet, filters: Filters) -> DataFrame:
    src = _report_source(tables, "finance_dashboard_table", "finance", {"registros": F.lit(1).cast("bigint")})
    return apply_filters(src, filters)


def finance_kpis(tables: TableSet, filters: Filters = None) -> DataFrame:
    """Settled payments and distinct budget units, actions and expense groups; one row."""
    return kpis(_fin(tables, filters), {
        "liquidacoes_totais": coalesce_zero(F.sum("liquidacoes_totais"), DECIMAL_TYPE),
        "unidades": F.count_distinct("nome_uo"),
        "acoes": F.count_distinct("cod_acao"),
        "grupos": F.count_distinct("grupo_despesa"),
    })


FINANCE_TOP = {"grupo_despesa": None, "nome_uo": 15, "nome_acao": 25}


def finance_breakdown(tables: TableSet, dim: str = "grupo_despesa", filters: Filters = None) -> DataFrame:
    """Settled payments by expense group (all), budget unit (top 15) or action (top 25)."""
    if dim not in FINANCE_TOP:
        raise ValueError(f"unsupported dimension: {dim}")
    g = _fin(tables, filters).groupBy(F.col(dim).alias("valor")).agg(
        F.sum("liquidacoes_totais").cast(DECIMAL_TYPE).alias("liquidacoes_totais"))
    k = FINANCE_TOP[dim]
    if k is None:
        return g
    return top_k(g, [F.col("liquidacoes_totais").desc_nulls_last(), F.col("valor").asc_nulls_last()], k)


def latest_ingestions(tables: TableSet, k: int = 20) -> DataFrame:
    """The most recent load runs (by start, ties by run_id descending)."""
    src = curated.ingestion_dashboard(tables).select(
        "run_id", "instance_key", "status", "raw_record_count", "staging_record_count", "quarantine_count",
        "started_at", "finished_at", "duration_seconds")
    return top_k(src, [F.col("started_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()], k)


def kpi_totals_by_domain_year(tables: TableSet, filters: Filters = None) -> DataFrame:
    """Rows, totals and averages of the long KPI table per domain, indicator and year.
    Filters may name dominio, indicador, ano, instituicao or run_id."""
    allowed = {"dominio", "indicador", "ano", "instituicao", "run_id"}
    if filters and set(filters) - allowed:
        raise ValueError(f"unsupported filters: {sorted(set(filters) - allowed)}")
    src = apply_filters(curated.kpi_summary_long(tables), filters)
    return src.groupBy("dominio", "indicador", "ano").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("valor").cast(DECIMAL_TYPE).alias("total"),
        F.avg("valor").cast("decimal(38,6)").alias("media"),
    )


def routed_enrolment_totals(tables: TableSet, dims: Iterable[str] = ("ano", "instituicao", "uf", "sexo")) -> DataFrame:
    """Enrolment totals by ``dims`` over all runs, answered from the published fast table
    when one is bound and its columns cover ``dims``, and from staging rows otherwise
    (one aggregation instead of building the fast table first); same rows either way."""
    dims = list(dims)
    if tables.is_bound("enrolment_dashboard_table") and set(dims) <= set(spec.ENROLMENT_FAST_DIMS):
        return curated.enrolment_dashboard_table(tables).groupBy(*dims).agg(*_sums3())
    from medalla.plans.staging import staging

    return staging(tables, "enrolment").groupBy(*dims).agg(
        F.count(F.lit(1)).alias("matriculas"),
        F.sum("vagas_ofertadas").cast(DECIMAL_TYPE).alias("vagas_ofertadas"),
        F.sum("total_inscritos").cast(DECIMAL_TYPE).alias("inscritos"),
    )


def enrolment_totals_by_year_institution(tables: TableSet, filters: Filters = None, k: int | None = None) -> DataFrame:
    """Enrolment totals per year and institution: newest years first, then largest
    totals; only the first ``k`` rows when ``k`` is given."""
    g = _enrol(tables, filters).groupBy("ano", "instituicao").agg(*_sums3())
    order = [F.col("ano").desc_nulls_last(), F.col("matriculas").desc_nulls_last(),
             F.col("instituicao").asc_nulls_last()]
    return g.orderBy(*order) if k is None else top_k(g, order, k)


def enrolment_by_axis(tables: TableSet, filters: Filters = None) -> DataFrame:
    """Enrolments, places and applicants per technological axis and sub-axis. The fast
    table has no axis columns, so this reads the offer relation (routing by columns)."""
    src = apply_filters(curated.enrolment_offer(tables), filters)
    return src.groupBy("eixo_tecnologico", "subeixo_tecnologico").agg(*_sums3())
