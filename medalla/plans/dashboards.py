"""Bulk answers for dashboards and the data assistant: many totals from one pass over each source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.metrics import DECIMAL_TYPE
from medalla.functions.text import fold_key, institution_named, year_named
from medalla.operators.filters import apply_filters
from medalla.plans import curated
from medalla.sources.tables import TableSet


@dataclass(frozen=True)
class Panel:
    """A dashboard's distributions: the relation they come from, its columns, what is summed and by what."""

    name: str
    domain: str
    table: str
    columns: tuple[str, ...]
    measure: str
    dimensions: tuple[str, ...]


PANELS = (
    Panel("matriculas", "enrolment", "enrolment_dashboard_table", spec.ENROLMENT_FAST_DIMS, "matriculas",
          ("ano", "instituicao", "regiao", "uf", "sexo", "cor_raca", "faixa_etaria", "renda_familiar", "situacao_matricula",
           "modalidade_ensino", "tipo_curso", "turno", "nome_curso")),
    Panel("eficiencia", "efficiency", "efficiency_dashboard_table", spec.EFFICIENCY_DIMS, "registros", ("categoria_situacao", "uf")),
    Panel("servidores", "staff", "staff_dashboard_table", curated.STAFF_DASH_DIMS, "servidores",
          ("titulacao", "jornada_trabalho", "vinculo_carreira", "instituicao")),
    Panel("financeiro", "finance", "finance_dashboard_table", spec.FINANCE_DIMS, "liquidacoes_totais", ("grupo_despesa", "nome_uo", "nome_acao")),
)


def _source(tables: TableSet, panel: Panel) -> DataFrame:
    rows = curated.rows_or_table(tables, panel.table, panel.domain, {panel.measure: F.lit(1).cast("bigint")})
    return rows.select(*panel.columns, panel.measure)


def dashboard_breakdowns(tables: TableSet, filters: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Every distribution of the four dashboards: (painel, dimensao, valor, total).

    ``filters`` has lists of values by column; each applies to every panel that has the column.
    A panel's source is read once: its rows are first summed over the dimensions shown, and
    only then repeated for each of them."""
    wanted = {name: values for name, values in (filters or {}).items() if values is not None}
    if unknown := set(wanted) - {c for p in PANELS for c in p.columns}:
        raise ValueError(f"no panel has the columns {sorted(unknown)}")
    out = None
    for panel in PANELS:
        rows = apply_filters(_source(tables, panel), {c: v for c, v in wanted.items() if c in panel.columns})
        shown = F.array(*[F.struct(F.lit(d).alias("dimensao"), F.col(d).cast("string").alias("valor")) for d in panel.dimensions])
        sums = rows.select(F.inline(shown), panel.measure).groupBy("dimensao", "valor").agg(F.sum(panel.measure).cast(DECIMAL_TYPE).alias("total"))
        part = sums.select(F.lit(panel.name).alias("painel"), "dimensao", "valor", "total")
        out = part if out is None else out.unionByName(part)
    return out


def enrolment_totals(tables: TableSet) -> DataFrame:
    """Enrolments for every year and institution, every year, every institution and in all.
    ``by_year`` and ``by_institution`` tell which of these a row is."""
    rows = _source(tables, PANELS[0])
    year, institution = F.col("ano"), F.col("instituicao")
    sets = [[year, institution], [year], [institution], []]
    grouped = rows.groupingSets(sets, year, institution).agg(
        F.sum("matriculas").cast("bigint").alias("total_matriculas"), (F.grouping("ano") == 0).alias("by_year"), (F.grouping("instituicao") == 0).alias("by_institution"))
    return grouped.select("by_year", "by_institution", "ano", "instituicao", "total_matriculas")


def answer_enrolment_questions(tables: TableSet) -> DataFrame:
    """Answers all questions that mention enrolments: the total for the year and the institution
    that a question names, over all years or institutions where it names none.

    Totals for every combination are computed once and joined to the questions, so the work
    does not depend on how many questions there are for one of them."""
    text = F.col("question_text")
    asked = tables["questions"].filter(fold_key(text).contains("matricula")).select(
        "question_id", year_named(text).alias("ano"), institution_named(text).alias("instituicao"))
    totals = enrolment_totals(tables).alias("t")

    def same(name: str) -> Column:
        return F.col(f"q.{name}").eqNullSafe(F.col(f"t.{name}"))

    asked = asked.withColumns({"by_year": F.col("ano").isNotNull(), "by_institution": F.col("instituicao").isNotNull()}).alias("q")
    fits = (F.col("q.by_year") == F.col("t.by_year")) & (F.col("q.by_institution") == F.col("t.by_institution")) & same("ano") & same("instituicao")
    return asked.join(totals, fits, "left").select("q.question_id", "q.ano", "q.instituicao", "t.total_matriculas")
