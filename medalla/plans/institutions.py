"""Institutions across files and domains: yearly scorecards and what a new version of a file changed.

Institution names are compared without case, accents and outer spaces. The fold runs on the
names of small aggregates, never on every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalla import spec
from medalla.functions.metrics import DECIMAL_TYPE, exact_ratio
from medalla.functions.text import fold_key
from medalla.operators.sequence import unbroken_runs
from medalla.operators.sinks import read_written, scratch_path
from medalla.plans.cleansing import known_values_frame
from medalla.plans.staging import newest_staging
from medalla.sources.tables import TableSet


def folded(name: str) -> Column:
    """Comparison form of a name; null for null and blank ones."""
    return F.nullif(fold_key(F.col(name)), F.lit(""))


def _named(domain: spec.Domain) -> str:
    return "nome_uo" if domain.key == "finance" else "instituicao"


SCORES = {  # measure -> (domain, aggregate)
    "matriculas": ("enrolment", lambda: F.count(F.lit(1))),
    "vagas": ("enrolment", lambda: F.sum("vagas_ofertadas").cast(DECIMAL_TYPE)),
    "inscritos": ("enrolment", lambda: F.sum("total_inscritos").cast(DECIMAL_TYPE)),
    "registros_eficiencia": ("efficiency", lambda: F.count(F.lit(1))),
    "concluintes": ("efficiency", lambda: F.count_if(F.col("categoria_situacao") == "Concluintes")),
    "evadidos": ("efficiency", lambda: F.count_if(F.col("categoria_situacao") == "Evadidos")),
    "servidores": ("staff", lambda: F.sum("numero_registros").cast(DECIMAL_TYPE)),
    "liquidacoes": ("finance", lambda: F.sum("liquidacoes_totais").cast(DECIMAL_TYPE)),
}


def institution_scorecard(tables: TableSet) -> DataFrame:
    """Demand, completion, dropout, staff and spending per year and institution, over all domains.

    Each domain and year counts once, from its newest file, so fetching a file again changes
    nothing. Measures are null where the domain has no row of that institution and year."""
    parts = None
    for domain in spec.DOMAINS:
        measures = {name: build() for name, (key, build) in SCORES.items() if key == domain.key}
        rows = newest_staging(tables, domain)
        part = rows.groupBy("ano_base", F.col(_named(domain)).alias("instituicao")).agg(*[m.alias(name) for name, m in measures.items()])
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    kinds = dict(parts.dtypes)
    total = parts.withColumn("instituicao", folded("instituicao")).groupBy("ano_base", "instituicao").agg(
        *[F.sum(name).cast(kinds[name]).alias(name) for name in SCORES])
    return total.select(
        "ano_base", "instituicao", *SCORES,
        exact_ratio("concluintes", "registros_eficiencia", 100).alias("taxa_conclusao"),
        exact_ratio("evadidos", "registros_eficiencia", 100).alias("taxa_evasao"),
        exact_ratio("inscritos", "vagas").alias("inscritos_por_vaga"),
        exact_ratio("matriculas", "servidores").alias("matriculas_por_servidor"),
        exact_ratio("liquidacoes", "matriculas").alias("liquidacoes_por_matricula"))


def rows_by_institution(tables: TableSet) -> DataFrame:
    """(download_id, instituicao, rows) over the four raw tables. A file row that landed several
    times counts once, as it landed last."""
    landed = None
    for domain in spec.DOMAINS:
        part = tables[domain.raw_table].select("download_id", "source_row_number", "raw_record_id", F.col(_named(domain)).alias("instituicao"))
        landed = part if landed is None else landed.unionByName(part)
    last = landed.groupBy("download_id", "source_row_number").agg(F.max(F.struct("raw_record_id", "instituicao")).alias("_row"))
    counts = last.groupBy("download_id", F.col("_row.instituicao").alias("instituicao")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("instituicao", folded("instituicao")).groupBy("download_id", "instituicao").agg(F.sum("rows").alias("rows"))


def source_revision_impact(tables: TableSet) -> DataFrame:
    """Rows per institution in each successfully fetched file and in the one fetched before it from
    the same URL. Institutions in only one of the two appear with 0 rows in the other."""
    counts = rows_by_institution(tables)
    files = tables["file_downloads"].filter(F.col("status") == "success").select("download_id", "microdados_url", "started_at").distinct().join(
        counts.select("download_id").distinct(), "download_id", "left_semi")
    versions = Window.partitionBy("microdados_url").orderBy("started_at", "download_id")
    pairs = files.withColumn("previous_download_id", F.lag("download_id").over(versions)).filter("previous_download_id is not null").drop("started_at")
    nothing = F.lit(0).cast("long")
    now = pairs.join(counts, "download_id").select(*pairs.columns, "instituicao", nothing.alias("before"), F.col("rows").alias("now"))
    earlier = counts.withColumnRenamed("download_id", "previous_download_id")
    before = pairs.join(earlier, "previous_download_id").select(*pairs.columns, "instituicao", F.col("rows").alias("before"), nothing.alias("now"))
    both = now.unionByName(before).groupBy("download_id", "instituicao", "previous_download_id", "microdados_url").agg(
        F.sum("before").alias("rows_before"), F.sum("now").alias("rows_now"))
    return both.withColumn("change_pct", exact_ratio(F.col("rows_now") - F.col("rows_before"), "rows_before", 100))


COURSE = ["instituicao", "municipio", "nome_curso"]


def course_offer_history(tables: TableSet) -> DataFrame:
    """The periods in which an institution offered a course in a municipality, from the newest file of each year.

    A period is an unbroken run of known years with rows of the course; a year without any file
    ends none. ``encerrado_em`` is the first known year after it, null if the course still runs.
    Rows without a course name are left out; other missing names are values of their own."""
    spark = tables.spark
    rows = newest_staging(tables, "enrolment").groupBy("ano_base", *COURSE).agg(F.count(F.lit(1)).alias("rows"))
    named = rows.select("ano_base", *[folded(c).alias(c) for c in COURSE], "rows")
    offers = named.groupBy("ano_base", *COURSE).agg(F.sum("rows").alias("rows")).withColumn("course", F.to_json(F.struct(*COURSE)))
    path = scratch_path(spark, "offers")
    offers.write.parquet(path)
    offers = read_written(spark, path, offers)
    # One row per year: few, whatever the number of files.
    years = offers.select("ano_base").distinct().withColumn("at", F.row_number().over(Window.orderBy("ano_base")))
    offers = offers.filter("nome_curso is not null").join(F.broadcast(years), "ano_base")
    periods = unbroken_runs(offers.select("course", "at"), ["course"], "at")
    first = offers.select("course", F.col("at").alias("first"), *COURSE, F.col("ano_base").alias("primeiro_ano"), F.col("rows").alias("matriculas_inicio"))
    last = offers.select("course", F.col("at").alias("last"), F.col("ano_base").alias("ultimo_ano"), F.col("rows").alias("matriculas_fim"))
    after = years.select((F.col("at") - 1).alias("last"), F.col("ano_base").alias("encerrado_em"))
    found = periods.join(first, ["course", "first"]).join(last, ["course", "last"]).join(F.broadcast(after), "last", "left")
    return found.select(*COURSE, F.col("run").alias("periodo"), "primeiro_ano", "ultimo_ano", "matriculas_inicio", "matriculas_fim", "encerrado_em")


GROUPS = ("sexo", "cor_raca", "renda_familiar", "faixa_etaria")


def outcome_gaps(tables: TableSet) -> DataFrame:
    """Completion and dropout rates of student groups in each institution and state, and how far they
    are from the rates of all students there, from the newest efficiency file of each year.

    Spellings of sex and colour are unified; unknown ones count as missing. Missing values are a
    group of their own, so the groups of a place add up to the same rows in every dimension."""
    category = F.col("categoria_situacao")
    rows = newest_staging(tables, "efficiency").groupBy("ano_base", "instituicao", "uf", *GROUPS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(category == "Concluintes").alias("done"), F.count_if(category == "Evadidos").alias("left"))
    places = F.array(F.struct(F.lit("instituicao").alias("nivel"), F.col("_name").alias("local")), F.struct(F.lit("uf").alias("nivel"), F.col("uf").alias("local")))
    values = F.array(*[F.struct(F.lit(g).alias("dimensao"), F.col(g).alias("raw")) for g in GROUPS])
    placed = rows.withColumn("_name", folded("instituicao")).select("ano_base", F.inline(places), *GROUPS, "n", "done", "left")
    keys, sums = ["ano_base", "nivel", "local", "dimensao"], [F.sum(c).alias(c) for c in ("n", "done", "left")]
    counts = placed.select("ano_base", "nivel", "local", F.inline(values), "n", "done", "left").groupBy(*keys, "raw").agg(*sums)
    known = known_values_frame(tables, spec.KNOWN_CATEGORIES, spec.CATEGORY_SYNONYMS).withColumnRenamed("column_name", "dimensao")
    found = counts.withColumn("key", fold_key("raw")).join(F.broadcast(known), ["dimensao", "key"], "left")
    value = F.when(F.col("dimensao").isin("sexo", "cor_raca"), F.col("canonical_value")).otherwise(F.nullif(F.trim("raw"), F.lit("")))
    groups = found.groupBy(*keys, value.alias("valor")).agg(*sums)
    # A place has few groups, however many students.
    place = Window.partitionBy(*keys)
    every = groups.select("*", *[F.sum(c).over(place).alias(f"_{c}") for c in ("n", "done", "left")])
    done, left = exact_ratio("done", "n", 100), exact_ratio("left", "n", 100)
    return every.select(*keys, "valor", F.col("n").alias("registros"), done.alias("taxa_conclusao"), left.alias("taxa_evasao"),
                        (done - exact_ratio("_done", "_n", 100)).cast("decimal(28,2)").alias("diferenca_conclusao"),
                        (left - exact_ratio("_left", "_n", 100)).cast("decimal(28,2)").alias("diferenca_evasao"))
