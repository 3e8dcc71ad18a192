"""Domain presets: table names, lineage columns, staging layouts and known values.

This module holds data only. The operators in ``medalla.operators`` are generic; the
presets here bind them to the four education domains.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Lineage columns carried by every raw domain table.
LINEAGE_COLUMNS = (
    "raw_record_id",
    "run_id",
    "instance_key",
    "download_id",
    "record_hash",
    "source_record_id",
    "source_row_number",
    "source_file_name",
    "source_file_sha256",
    "source_url",
    "ano_base",
    "tipo_microdados",
    "ingested_at",
)

# Domain names as they appear in tipo_microdados.
ENROLMENT = "Matrículas"
EFFICIENCY = "Eficiência Acadêmica"
STAFF = "Servidores"
FINANCE = "Financeiro"

# Processing order of the domains (rank 1..4; anything else ranks 5).
DOMAIN_ORDER = (ENROLMENT, EFFICIENCY, STAFF, FINANCE)


@dataclass(frozen=True)
class StagingColumn:
    """One staging column: its name, how it is typed and which raw column feeds it.

    kind is one of ``text`` (empty string becomes null), ``year`` (digits only, 1 to 4
    long, else null), ``number`` (Brazilian notation to decimal) or ``null`` (always
    a null string).
    """

    name: str
    kind: str = "text"
    source: str | None = None

    @property
    def raw(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Domain:
    """A raw domain table and the layout of its staging table."""

    key: str
    tipo: str
    raw_table: str
    columns: tuple[StagingColumn, ...]
    measure: str | None = None
    header_aliases: dict = field(default_factory=dict)

    @property
    def staging_names(self) -> list[str]:
        return ["raw_record_id", "run_id", "instance_key"] + [c.name for c in self.columns]


def _text(*names: str) -> tuple[StagingColumn, ...]:
    return tuple(StagingColumn(n) for n in names)


ENROLMENT_DOMAIN = Domain(
    key="enrolment",
    tipo=ENROLMENT,
    raw_table="enrol_src",
    columns=(
        StagingColumn("ano", "year"),
        *_text("instituicao", "regiao", "uf", "municipio", "sexo", "cor_raca",
               "renda_familiar", "faixa_etaria"),
        StagingColumn("situacao_matricula", "text", "situacao_de_matricula"),
        StagingColumn("modalidade_ensino", "text", "modalidade_de_ensino"),
        StagingColumn("tipo_curso", "text", "tipo_de_curso"),
        StagingColumn("tipo_oferta", "text", "tipo_de_oferta"),
        *_text("turno", "eixo_tecnologico", "subeixo_tecnologico"),
        StagingColumn("nome_curso", "text", "nome_de_curso"),
        StagingColumn("total_inscritos", "number", "total_de_inscritos"),
        StagingColumn("vagas_ofertadas", "number"),
    ),
    measure="total_inscritos",
)

EFFICIENCY_DOMAIN = Domain(
    key="efficiency",
    tipo=EFFICIENCY,
    raw_table="efficiency_src",
    columns=(
        StagingColumn("ano", "year"),
        *_text("instituicao", "regiao", "uf", "municipio", "sexo", "cor_raca",
               "renda_familiar", "faixa_etaria"),
        StagingColumn("categoria_situacao", "text", "categoria_da_situacao"),
        StagingColumn("situacao_matricula", "text", "situacao_de_matricula"),
        StagingColumn("matricula_atendida"),
    ),
    measure=None,
)

STAFF_DOMAIN = Domain(
    key="staff",
    tipo=STAFF,
    raw_table="staff_src",
    columns=(
        StagingColumn("ano", "year", "ano_base"),
        *_text("instituicao", "regiao"),
        StagingColumn("uf", "null"),
        *_text("municipio", "classe"),
        StagingColumn("jornada_trabalho", "text", "jornada_de_trabalho"),
        *_text("titulacao", "rsc", "vinculo_carreira", "vinculo_contrato", "vinculo_professor"),
        StagingColumn("numero_registros", "number", "numero_de_registros"),
    ),
    measure="numero_registros",
)

FINANCE_DOMAIN = Domain(
    key="finance",
    tipo=FINANCE,
    raw_table="finance_src",
    columns=(
        StagingColumn("ano", "year", "ano_base"),
        *_text("nome_uo", "uo", "cod_acao", "nome_acao", "grupo_despesa"),
        StagingColumn("liquidacoes_totais", "number"),
    ),
    measure="liquidacoes_totais",
    # Finance headers that the column-name rule alone does not map to raw columns.
    header_aliases={
        "UO": "uo",
        "nomeUO": "nome_uo",
        "codAcao": "cod_acao",
        "nomeAcao": "nome_acao",
        "GrupoDespesa": "grupo_despesa",
        "liquidacoesTotais": "liquidacoes_totais",
    },
)

DOMAINS = (ENROLMENT_DOMAIN, EFFICIENCY_DOMAIN, STAFF_DOMAIN, FINANCE_DOMAIN)
DOMAINS_BY_KEY = {d.key: d for d in DOMAINS}
DOMAINS_BY_TIPO = {d.tipo: d for d in DOMAINS}

# Registry of supported domains: tipo_microdados -> raw table.
DOMAIN_REGISTRY = {d.tipo: d.raw_table for d in DOMAINS}

# Grains of the curated relations.
ORG_GEO = ("instituicao", "regiao", "uf", "municipio")
PROFILE = ("sexo", "cor_raca", "renda_familiar", "faixa_etaria")
RUN_KEYS = ("run_id", "instance_key")

ENROLMENT_PROFILE_DIMS = (*RUN_KEYS, "ano", *ORG_GEO, *PROFILE, "situacao_matricula")
ENROLMENT_OFFER_DIMS = (
    *RUN_KEYS, "ano", *ORG_GEO, "modalidade_ensino", "tipo_curso", "tipo_oferta", "turno",
    "eixo_tecnologico", "subeixo_tecnologico", "nome_curso",
)
EFFICIENCY_DIMS = (
    *RUN_KEYS, "ano", *ORG_GEO, *PROFILE, "categoria_situacao", "situacao_matricula",
    "matricula_atendida",
)
STAFF_DIMS = (
    *RUN_KEYS, "ano", "instituicao", "regiao", "classe", "jornada_trabalho", "titulacao", "rsc",
    "vinculo_carreira", "vinculo_contrato", "vinculo_professor",
)
FINANCE_DIMS = (*RUN_KEYS, "ano", "nome_uo", "uo", "cod_acao", "nome_acao", "grupo_despesa")
ENROLMENT_FAST_DIMS = (
    *RUN_KEYS, "ano", *ORG_GEO, *PROFILE, "situacao_matricula", "modalidade_ensino",
    "tipo_curso", "tipo_oferta", "turno", "nome_curso",
)

# Known category values, used to canonicalize raw spellings (case, accents and outer
# spaces ignored). Synonyms map extra spellings of sexo to its codes.
KNOWN_CATEGORIES = {
    "sexo": ("F", "M", "S", "I"),
    "cor_raca": ("Amarela", "Branca", "Indígena", "Parda", "Preta", "Não declarada", "S/I"),
    "modalidade_de_ensino": ("Educação Presencial", "Educação a Distância"),
    "turno": ("Matutino", "Vespertino", "Noturno", "Integral", "Não se aplica", "Sem Informação"),
}
CATEGORY_SYNONYMS = {
    "sexo": {"feminino": "F", "mulher": "F", "masculino": "M", "homem": "M"},
}
