"""Published metric views: SQL views over the warehouse tables with a
comment on every view and column, readable back from the catalog.

Views are not materialised, so a later model load shows in them without
republishing.  Ratios use exact integer rounding, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.config import LOOKUPS, TableMapping
from censoflow.plans.warehouse import Warehouse, escape, q, upsert_lookups


def _sql_ratio(a: str, b: str) -> str:
    """Exact ``round(a / b, 2)`` with halves away from zero for non-negative
    decimals, in Spark SQL; NULL for a zero or NULL denominator."""
    ua = f"CAST(CAST({a} AS DECIMAL(38,6)) * 1000000 AS DECIMAL(38,0))"
    ub = f"CAST(CAST(NULLIF({b}, 0) AS DECIMAL(38,6)) * 1000000 AS DECIMAL(38,0))"
    return f"CAST(((200 * {ua} + {ub}) div (2 * {ub})) * 0.01BD AS DECIMAL(20,2))"


# What readers of the catalog see.  Columns that mean the same in every view
# are described once.
_COLUMNS = {
    "ano_censo": "The census a figure belongs to; figures of different years are never added up.",
    "sigla_uf": "State as the school row gives it; NULL gathers the schools without one.",
    "dependencia_administrativa": "Who runs the schools: the label of codes 1 to 4. NULL gathers every other code.",
    "localizacao": "Urban or rural: the label of codes 1 and 2. NULL gathers every other code.",
    "quantidade_matriculas": "Basic education pupils enrolled at schools that have a school row that year.",
    "quantidade_turmas": "Basic education classes of schools that have a school row that year.",
    "media_turmas_por_escola": "quantidade_turmas over quantidade_escolas, to two decimals; NULL if no school counts.",
    "razao_alunos_por_turma": "quantidade_matriculas over quantidade_turmas, to two decimals; NULL if there are no classes.",
}
_SCHOOLS = "Schools, each code counted once however many rows it has."
_SHARE = "Of 100 school rows, how many report {}; rows without an answer count as not having it."
_ITEMS = {
    "internet": "an internet connection",
    "biblioteca": "a library",
    "laboratorio_informatica": "a room with computers for pupils",
    "laboratorio_ciencias": "a science lab",
    "agua_potavel": "water fit to drink",
    "energia_rede_publica": "power from the public grid",
}


_YES = "'1'"


def _described(view: str, *columns: str, **own: str) -> tuple[str, dict[str, str]]:
    return view, {c: own.get(c) or _COLUMNS[c] for c in columns}


VIEW_COMMENTS = {
    "view_escolas_por_uf_dependencia": _described(
        "How many schools each kind of authority runs in a state.",
        "ano_censo", "sigla_uf", "dependencia_administrativa", "quantidade_escolas", quantidade_escolas=_SCHOOLS,
    ),
    "view_escolas_por_uf_localizacao": _described(
        "How a state's schools divide into urban and rural ones.",
        "ano_censo", "sigla_uf", "localizacao", "quantidade_escolas", quantidade_escolas=_SCHOOLS,
    ),
    "view_percentual_escolas_infraestrutura": _described(
        "What schools are equipped with. Shares are of school rows, so a repeated row weighs twice.",
        "ano_censo", "sigla_uf", "quantidade_escolas", *(f"percentual_escolas_com_{i}" for i in _ITEMS),
        quantidade_escolas=_SCHOOLS, **{f"percentual_escolas_com_{i}": _SHARE.format(t) for i, t in _ITEMS.items()},
    ),
    "view_turmas_por_escola_uf": _described(
        "How many classes a school has on average. Schools that report no classes are left out.",
        "ano_censo", "sigla_uf", "quantidade_turmas", "quantidade_escolas", "media_turmas_por_escola",
        quantidade_escolas="Schools with both a school row and a class row that year.",
    ),
    "view_matriculas_por_uf_dependencia": _described(
        "Where pupils are enrolled, by the authority that runs the school.",
        "ano_censo", "sigla_uf", "dependencia_administrativa", "quantidade_matriculas",
    ),
    "view_razao_alunos_por_turma": _described(
        "How full classes are. Pupils and classes are summed apart, then divided.",
        "ano_censo", "sigla_uf", "quantidade_matriculas", "quantidade_turmas", "razao_alunos_por_turma",
    ),
}


def _seed_case(code: str, lookup_name: str) -> str:
    """SQL ``CASE`` giving a code's seeded label, NULL for any other code."""
    whens = " ".join(f"WHEN '{c}' THEN '{escape(label)}'" for c, label in LOOKUPS[lookup_name])
    return f"CASE {code} {whens} END"


def view_statements(analytics: str) -> dict[str, str]:
    """``SELECT`` text of each metric view over the warehouse tables.

    Labels come from the lookup tables by exact code, so a relabelled code
    shows its new label at once; a code in no lookup gives NULL.  Facts and
    schools are summed per school and year before they meet, with the number
    of copies of each school row, so repeated rows never multiply in a join.
    """
    ns = q(analytics)

    def labelled(lookup: str) -> str:
        labels = f"(SELECT id_{lookup} AS code, {lookup} FROM {ns}.dim_{lookup})"
        return f"{ns}.dim_escola LEFT JOIN {labels} labels ON id_{lookup} = labels.code"

    def schools_by(lookup: str) -> str:
        return f"SELECT ano_censo, sigla_uf, {lookup}, count(DISTINCT id_escola) AS quantidade_escolas FROM {labelled(lookup)} GROUP BY ALL"

    def summed(fact: str, column: str, schools: str, *by: str, extra: str = "") -> str:
        keys = ", ".join(["ano_censo", "sigla_uf", *by])
        per_school = f"(SELECT id_escola, ano_censo, sum(CAST({column} AS DECIMAL(28,6))) AS total FROM {ns}.{fact} GROUP BY ALL)"
        copies = f"(SELECT id_escola, {keys}, count(*) AS copies FROM {schools} GROUP BY ALL)"
        return (
            f"SELECT {keys}, CAST(sum(total * copies) AS DECIMAL(38,6)) AS {column}{extra} "
            f"FROM {per_school} facts JOIN {copies} schools USING (id_escola, ano_censo) GROUP BY {keys}"
        )

    enrolled = summed("fato_matricula", "quantidade_matriculas", f"{ns}.dim_escola")
    taught = summed("dim_turma", "quantidade_turmas", f"{ns}.dim_escola")
    with_schools = summed("dim_turma", "quantidade_turmas", f"{ns}.dim_escola", extra=", count(DISTINCT id_escola) AS quantidade_escolas")
    shares = ", ".join(f"{_sql_ratio(f'100 * count_if(possui_{i} = {_YES})', 'count(*)')} AS percentual_escolas_com_{i}" for i in _ITEMS)
    return {
        "view_escolas_por_uf_dependencia": schools_by("dependencia_administrativa"),
        "view_escolas_por_uf_localizacao": schools_by("localizacao"),
        "view_percentual_escolas_infraestrutura": (
            f"SELECT ano_censo, sigla_uf, count(DISTINCT id_escola) AS quantidade_escolas, {shares} FROM {ns}.dim_escola GROUP BY ano_censo, sigla_uf"
        ),
        "view_turmas_por_escola_uf": (
            f"SELECT ano_censo, sigla_uf, quantidade_turmas, quantidade_escolas, "
            f"{_sql_ratio('quantidade_turmas', 'quantidade_escolas')} AS media_turmas_por_escola FROM ({with_schools}) totals"
        ),
        "view_matriculas_por_uf_dependencia": summed(
            "fato_matricula", "quantidade_matriculas", labelled("dependencia_administrativa"), "dependencia_administrativa"
        ),
        "view_razao_alunos_por_turma": (
            f"SELECT ano_censo, sigla_uf, quantidade_matriculas, quantidade_turmas, "
            f"{_sql_ratio('quantidade_matriculas', 'quantidade_turmas')} AS razao_alunos_por_turma "
            f"FROM ({enrolled}) enrolled JOIN ({taught}) taught USING (ano_censo, sigla_uf)"
        ),
    }


def publish_metric_views(warehouse: Warehouse, mappings: tuple[TableMapping, ...]) -> DataFrame:
    """Drop and recreate the six metric views with a comment on every view
    and column.  Views are not materialised, so later loads show in them.
    Returns one row per view column read back from the catalog:
    ``view_name, position, column_name, has_comment``."""
    spark = warehouse.spark
    warehouse.ensure_namespaces()
    for m in mappings:
        warehouse.create_model(m)
    if any(warehouse.read_lookup(name) is None for name in LOOKUPS):
        upsert_lookups(warehouse)
    rows = []
    for view, select in view_statements(warehouse.analytics).items():
        comment, columns = VIEW_COMMENTS[view]
        warehouse.create_view(view, comment, columns, select)
        described = spark.catalog.getTable(f"{q(warehouse.analytics)}.{q(view)}").description or ""
        for i, c in enumerate(spark.catalog.listColumns(f"{q(warehouse.analytics)}.{q(view)}"), start=1):
            rows.append((view, i, c.name, bool(described.strip()) and bool((c.description or "").strip())))
    return spark.createDataFrame(rows, "view_name string, position int, column_name string, has_comment boolean")


def publish_flattened_star(warehouse: Warehouse, view: str = "view_escola_estrela") -> str:
    """Publish the flattened star over the model tables as a documented view.

    Labels decode by the seeded codes, exactly as
    :func:`censoflow.plans.star.flattened_school_star` does, whatever other
    codes the lookup tables keep.  Class and enrolment totals are summed per
    school-year before they meet the school rows, so they never multiply them.
    """
    from censoflow.plans.star import FLATTENED_COMMENTS

    ns = q(warehouse.analytics)
    total = "CAST(sum(CAST({0} AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS {0}"
    select = (
        f"SELECT ano_censo, id_escola, nome_escola, sigla_uf, id_municipio, "
        f"{_seed_case('id_dependencia_administrativa', 'dependencia_administrativa')} AS dependencia_administrativa, "
        f"{_seed_case('id_localizacao', 'localizacao')} AS localizacao, quantidade_turmas, quantidade_matriculas "
        f"FROM {ns}.dim_escola "
        f"LEFT JOIN (SELECT ano_censo, id_escola, {total.format('quantidade_turmas')} FROM {ns}.dim_turma GROUP BY ALL) classes "
        f"USING (ano_censo, id_escola) "
        f"LEFT JOIN (SELECT ano_censo, id_escola, {total.format('quantidade_matriculas')} FROM {ns}.fato_matricula GROUP BY ALL) enrolled "
        f"USING (ano_censo, id_escola)"
    )
    warehouse.create_view(view, "One row per school row with labels and class and enrolment totals.", FLATTENED_COMMENTS, select)
    return warehouse.name(warehouse.analytics, view)


def metric_values(warehouse: Warehouse) -> DataFrame:
    """All six metric views as one table, a row for each measure of a view row:
    ``view_name, ano_censo, sigla_uf, rotulo`` (the label, if the view has one),
    ``medida`` and ``valor``."""
    out = None
    for view, (_, columns) in VIEW_COMMENTS.items():
        label = next((c for c in columns if c in LOOKUPS), None)
        measures = [c for c in columns if c not in ("ano_censo", "sigla_uf", label)]
        named = F.explode(F.array(*(F.struct(F.lit(m).alias("medida"), F.col(m).cast("decimal(38,6)").alias("valor")) for m in measures)))
        rows = warehouse.table(warehouse.analytics, view).select(
            F.lit(view).alias("view_name"), "ano_censo", "sigla_uf", (F.col(label) if label else F.lit(None).cast("string")).alias("rotulo"), named.alias("one")
        )
        rows = rows.select("view_name", "ano_censo", "sigla_uf", "rotulo", "one.*")
        out = rows if out is None else out.unionByName(rows)
    return out
