"""Codebook: what each derived variable holds, per country and wave.

Rows are ``(variable, libelle_variable, modalite, libelle_modalite, effectif,
part_ponderee_pct, minimum, moyenne, maximum, manquants, distincts)``:

* identifiers: non-null count and exact number of distinct values;
* numerics: count, minimum, unweighted mean, maximum and missing values;
* categoricals: one row per code with its label, count and weighted share,
  where the denominator is the whole table's weight (NULL rows included),
  plus a ``manquant`` row without a share when the variable has NULLs.

Categorical variables are counted a few at a time.  Few combinations of their
codes occur, so persons are aggregated before they are multiplied by variables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DELIVERY_KEYS
from ..sources.labels import COLUMN_LABELS, value_labels_for

C = F.col
CODEBOOK_COLUMNS = [
    "variable", "libelle_variable", "modalite", "libelle_modalite", "effectif", "part_ponderee_pct",
    "minimum", "moyenne", "maximum", "manquants", "distincts",
]
ID, NUMERIC, CATEGORICAL = 0, 1, 2
#: Categorical variables whose combinations of codes are counted together.
TOGETHER = 5


def _entries(spec: Mapping) -> list[tuple[int, list[str], F.Column]]:
    """What each person adds to the codebook of a spec: kind, variables, and (codes, num, key, w)."""
    no_codes, no_number, no_text = F.lit(None).cast("array<long>"), F.lit(None).cast("double"), F.lit(None).cast("string")

    def values(codes=no_codes, num=no_number, key=no_text, w=no_number) -> F.Column:
        return F.struct(codes.alias("codes"), num.alias("num"), key.alias("key"), w.alias("w"))

    out = [(ID, [v], values(key=C(v).cast("string"))) for v in spec.get("ids", ())]
    out += [(NUMERIC, [v], values(num=C(v).cast("double"))) for v in spec.get("numerics", ())]
    coded = list(spec.get("categoricals", ()))
    for at in range(0, len(coded), TOGETHER):
        some = coded[at : at + TOGETHER]
        out.append((CATEGORICAL, some, values(codes=F.array(*[C(v).cast("long") for v in some]), w=C(spec["weight"]).cast("double"))))
    return out


def codebook_of(df: DataFrame, specs: Sequence[Mapping], source_labels: Mapping | None = None, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Codebook of several variable specs (each with its own weight) in one pass over ``df``.

    The first aggregation counts equal values and combinations of codes, with
    partial counts before the shuffle; the second works on its rows, one
    variable at a time, and turns identifier groups into exact distinct counts.
    The categorical total weight is a window over the aggregated rows: every
    person counts once per variable, NULL codes included.
    """
    by = list(by)
    entries = [e for spec in specs for e in _entries(spec)]
    long = df.select(*by, F.inline(F.array(*[F.struct(F.lit(n).alias("entry"), values.alias("v")) for n, (_, _, values) in enumerate(entries)])))
    first = long.groupBy(*by, "entry", C("v.codes").alias("codes"), C("v.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("v.w").alias("wsum"),
        F.count("v.num").alias("nnum"),
        F.min("v.num").alias("min"),
        F.sum("v.num").alias("snum"),
        F.max("v.num").alias("max"),
    )
    about = F.array(*[F.struct(F.lit(kind).alias("kind"), F.array(*[F.lit(v) for v in names]).alias("names")) for kind, names, _ in entries])
    codes = F.coalesce("codes", F.array(F.lit(None).cast("long")))
    variables = F.transform(codes, lambda code, k: F.struct(F.get(C("about.names"), k).alias("variable"), code.alias("code")))
    single = first.withColumn("about", F.get(about, C("entry"))).select("*", C("about.kind").alias("kind"), F.inline(variables))
    second = single.groupBy(*by, "variable", "kind", "code").agg(
        F.sum("n").alias("n"),
        F.sum("wsum").alias("wsum"),
        F.sum("nnum").alias("nnum"),
        F.min("min").alias("min"),
        F.sum("snum").alias("snum"),
        F.max("max").alias("max"),
        F.count("key").alias("nd"),
        F.coalesce(F.sum(F.when(C("key").isNotNull(), C("n"))), F.lit(0)).alias("nn"),
    )
    total = F.sum("wsum").over(Window.partitionBy(*by, "variable"))
    names = [x for _, some, _ in entries for v in some for x in (F.lit(v), F.lit(COLUMN_LABELS.get(v, v)))]
    coded = [v for kind, some, _ in entries if kind == CATEGORICAL for v in some]
    labels = [F.lit(x) for v in coded for code, text in sorted(value_labels_for(v, source_labels).items()) for x in (f"{v}|{code}", text)]
    label_map = F.create_map(*labels) if labels else F.create_map().cast("map<string,string>")
    kind, code = C("kind"), C("code")
    is_code = (kind == CATEGORICAL) & code.isNotNull()
    is_number = kind == NUMERIC
    return second.select(
        *by,
        "variable",
        F.create_map(*names)[C("variable")].alias("libelle_variable"),
        F.when(kind == CATEGORICAL, F.coalesce(code.cast("string"), F.lit("manquant"))).alias("modalite"),
        F.when(is_code, label_map[F.concat(C("variable"), F.lit("|"), code.cast("string"))]).alias("libelle_modalite"),
        F.when(kind == ID, C("nn")).when(is_number, C("nnum")).otherwise(C("n")).cast("long").alias("effectif"),
        F.when(is_code, F.round(F.try_divide(C("wsum") * 100.0, total), 2)).alias("part_ponderee_pct"),
        C("min").alias("minimum"),
        F.try_divide(C("snum"), C("nnum")).alias("moyenne"),
        C("max").alias("maximum"),
        F.when(is_number, C("n") - C("nnum")).when(kind == ID, C("n") - C("nn")).cast("long").alias("manquants"),
        F.when(kind == ID, C("nd")).cast("long").alias("distincts"),
    )


def codebook(
    df: DataFrame,
    weight: str,
    ids: Sequence[str],
    numerics: Sequence[str],
    categoricals: Sequence[str],
    source_labels: Mapping | None = None,
    by: Sequence[str] = DELIVERY_KEYS,
) -> DataFrame:
    """Codebook of one variable family weighted by ``weight`` (see :func:`codebook_of`)."""
    spec = dict(weight=weight, ids=ids, numerics=numerics, categoricals=categoricals)
    return codebook_of(df, [spec], source_labels, by)


DEMOGRAPHY_CODEBOOK = dict(
    weight="poids",
    ids=["id_men", "id_grappe", "id_menage", "id_ordre"],
    numerics=["poids", "age", "taille_menage"],
    categoricals=[
        "sexe",
        "groupe_age",
        "lien_cm",
        "lien_cm_grp",
        "matrimoniale",
        "niveau_etudes",
        "branche_etudes",
        "region",
        "departement",
        "milieu",
        "milieu_etendu",
        "flag_sexe_incoherent",
        "flag_age_aberrant",
        "flag_matrimoniale_manquant",
    ],
)

MAIN_JOB_CODEBOOK = dict(
    weight="poids_emploi",
    ids=[],
    numerics=["poids_emploi", "heures_semaine_principal", "revenu_principal_mensuel_fcfa"],
    categoricals=[
        "eligible_module_emploi",
        "situation_activite",
        "situation_activite_grp",
        "raison_inactivite",
        "statut_emploi",
        "type_emploi",
        "flag_travail_enfant_10_14",
        "secteur_isic_principal",
        "secteur_isic_principal_4cat",
        "sous_emploi_duree",
        "flag_heures_aberrantes",
        "flag_ecart_heures",
        "revenu_source",
        "flag_revenu_non_renseigne",
        "flag_revenu_aberrant",
        "formalite_unite",
        "formalite_emploi",
    ],
)


SECOND_JOB_CODEBOOK = dict(
    weight="poids_emploi",
    ids=[],
    numerics=["nb_emplois_sec", "heures_semaine_sec", "revenu_sec_mensuel"],
    categoricals=[
        "a_emploi_secondaire",
        "nb_emplois_sec_grp",
        "statut_emploi_sec",
        "type_emploi_sec",
        "secteur_isic_sec_brut",
        "flag_secteur_ancien_codage",
        "flag_heures_sec_abt",
        "flag_revenu_sec_abt",
        "formalite_emploi_sec",
    ],
)


def person_codebook(persons_table: DataFrame, source_labels: Mapping | None = None) -> DataFrame:
    """Codebook of the consolidated person table, with every one of its variables."""
    return codebook_of(persons_table, [DEMOGRAPHY_CODEBOOK, MAIN_JOB_CODEBOOK, SECOND_JOB_CODEBOOK], source_labels)
