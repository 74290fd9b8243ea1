"""Validation of JSON scoring requests, as Spark expressions.

A request body must be a JSON object.  Each declared field is coerced
leniently, the way the scoring service accepts it: numbers written as
strings (surrounding white space allowed), integral floats for integer
fields, ``true``/``false``/``yes``/``no``/``on``/``off``/``t``/``f``/
``y``/``n``/``1``/``0`` (any case) for booleans, and NaN or infinity for
float fields.  A missing optional field takes its default; a missing
required field, an explicit null, a fractional integer, a word in a
number field or an array or object is an error.  Unknown keys are
ignored.  Every rule is a built-in expression, so validation runs in the
JVM with no Python, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The scoring record: field name, Spark type and default (None = required),
# in the order the model expects its feature vector.
SCORING_FIELDS = [
    ("Taux_Paiement", "double", None),
    ("Score_Externe_2", "double", None),
    ("Score_Externe_3", "double", None),
    ("Jours_Depuis_Naissance", "bigint", None),
    ("Montant_Annuite", "double", None),
    ("Somme_Paiements", "double", None),
    ("Moyenne_Paiements_Precedents", "double", None),
    ("Montant_Credit", "double", None),
    ("Moyenne_Jours_Retard_Paiements", "double", None),
    ("Moyenne_Paiements_Approuves", "double", None),
    ("Prix_Biens", "double", None),
    ("Jours_Depuis_Publication_ID", "bigint", None),
    ("Jours_Emploi", "double", None),
    ("Max_Jours_Credit_Bureau", "double", None),
    ("Taille_Solde_Mensuel_POS", "double", None),
    ("Max_Jours_Entree_Paiement", "double", None),
    ("Jours_Dernier_Changement_Telephone", "double", None),
    ("Montant_Min_Paiement", "double", None),
    ("Max_Jours_Fin_Credit_Bureau", "double", None),
    ("Moyenne_Jours_Entree_Paiement", "double", None),
    ("Moyenne_Credit_Dette_Bureau", "double", None),
    ("Moyenne_Diff_Paiement", "double", None),
    ("Moyenne_Annuite_Approuvee", "double", None),
    ("Moyenne_Contrats_Refuses", "double", None),
    ("Pourcentage_Jours_Emploi", "double", None),
    ("Moyenne_Combinaison_Produits_CashXSelllow", "double", None),
    ("Max_Paiement", "double", None),
    ("Somme_Total_Credit_Bureau", "double", None),
    ("Pourcentage_Annuite_Revenu", "double", None),
    ("Max_Versement_Initial", "double", None),
    ("Pourcentage_Revenu_Credit", "double", None),
    ("Somme_Jours_Entree_Paiement", "double", None),
    ("Min_Credit_Applications_Precedentes", "double", None),
    ("Contrat_Type_Pret_Renouvelable", "boolean", False),
    ("Evaluation_Regionale_Client_Ville", "bigint", 0),
    ("Type_Occupation_Chauffeurs", "boolean", False),
    ("Niveau_Education_Superieur", "boolean", False),
    ("Moyenne_Credit_Bureau_Hypotheque", "double", 0.0),
    ("Somme_Paiements_Approuves", "double", 0.0),
    ("Jours_Depuis_Enregistrement", "double", 0.0),
    ("Moyenne_DPD_Defaut_POS", "double", 0.0),
    ("Somme_Solde_Mensuel_Bureau_Credit", "double", 0.0),
    ("Moyenne_Rendement_Precedent_Eleve", "double", 0.0),
    ("Moyenne_Rendement_Precedent_Faible", "double", 0.0),
    ("Pourcentage_Max_Credit_Approuve", "double", 0.0),
    ("Population_Relative_Region", "double", 0.0),
    ("Moyenne_Pourcentage_Credit_Applications_Precedentes", "double", 0.0),
    ("Nombre_Versions_Echeancier_Installation", "double", 0.0),
    ("Somme_Limites_Credit_Bureau", "double", 0.0),
    ("Max_Credit_Bureau", "double", 0.0),
    ("Max_Jours_Retard_Paiements_Installation", "double", 0.0),
    ("Statut_Familial_Marie", "boolean", False),
    ("Moyenne_Type_Paiement_Precedent_XNA", "double", 0.0),
    ("Moyenne_Jours_Credit_Bureau", "double", 0.0),
    ("Indicateur_Possession_Voiture", "bigint", 0),
    ("Moyenne_Type_Credit_Bureau_Microcredit", "double", 0.0),
    ("Max_Jours_Decision_Approuvee", "double", 0.0),
    ("Somme_Dettes_Credit_Bureau", "double", 0.0),
    ("Moyenne_Pourcentage_Paiement_Installation", "double", 0.0),
    ("Moyenne_Type_Client_Precedent_Nouveau", "double", 0.0),
    ("Moyenne_Montant_Paiement", "double", 0.0),
    ("Moyenne_Credit_Retard_Bureau", "double", 0.0),
    ("Moyenne_Jours_Retard_Paiements_Installation", "double", 0.0),
    ("Moyenne_Credit_Bureau", "double", 0.0),
    ("Moyenne_Credits_Actifs_Bureau", "double", 0.0),
    ("Nombre_Demandes_Credit_Bureau_Trimestre", "double", 0.0),
    ("Somme_Paiements_Precedents", "double", 0.0),
    ("Moyenne_Solde_Mensuel_POS", "double", 0.0),
    ("Moyenne_Jours_Fin_Credit_Bureau", "double", 0.0),
    ("Revenu_Par_Personne", "double", 0.0),]

# Text accepted for each kind (regular expressions, matched after trimming).
_FLOAT_TEXT = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)$"
_INT_TEXT = r"^[+-]?\d+(\.0*)?$"
_INT_PART = r"^([+-]?\d+)"
_TRUE = ["true", "t", "y", "yes", "on", "1"]
_FALSE = ["false", "f", "n", "no", "off", "0"]
# Bare non-standard number tokens in value position; keys are listed after
# replacing them, because the key lister only reads standard JSON.
_BARE_SPECIAL = r"(?<=[:\[,])(?<sp>\s*)(-?Infinity|NaN)(?=\s*[,}\]])"


def _field_schema() -> str:
    return ", ".join(f"`{n}` string" for n, _, _ in SCORING_FIELDS)


def _words(words: list[str]) -> str:
    return ", ".join(f"'{w}'" for w in words)


def _coerce_sql(raw: str, kind: str) -> str:
    """SQL for the typed value of one field's raw text, null when it does not parse.

    Expressions are written as SQL text so that a record of many fields is
    built with a handful of calls into the JVM.
    """
    if kind == "double":
        # Non-standard number tokens come back quoted from the JSON reader.
        t = f"regexp_replace(trim({raw}), r'^\"(NaN|Infinity|-Infinity)\"$', '$1')"
        return (f"CASE WHEN {t} RLIKE r'{_FLOAT_TEXT}' THEN CASE "
                f"WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN double('inf') "
                f"WHEN lower({t}) IN ('-inf', '-infinity') THEN double('-inf') "
                f"WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN double('nan') "
                f"ELSE try_cast({t} AS DOUBLE) END END")
    if kind == "bigint":
        return (f"CASE WHEN trim({raw}) RLIKE r'{_INT_TEXT}' "
                f"THEN try_cast(regexp_extract(trim({raw}), r'{_INT_PART}', 1) AS BIGINT) END")
    return (f"CASE WHEN lower({raw}) IN ({_words(_TRUE)}) THEN true "
            f"WHEN lower({raw}) IN ({_words(_FALSE)}) THEN false END")


def _default_sql(kind: str, default) -> str:
    if default is None:
        return f"CAST(NULL AS {kind.upper()})"
    if kind == "boolean":
        return "true" if default else "false"
    return f"CAST({default!r} AS {kind.upper()})"


def validate(df: DataFrame, body: str = "body", fields=SCORING_FIELDS) -> DataFrame:
    """Add ``valid``, ``errors`` (array of messages) and ``record`` (typed
    fields with defaults applied; meaningful only when valid).

    Parsing, coercion and the checks are separate projections so that each
    field's text is parsed once and reused by both the record and the checks.
    """
    keep = [f"`{c}`" for c in df.columns]
    parsed = F.from_json(F.col(body), _field_schema(), {"allowNonNumericNumbers": "true"})
    keys = F.json_object_keys(F.regexp_replace(F.col(body), _BARE_SPECIAL, "${sp}0"))
    n = len(fields)
    raw = df.select(*keep, keys.alias("__k"), parsed.alias("__p")).selectExpr(
        *keep, "__k", *[f"__p.`{name}` AS __r{i}" for i, (name, _, _) in enumerate(fields)])
    coerced = raw.selectExpr(*keep, "__k", *[f"__r{i}" for i in range(n)],
                             *[f"{_coerce_sql(f'__r{i}', kind)} AS __v{i}" for i, (_, kind, _) in enumerate(fields)])
    finals, errors = [], ["CASE WHEN __k IS NULL THEN 'body: not a JSON object' END"]
    for i, (name, kind, default) in enumerate(fields):
        present = f"array_contains(__k, '{name}')"
        missing = f"'{name}: missing'" if default is None else "NULL"
        finals.append(f"CASE WHEN {present} THEN __v{i} ELSE {_default_sql(kind, default)} END AS __f{i}")
        errors.append(f"CASE WHEN __k IS NULL THEN NULL WHEN NOT {present} THEN {missing} "
                      f"WHEN __r{i} IS NULL THEN '{name}: null' "
                      f"WHEN __v{i} IS NULL THEN '{name}: not a valid {kind}' END")
    # Final values are plain columns, so a consumer that reads a field many
    # times (a tree ensemble) reads a column instead of re-deriving it.
    checked = coerced.selectExpr(*keep, f"array_compact(array({', '.join(errors)})) AS errors", *finals)
    record = "named_struct(" + ", ".join(f"'{name}', __f{i}" for i, (name, _, _) in enumerate(fields)) + ") AS record"
    return checked.selectExpr(*keep, "size(errors) = 0 AS valid", "errors", record)


def record_value(name: str) -> Column:
    """Model input from a validated record: booleans as 1/0, numbers as doubles."""
    return F.col("record").getField(name).cast("double")


def request_bodies(df: DataFrame, key: str = "SK_ID_CURR", fields=SCORING_FIELDS) -> DataFrame:
    """One JSON request body per row from a table of scoring fields, nulls as 0
    (false for booleans); fields the table lacks are left out, so their
    defaults apply when the body is validated."""
    present = set(df.columns)
    parts = []
    for name, kind, _ in fields:
        if name not in present:
            continue
        zero = "false" if kind == "boolean" else f"CAST(0 AS {kind.upper()})"
        parts.append(f"'{name}', coalesce(CAST(`{name}` AS {kind.upper()}), {zero})")
    return df.selectExpr(f"`{key}`", f"to_json(named_struct({', '.join(parts)})) AS body")
