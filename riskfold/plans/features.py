"""Feature recipes: one summary row per applicant from each credit history.

The statistic lists below are the ones the default model was built on;
they are data, applied by the generic spec aggregation.  Each history
is summarised by one ``groupBy(SK_ID_CURR)`` (bureau adds a per-loan
step), and the feature table left-joins the five summaries to the
applicants, so an applicant without history rows gets nulls there,
counts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.expressions import guarded_divide, positive_part, sentinel_to_null, zero_filled
from riskfold.operators.aggregate import (
    STATS,
    sql_string,
    indicator_stats,
    multi_agg,
    numeric_columns,
    spec_columns,
    stat_expr,
    string_columns,
)
from riskfold.operators.encode import apply_flag_codes

KEY = "SK_ID_CURR"
SENTINEL_DAYS = 365243

# Flag columns coded as integers rather than one-hot encoded.
FLAG_COLUMNS = ["FLAG_OWN_CAR", "FLAG_OWN_REALTY"]

# Previous-application day columns where 365243 means "never".
PREVIOUS_SENTINEL_COLUMNS = [
    "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE", "DAYS_TERMINATION",
]

# Statistics of external (bureau) loans, per applicant and per segment.
BUREAU_SPEC = [
    ("DAYS_CREDIT", ["MIN", "MAX", "MEAN", "VAR"]),
    ("DAYS_CREDIT_ENDDATE", ["MIN", "MAX", "MEAN"]),
    ("DAYS_CREDIT_UPDATE", ["MEAN"]),
    ("CREDIT_DAY_OVERDUE", ["MAX", "MEAN"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM", ["MAX", "MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_DEBT", ["MAX", "MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM_LIMIT", ["MEAN", "SUM"]),
    ("AMT_ANNUITY", ["MAX", "MEAN"]),
    ("CNT_CREDIT_PROLONG", ["SUM"]),
    ("MONTHS_BALANCE_MIN", ["MIN"]),
    ("MONTHS_BALANCE_MAX", ["MAX"]),
    ("MONTHS_BALANCE_SIZE", ["MEAN", "SUM"]),
]

# Statistics of earlier applications, per applicant and per segment.
PREVIOUS_SPEC = [
    ("AMT_ANNUITY", ["MIN", "MAX", "MEAN"]),
    ("AMT_APPLICATION", ["MIN", "MAX", "MEAN"]),
    ("AMT_CREDIT", ["MIN", "MAX", "MEAN"]),
    ("APP_CREDIT_PERC", ["MIN", "MAX", "MEAN", "VAR"]),
    ("AMT_DOWN_PAYMENT", ["MIN", "MAX", "MEAN"]),
    ("AMT_GOODS_PRICE", ["MIN", "MAX", "MEAN"]),
    ("HOUR_APPR_PROCESS_START", ["MIN", "MAX", "MEAN"]),
    ("RATE_DOWN_PAYMENT", ["MIN", "MAX", "MEAN"]),
    ("DAYS_DECISION", ["MIN", "MAX", "MEAN"]),
    ("CNT_PAYMENT", ["MEAN", "SUM"]),
]

# Statistics of monthly point-of-sale and cash loan snapshots.
POS_SPEC = [
    ("MONTHS_BALANCE", ["MAX", "MEAN", "SIZE"]),
    ("SK_DPD", ["MAX", "MEAN"]),
    ("SK_DPD_DEF", ["MAX", "MEAN"]),
]

# Statistics of instalment payments.
INSTALLMENT_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["NUNIQUE"]),
    ("DPD", ["MAX", "MEAN", "SUM"]),
    ("DBD", ["MAX", "MEAN", "SUM"]),
    ("PAYMENT_PERC", ["MAX", "MEAN", "SUM", "VAR"]),
    ("PAYMENT_DIFF", ["MAX", "MEAN", "SUM", "VAR"]),
    ("AMT_INSTALMENT", ["MAX", "MEAN", "SUM"]),
    ("AMT_PAYMENT", ["MIN", "MAX", "MEAN", "SUM"]),
    ("DAYS_ENTRY_PAYMENT", ["MAX", "MEAN", "SUM"]),
]

# Bureau loan segments and previous-application segments: prefix, column, value.
BUREAU_SEGMENTS = [("ACTIVE_", "CREDIT_ACTIVE", "Active"), ("CLOSED_", "CREDIT_ACTIVE", "Closed")]
PREVIOUS_SEGMENTS = [("APPROVED_", "NAME_CONTRACT_STATUS", "Approved"),
                     ("REFUSED_", "NAME_CONTRACT_STATUS", "Refused")]


def spec_names(spec, prefix: str) -> list[str]:
    """Output names of a statistics spec."""
    return [f"{prefix}{c}_{s}" for c, ss in spec for s in ss]


# ---------------------------------------------------------------- applicants

def applicants(train: DataFrame, test: DataFrame) -> DataFrame:
    """Labelled and new applicants in one frame; TARGET is null for new ones."""
    return train.unionByName(test, allowMissingColumns=True)


def _application_derived_columns() -> list:
    days_employed = sentinel_to_null("DAYS_EMPLOYED", SENTINEL_DAYS)
    return [
        days_employed.alias("DAYS_EMPLOYED"),
        guarded_divide(days_employed, "DAYS_BIRTH").alias("DAYS_EMPLOYED_PERC"),
        guarded_divide("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("INCOME_CREDIT_PERC"),
        guarded_divide("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_PERSON"),
        guarded_divide("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_PERC"),
        guarded_divide("AMT_ANNUITY", "AMT_CREDIT").alias("PAYMENT_RATE"),
    ]


def application_features(apps: DataFrame, flag_codes: DataFrame) -> DataFrame:
    """Flag codes, cleaned employment days and the five affordability ratios."""
    return apps.select(KEY, "TARGET", *apply_flag_codes(flag_codes, FLAG_COLUMNS),
                       *_application_derived_columns())


def application_encoded(apps: DataFrame, flag_codes: DataFrame, levels: dict) -> DataFrame:
    """The applicant part of the feature table: raw columns but gender, flags
    coded, other strings one-hot encoded, sentinel cleared, ratios added."""
    replaced = set(FLAG_COLUMNS) | set(levels) | {"CODE_GENDER", "DAYS_EMPLOYED"}
    passthrough = [F.col(f"`{c}`") for c in apps.columns if c not in replaced]
    indicators = [F.expr(f"CAST({level_sql(c, lvl)} AS INT)").alias(name)
                  for c, pairs in levels.items() for lvl, name in pairs]
    return apps.select(*passthrough, *apply_flag_codes(flag_codes, FLAG_COLUMNS),
                       *_application_derived_columns(), *indicators)


# ------------------------------------------------------------------ bureau

def bureau_balance_per_loan(bb: DataFrame, levels: dict | None = None) -> DataFrame:
    """Per external loan: earliest and latest month and the number of status rows,
    plus, given a vocabulary, the share of months in each status level."""
    shares = share_columns(bb, levels or {}, "")
    return bb.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
        *shares,
    )


def bureau_loans(bureau: DataFrame, bb: DataFrame, levels: dict | None = None) -> DataFrame:
    """Bureau loans with their monthly-balance summary (null when none)."""
    return bureau.join(bureau_balance_per_loan(bb, levels), "SK_ID_BUREAU", "left")


def segmented_columns(loans: DataFrame, spec, prefix: str, segments) -> list:
    """Statistics of a spec over all rows and over each segment, in one aggregation."""
    cols = spec_columns(loans, spec, prefix)
    for seg_prefix, col, value in segments:
        cols += spec_columns(loans, spec, seg_prefix, f"`{col}` = {sql_string(value)}")
    return cols


def level_sql(column: str, level: str | None) -> str:
    """SQL that is true where ``column`` holds ``level`` (null matches the null level)."""
    return f"`{column}` IS NULL" if level is None else f"`{column}` <=> {sql_string(level)}"


def share_columns(df: DataFrame, levels: dict, prefix: str, suffix: str = "_MEAN") -> list:
    """Mean of each level indicator: the share of a key's rows holding the level."""
    return [F.expr(f"avg(CAST({level_sql(c, lvl)} AS INT))").alias(f"{prefix}{name}{suffix}")
            for c, pairs in levels.items() for lvl, name in pairs]


def bureau_features_wide(bureau: DataFrame, bb: DataFrame, bureau_levels: dict | None = None,
                         balance_levels: dict | None = None) -> DataFrame:
    """Per applicant: bureau statistics for all, active and closed loans, plus category and status
    shares given vocabularies."""
    loans = bureau_loans(bureau, bb, balance_levels)
    extra = share_columns(loans, bureau_levels or {}, "BURO_")
    for c, pairs in (balance_levels or {}).items():
        extra += [F.avg(f"{name}_MEAN").alias(f"BURO_{name}_MEAN_MEAN") for _, name in pairs]
    return loans.groupBy(KEY).agg(*segmented_columns(loans, BUREAU_SPEC, "BURO_", BUREAU_SEGMENTS), *extra)


def bureau_feature_names() -> list[str]:
    """Names of the 81 bureau statistics."""
    names = spec_names(BUREAU_SPEC, "BURO_")
    for p, _, _ in BUREAU_SEGMENTS:
        names += spec_names(BUREAU_SPEC, p)
    return names


def bureau_balance_status_shares(bureau: DataFrame, bb: DataFrame) -> DataFrame:
    """Per applicant and status level, the unweighted mean over the applicant's
    loans of each loan's share of months in that level.

    Computed in long form without a vocabulary: per-(loan, level) counts,
    loan shares, then per-(applicant, level) sums divided by the number of
    the applicant's loans that have balance rows (a loan lacking a level
    contributes 0).
    """
    per_level = bb.groupBy("SK_ID_BUREAU", F.col("STATUS").alias("level")).agg(F.count(F.lit(1)).alias("k"))
    per_loan = bb.groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("n"))
    owners = bureau.select(KEY, "SK_ID_BUREAU")
    loans_with_rows = owners.join(per_loan, "SK_ID_BUREAU", "inner")
    loan_count = loans_with_rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("loans"))
    shares = (per_level.join(loans_with_rows, "SK_ID_BUREAU", "inner")
              .groupBy(KEY, "level").agg(F.sum(F.col("k") / F.col("n")).alias("share_sum")))
    return shares.join(loan_count, KEY, "inner").select(
        KEY, "level",
        F.concat(F.lit("BURO_STATUS_"), F.coalesce(F.col("level"), F.lit("nan")), F.lit("_MEAN_MEAN"))
        .alias("feature_name"),
        (F.col("share_sum") / F.col("loans")).alias("share"),
    )


# --------------------------------------------------------------- previous

def previous_prepared(prev: DataFrame) -> DataFrame:
    """Previous applications with day sentinels cleared and the application-to-credit ratio added.
    """
    cleaned = [sentinel_to_null(c, SENTINEL_DAYS).alias(c) if c in PREVIOUS_SENTINEL_COLUMNS
               else F.col(f"`{c}`") for c in prev.columns]
    return prev.select(*cleaned, guarded_divide("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC"))


def previous_features_wide(prev: DataFrame, levels: dict | None = None) -> DataFrame:
    """Per applicant: previous-application statistics for all, approved and refused ones, plus
    category shares given a vocabulary."""
    p = previous_prepared(prev)
    extra = share_columns(p, levels or {}, "PREV_")
    return p.groupBy(KEY).agg(*segmented_columns(p, PREVIOUS_SPEC, "PREV_", PREVIOUS_SEGMENTS), *extra)


def previous_feature_names() -> list[str]:
    """Names of the 90 previous-application statistics."""
    names = spec_names(PREVIOUS_SPEC, "PREV_")
    for p, _, _ in PREVIOUS_SEGMENTS:
        names += spec_names(PREVIOUS_SPEC, p)
    return names


# -------------------------------------------------------------------- POS

def pos_features(pos: DataFrame, levels: dict | None = None) -> DataFrame:
    """Per applicant: POS snapshot statistics, category shares given a vocabulary, and the row
    count."""
    extra = share_columns(pos, levels or {}, "POS_")
    return multi_agg(pos, KEY, POS_SPEC, "POS_", [*extra, F.count(F.lit(1)).alias("POS_COUNT")])


# ------------------------------------------------------------ instalments

def installment_payment_deltas(inst: DataFrame) -> DataFrame:
    """Paid share, unpaid amount and days late / early for every payment row."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return inst.withColumns({
        "PAYMENT_PERC": guarded_divide("AMT_PAYMENT", "AMT_INSTALMENT"),
        "PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
        "DPD": positive_part(late),
        "DBD": positive_part(-late),
    })


def installment_features(inst: DataFrame) -> DataFrame:
    """Repayment behaviour per applicant: lateness, shortfall, paid share,
    schedule versions and row count."""
    d = installment_payment_deltas(inst)
    return multi_agg(d, KEY, INSTALLMENT_SPEC, "INSTAL_", [F.count(F.lit(1)).alias("INSTAL_COUNT")])


# ------------------------------------------------------------------- cards

CARD_KEYS = ["SK_ID_CURR", "SK_ID_PREV"]


def card_numeric_columns(cards: DataFrame) -> list[str]:
    """Numeric statement columns other than the two keys."""
    return numeric_columns(cards, exclude=CARD_KEYS)


def card_features_wide(cards: DataFrame, levels: dict | None = None) -> DataFrame:
    """Five statistics of every numeric statement column, status indicator
    statistics from one count per level, and the statement count."""
    nums = card_numeric_columns(cards)
    types = {f.name: f.dataType for f in cards.schema.fields}
    aggs = [stat_expr(cards, c, s, types=types).alias(f"CC_{c}_{s}") for c in nums for s in STATS]
    counts = []
    for c, pairs in (levels or {}).items():
        counts += [F.expr(f"count_if({level_sql(c, lvl)})").alias(f"__k_{name}") for lvl, name in pairs]
    g = cards.groupBy(KEY).agg(*aggs, *counts, F.count(F.lit(1)).alias("CC_COUNT"))
    derived = []
    for c, pairs in (levels or {}).items():
        for _, name in pairs:
            for s, e in indicator_stats(F.col(f"__k_{name}"), F.col("CC_COUNT")).items():
                derived.append(e.alias(f"CC_{name}_{s}"))
    keep = [F.col(x) for x in g.columns if not x.startswith("__k_") and x != "CC_COUNT"]
    return g.select(*keep, *derived, "CC_COUNT")


def card_feature_names(cards: DataFrame) -> list[str]:
    """Names of the card statistics and the statement count."""
    return [f"CC_{c}_{s}" for c in card_numeric_columns(cards) for s in STATS] + ["CC_COUNT"]


def card_status_indicator_stats(cards: DataFrame, column: str = "NAME_CONTRACT_STATUS") -> DataFrame:
    """Five statistics of each status indicator per applicant, every level
    (the table's non-null levels plus null) on every applicant.

    An applicant's statements are counted by the levels they have; the levels
    they never have are filled in from the list of all levels.
    """
    level, k = F.col("level"), F.col("k")
    counts = cards.groupBy(KEY, F.col(column).alias("level")).agg(F.count(F.lit(1)).alias("k"))
    found = F.map_from_entries(F.collect_list(F.when(level.isNotNull(), F.struct("level", "k"))))
    per_applicant = counts.groupBy(KEY).agg(
        F.sum("k").alias("n"), F.coalesce(F.sum(F.when(level.isNull(), k)), F.lit(0)).alias("unknown"), found.alias("found"))
    every = cards.agg(F.collect_set(column)).scalar()
    rows = per_applicant.withColumn("level", F.explode(F.array_append(every, F.lit(None)))).withColumn(
        "k", F.when(level.isNull(), F.col("unknown")).otherwise(F.coalesce(F.try_element_at("found", level), F.lit(0))))
    name = F.concat(F.lit(f"CC_{column}_"), F.coalesce(level, F.lit("nan"))).alias("feature_name")
    stats = indicator_stats(k, F.col("n"))
    return rows.select(KEY, "level", name, *[stats[s].alias(s) for s in STATS])


# ------------------------------------------------------- category shares

HISTORY_SHARE_SOURCES = [("bureau", "BURO_"), ("previous_application", "PREV_"), ("pos_cash_balance", "POS_")]


def category_shares_long(df: DataFrame, source: str, prefix: str, key: str = KEY) -> DataFrame:
    """Share of a key's rows holding each level of every string column.

    Only levels a key has get a row.  Counts are partially aggregated
    before the shuffle, so a hot key costs one row per level per task.
    Columns are shuffled as positions and get their names back at the end.
    """
    cols = string_columns(df, exclude=[key])
    stacked = df.select(key, F.posexplode(F.array(*[F.col(f"`{c}`") for c in cols])).alias("position", "level"))
    counts = stacked.groupBy(key, "position", "level").agg(F.count(F.lit(1)).alias("k"))
    shares = counts.withColumn("share", F.col("k") / F.sum("k").over(Window.partitionBy(key, "position")))
    column_name = F.get(F.array(*[F.lit(c) for c in cols]), F.col("position"))
    return shares.select(
        F.lit(source).alias("source"), key, column_name.alias("column_name"), "level",
        F.concat(F.lit(prefix), column_name, F.lit("_"), F.coalesce(F.col("level"), F.lit("nan")), F.lit("_MEAN")).alias("feature_name"),
        "share",
    )


# ------------------------------------------------------ scoring records

#: The feature behind each field of a scoring request.  The service has two
#: names for the mean days late; both hold the same feature.
REQUEST_FEATURES = {
    "Taux_Paiement": "PAYMENT_RATE",
    "Score_Externe_2": "EXT_SOURCE_2",
    "Score_Externe_3": "EXT_SOURCE_3",
    "Jours_Depuis_Naissance": "DAYS_BIRTH",
    "Montant_Annuite": "AMT_ANNUITY",
    "Somme_Paiements": "INSTAL_AMT_PAYMENT_SUM",
    "Moyenne_Paiements_Precedents": "PREV_CNT_PAYMENT_MEAN",
    "Montant_Credit": "AMT_CREDIT",
    "Moyenne_Jours_Retard_Paiements": "INSTAL_DPD_MEAN",
    "Moyenne_Paiements_Approuves": "APPROVED_CNT_PAYMENT_MEAN",
    "Prix_Biens": "AMT_GOODS_PRICE",
    "Jours_Depuis_Publication_ID": "DAYS_ID_PUBLISH",
    "Jours_Emploi": "DAYS_EMPLOYED",
    "Max_Jours_Credit_Bureau": "BURO_DAYS_CREDIT_MAX",
    "Taille_Solde_Mensuel_POS": "POS_MONTHS_BALANCE_SIZE",
    "Max_Jours_Entree_Paiement": "INSTAL_DAYS_ENTRY_PAYMENT_MAX",
    "Jours_Dernier_Changement_Telephone": "DAYS_LAST_PHONE_CHANGE",
    "Montant_Min_Paiement": "INSTAL_AMT_PAYMENT_MIN",
    "Max_Jours_Fin_Credit_Bureau": "BURO_DAYS_CREDIT_ENDDATE_MAX",
    "Moyenne_Jours_Entree_Paiement": "INSTAL_DAYS_ENTRY_PAYMENT_MEAN",
    "Moyenne_Credit_Dette_Bureau": "BURO_AMT_CREDIT_SUM_DEBT_MEAN",
    "Moyenne_Diff_Paiement": "INSTAL_PAYMENT_DIFF_MEAN",
    "Moyenne_Annuite_Approuvee": "APPROVED_AMT_ANNUITY_MEAN",
    "Moyenne_Contrats_Refuses": "PREV_REFUSED_MEAN",
    "Pourcentage_Jours_Emploi": "DAYS_EMPLOYED_PERC",
    "Moyenne_Combinaison_Produits_CashXSelllow": "PREV_CASH_XSELL_LOW_MEAN",
    "Max_Paiement": "INSTAL_AMT_PAYMENT_MAX",
    "Somme_Total_Credit_Bureau": "BURO_AMT_CREDIT_SUM_SUM",
    "Pourcentage_Annuite_Revenu": "ANNUITY_INCOME_PERC",
    "Max_Versement_Initial": "PREV_AMT_DOWN_PAYMENT_MAX",
    "Pourcentage_Revenu_Credit": "INCOME_CREDIT_PERC",
    "Somme_Jours_Entree_Paiement": "INSTAL_DAYS_ENTRY_PAYMENT_SUM",
    "Min_Credit_Applications_Precedentes": "PREV_AMT_CREDIT_MIN",
    "Contrat_Type_Pret_Renouvelable": "REVOLVING_LOAN",
    "Evaluation_Regionale_Client_Ville": "REGION_RATING_CLIENT_W_CITY",
    "Type_Occupation_Chauffeurs": "DRIVER",
    "Niveau_Education_Superieur": "HIGHER_EDUCATION",
    "Moyenne_Credit_Bureau_Hypotheque": "BURO_MORTGAGE_MEAN",
    "Somme_Paiements_Approuves": "APPROVED_CNT_PAYMENT_SUM",
    "Jours_Depuis_Enregistrement": "DAYS_REGISTRATION",
    "Moyenne_DPD_Defaut_POS": "POS_SK_DPD_DEF_MEAN",
    "Somme_Solde_Mensuel_Bureau_Credit": "BURO_MONTHS_BALANCE_SIZE_SUM",
    "Moyenne_Rendement_Precedent_Eleve": "PREV_YIELD_HIGH_MEAN",
    "Moyenne_Rendement_Precedent_Faible": "PREV_YIELD_LOW_MEAN",
    "Pourcentage_Max_Credit_Approuve": "APPROVED_APP_CREDIT_PERC_MAX",
    "Population_Relative_Region": "REGION_POPULATION_RELATIVE",
    "Moyenne_Pourcentage_Credit_Applications_Precedentes": "PREV_APP_CREDIT_PERC_MEAN",
    "Nombre_Versions_Echeancier_Installation": "INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE",
    "Somme_Limites_Credit_Bureau": "BURO_AMT_CREDIT_SUM_LIMIT_SUM",
    "Max_Credit_Bureau": "BURO_AMT_CREDIT_SUM_MAX",
    "Max_Jours_Retard_Paiements_Installation": "INSTAL_DPD_MAX",
    "Statut_Familial_Marie": "MARRIED",
    "Moyenne_Type_Paiement_Precedent_XNA": "PREV_PAYMENT_TYPE_XNA_MEAN",
    "Moyenne_Jours_Credit_Bureau": "BURO_DAYS_CREDIT_MEAN",
    "Indicateur_Possession_Voiture": "OWNS_CAR",
    "Moyenne_Type_Credit_Bureau_Microcredit": "BURO_MICROLOAN_MEAN",
    "Max_Jours_Decision_Approuvee": "APPROVED_DAYS_DECISION_MAX",
    "Somme_Dettes_Credit_Bureau": "BURO_AMT_CREDIT_SUM_DEBT_SUM",
    "Moyenne_Pourcentage_Paiement_Installation": "INSTAL_PAYMENT_PERC_MEAN",
    "Moyenne_Type_Client_Precedent_Nouveau": "PREV_NEW_CLIENT_MEAN",
    "Moyenne_Montant_Paiement": "INSTAL_AMT_PAYMENT_MEAN",
    "Moyenne_Credit_Retard_Bureau": "BURO_AMT_CREDIT_SUM_OVERDUE_MEAN",
    "Moyenne_Jours_Retard_Paiements_Installation": "INSTAL_DPD_MEAN",
    "Moyenne_Credit_Bureau": "BURO_AMT_CREDIT_SUM_MEAN",
    "Moyenne_Credits_Actifs_Bureau": "BURO_ACTIVE_MEAN",
    "Nombre_Demandes_Credit_Bureau_Trimestre": "AMT_REQ_CREDIT_BUREAU_QRT",
    "Somme_Paiements_Precedents": "PREV_CNT_PAYMENT_SUM",
    "Moyenne_Solde_Mensuel_POS": "POS_MONTHS_BALANCE_MEAN",
    "Moyenne_Jours_Fin_Credit_Bureau": "BURO_DAYS_CREDIT_ENDDATE_MEAN",
    "Revenu_Par_Personne": "INCOME_PER_PERSON",
}

#: Category levels that these features refer to, with the names they have there.
APPLICANT_LEVELS = {
    "NAME_CONTRACT_TYPE": [("Revolving loans", "REVOLVING_LOAN")],
    "OCCUPATION_TYPE": [("Drivers", "DRIVER")],
    "NAME_EDUCATION_TYPE": [("Higher education", "HIGHER_EDUCATION")],
    "NAME_FAMILY_STATUS": [("Married", "MARRIED")],
    "FLAG_OWN_CAR": [("Y", "OWNS_CAR")],
}
LOAN_LEVELS = {
    "CREDIT_TYPE": [("Mortgage", "MORTGAGE"), ("Microloan", "MICROLOAN")],
    "CREDIT_ACTIVE": [("Active", "ACTIVE")],
}
PREVIOUS_LEVELS = {
    "NAME_CONTRACT_STATUS": [("Refused", "REFUSED")],
    "PRODUCT_COMBINATION": [("Cash X-Sell: low", "CASH_XSELL_LOW")],
    "NAME_YIELD_GROUP": [("high", "YIELD_HIGH"), ("low_normal", "YIELD_LOW")],
    "NAME_PAYMENT_TYPE": [("XNA", "PAYMENT_TYPE_XNA")],
    "NAME_CLIENT_TYPE": [("New", "NEW_CLIENT")],
}


def request_fields(apps: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The fields of a scoring request for every applicant, from the application
    and its credit histories; what is unknown or infinite is 0."""
    raw = [f"`{c}`" for c in apps.columns if c in set(REQUEST_FEATURES.values()) - {"DAYS_EMPLOYED"}]
    indicators = [F.expr(f"CAST({level_sql(c, lvl)} AS INT)").alias(name)
                  for c, pairs in APPLICANT_LEVELS.items() for lvl, name in pairs]
    rows = apps.select(KEY, *[F.expr(c) for c in raw], *_application_derived_columns(), *indicators)
    for summary in (bureau_features_wide(tables["bureau"], tables["bureau_balance"], LOAN_LEVELS),
                    previous_features_wide(tables["previous_application"], PREVIOUS_LEVELS),
                    pos_features(tables["pos_cash_balance"]),
                    installment_features(tables["installments_payments"])):
        rows = rows.join(summary, KEY, "left")
    return rows.select(KEY, *[zero_filled(f"`{feature}`").alias(field) for field, feature in REQUEST_FEATURES.items()])


# ------------------------------------------------------------ coverage

def history_coverage(apps: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Rows per applicant in each history, null when none, as left joins see it."""
    out = apps.select(KEY)
    for name, df in histories.items():
        out = out.join(df.groupBy(KEY).agg(F.count(F.lit(1)).alias(name)), KEY, "left")
    return out


