"""Declared schemas of the raw credit extracts and a typed loader.

Tables are read with these schemas, never with inference, so a column
keeps its type whatever the file holds, and a table that lacks its key
column is rejected with an error that names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_APPLICATION_COLUMNS = """
SK_ID_CURR BIGINT, TARGET BIGINT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING,
FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN BIGINT, AMT_INCOME_TOTAL DOUBLE,
AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING,
NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING,
NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH BIGINT,
DAYS_EMPLOYED BIGINT, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH BIGINT, OWN_CAR_AGE DOUBLE,
FLAG_MOBIL BIGINT, FLAG_EMP_PHONE BIGINT, FLAG_WORK_PHONE BIGINT, FLAG_CONT_MOBILE BIGINT,
FLAG_PHONE BIGINT, FLAG_EMAIL BIGINT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE,
REGION_RATING_CLIENT BIGINT, REGION_RATING_CLIENT_W_CITY BIGINT,
WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT,
REG_CITY_NOT_LIVE_CITY BIGINT, REG_CITY_NOT_WORK_CITY BIGINT, ORGANIZATION_TYPE STRING,
EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, APARTMENTS_AVG DOUBLE,
YEARS_BUILD_AVG DOUBLE, LIVINGAREA_AVG DOUBLE, APARTMENTS_MODE DOUBLE, YEARS_BUILD_MODE DOUBLE,
LIVINGAREA_MODE DOUBLE, APARTMENTS_MEDI DOUBLE, YEARS_BUILD_MEDI DOUBLE, LIVINGAREA_MEDI DOUBLE,
HOUSETYPE_MODE STRING, TOTALAREA_MODE DOUBLE, WALLSMATERIAL_MODE STRING,
EMERGENCYSTATE_MODE STRING, OBS_30_CNT_SOCIAL_CIRCLE DOUBLE, DEF_30_CNT_SOCIAL_CIRCLE DOUBLE,
DAYS_LAST_PHONE_CHANGE DOUBLE, FLAG_DOCUMENT_3 BIGINT, FLAG_DOCUMENT_6 BIGINT,
FLAG_DOCUMENT_8 BIGINT, AMT_REQ_CREDIT_BUREAU_MON DOUBLE, AMT_REQ_CREDIT_BUREAU_QRT DOUBLE,
AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE
"""

# Declared column names and types of each raw extract, in file order.
SCHEMAS: dict[str, str] = {
    "application_train": _APPLICATION_COLUMNS,
    "application_test": _APPLICATION_COLUMNS.replace(" TARGET BIGINT,", ""),
    "bureau": """
        SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING,
        DAYS_CREDIT BIGINT, CREDIT_DAY_OVERDUE BIGINT, DAYS_CREDIT_ENDDATE DOUBLE,
        DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG BIGINT,
        AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE,
        AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE BIGINT,
        AMT_ANNUITY DOUBLE""",
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE BIGINT, STATUS STRING",
    "previous_application": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE,
        AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE,
        WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT,
        FLAG_LAST_APPL_PER_CONTRACT STRING, NFLAG_LAST_APPL_IN_DAY BIGINT, RATE_DOWN_PAYMENT DOUBLE,
        NAME_CASH_LOAN_PURPOSE STRING, NAME_CONTRACT_STATUS STRING, DAYS_DECISION BIGINT,
        NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, NAME_CLIENT_TYPE STRING,
        NAME_GOODS_CATEGORY STRING, NAME_PORTFOLIO STRING, CHANNEL_TYPE STRING,
        SELLERPLACE_AREA BIGINT, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING,
        PRODUCT_COMBINATION STRING, DAYS_FIRST_DRAWING DOUBLE, DAYS_FIRST_DUE DOUBLE,
        DAYS_LAST_DUE_1ST_VERSION DOUBLE, DAYS_LAST_DUE DOUBLE, DAYS_TERMINATION DOUBLE,
        NFLAG_INSURED_ON_APPROVAL DOUBLE""",
    "pos_cash_balance": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, CNT_INSTALMENT DOUBLE,
        CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT,
        SK_DPD_DEF BIGINT""",
    "installments_payments": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE,
        NUM_INSTALMENT_NUMBER BIGINT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE,
        AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE""",
    "credit_card_balance": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, AMT_BALANCE DOUBLE,
        AMT_CREDIT_LIMIT_ACTUAL DOUBLE, AMT_DRAWINGS_ATM_CURRENT DOUBLE,
        AMT_DRAWINGS_CURRENT DOUBLE, AMT_DRAWINGS_OTHER_CURRENT DOUBLE,
        AMT_DRAWINGS_POS_CURRENT DOUBLE, AMT_INST_MIN_REGULARITY DOUBLE,
        AMT_PAYMENT_CURRENT DOUBLE, AMT_PAYMENT_TOTAL_CURRENT DOUBLE,
        AMT_RECEIVABLE_PRINCIPAL DOUBLE, AMT_RECIVABLE DOUBLE, AMT_TOTAL_RECEIVABLE DOUBLE,
        CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT BIGINT,
        CNT_DRAWINGS_OTHER_CURRENT DOUBLE, CNT_DRAWINGS_POS_CURRENT DOUBLE,
        CNT_INSTALMENT_MATURE_CUM DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT,
        SK_DPD_DEF BIGINT""",
    "scoring_requests": """
        request_id BIGINT, SK_ID_CURR BIGINT, channel STRING, sent_at TIMESTAMP,
        received_at TIMESTAMP, body STRING""",
    "model_trees": """
        model_name STRING, tree_id INT, node_id INT, feature STRING, threshold DOUBLE,
        left_child INT, right_child INT, leaf_value DOUBLE, cover DOUBLE""",
}

# The key column each table must carry.
KEY_COLUMNS: dict[str, str] = {
    "application_train": "SK_ID_CURR",
    "application_test": "SK_ID_CURR",
    "bureau": "SK_ID_CURR",
    "bureau_balance": "SK_ID_BUREAU",
    "previous_application": "SK_ID_CURR",
    "pos_cash_balance": "SK_ID_CURR",
    "installments_payments": "SK_ID_CURR",
    "credit_card_balance": "SK_ID_CURR",
    "scoring_requests": "request_id",
    "model_trees": "model_name",
}

# The eight raw credit extracts, in the order the feature table folds them.
RAW_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def declared_columns(name: str) -> list[tuple[str, str]]:
    """``(column, type)`` pairs of a declared schema, in order, without Spark."""
    return [tuple(part.split()[:2]) for part in " ".join(SCHEMAS[name].split()).split(", ")]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(" ".join(SCHEMAS[name].split()))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, path: str | None = None) -> DataFrame:
    """Read one extract with its declared schema.

    The file's own footer is checked for the key column first, because a
    declared schema would otherwise fill a missing column with nulls.
    """
    path = path or table_path(base_dir, name)
    key = KEY_COLUMNS.get(name)
    if key is not None:
        present = {f.name for f in spark.read.parquet(path).schema.fields}
        if key not in present:
            raise ValueError(f"table {name!r} at {path} lacks its key column {key}")
    return spark.read.schema(schema_of(name)).parquet(path)


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def load_raw_tables(spark: SparkSession, base_dir: str, out_dir: str, names=RAW_TABLES) -> DataFrame:
    """Store each raw extract, typed by its declared schema, as a Parquet table.

    Every row is kept: nothing is deduplicated, filtered or reordered by
    meaning.  Returns one row per table with the rows read from the
    source and the rows found in the written table.
    """
    rows = []
    for name in names:
        src = read_table(spark, base_dir, name)
        target = f"{out_dir.rstrip('/')}/{name}"
        src.write.mode("errorifexists").parquet(target)
        written = spark.read.schema(schema_of(name)).parquet(target)
        rows.append((name, src.count(), written.count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")
