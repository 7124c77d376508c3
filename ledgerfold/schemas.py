"""Input table schemas and shared column groups."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
GRAND_TOTAL = DecimalType(38, 2)
SCORE = DecimalType(5, 2)

PARTY_ID = "party_id"
ACCOUNT = "business_card_account_nbr"
USD_AMOUNT = "usd_amt"
POSTED_DATE = "transaction_posted_dt"
LOAD_DATE = "record_load_date"
MERCHANT_NUMBER = "merchant_nbr"
MERCHANT_NAME = "merchant_nm"
COUNTRY = "merchant_country_cde"
CATEGORY = "merchant_sic_cde"

# The ten merchant attributes that form the party key, in key order.
ATTRIBUTES = (
    "acquirer_member_id",
    "merchant_ica_nbr",
    "mvv_id",
    "merchant_nbr",
    "merchant_nm",
    "merchant_city_nm",
    "merchant_state_nm",
    "merchant_postal_cde",
    "merchant_country_cde",
    "merchant_sic_cde",
)

# The five metrics that summarise a party's transactions.
METRICS = (
    "counter_party_cnt",
    "total_usd_amount",
    "total_tnx_count",
    "first_occur_date",
    "last_tnx_date",
)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTE_TYPES = dict.fromkeys(ATTRIBUTES, TEXT)

TRANSACTIONS_SCHEMA = schema_of(
    trans_id=BIGINT,
    **_ATTRIBUTE_TYPES,
    business_card_account_nbr=TEXT,
    usd_amt=AMOUNT,
    transaction_posted_dt=DATE,
    record_load_date=DATE,
)

KEYED_TRANSACTIONS_SCHEMA = StructType(
    [*TRANSACTIONS_SCHEMA.fields, StructField(PARTY_ID, TEXT)]
)

# The 55 columns of the merchant target. Order and spelling, including typos, match the table.
MERCHANTS_SCHEMA = schema_of(
    party_id=TEXT,
    card_network=TEXT,
    **_ATTRIBUTE_TYPES,
    counter_party_cnt=BIGINT,
    total_usd_amount=TOTAL,
    total_tnx_count=BIGINT,
    last_tnx_date=DATE,
    record_load_date=DATE,
    phone_number=TEXT,
    url=TEXT,
    merchant_address_clean=TEXT,
    merchant_city_nm_clean=TEXT,
    merchant_state_nm_clean=TEXT,
    merchant_country_cde_clean=TEXT,
    merchant_location_code=TEXT,
    merchant_party_name_clean=TEXT,
    merchant_party_abbriviation=TEXT,
    merchant_acquirer_abbriviation=TEXT,
    finstrp_raw_name=TEXT,
    fnstrip_party_name_clean=TEXT,
    party_name_array=ArrayType(TEXT),
    party_cleansing_process_date=DATE,
    party_cleansing_source=TEXT,
    spgid=TEXT,
    spgid_match_validation_code=TEXT,
    spgid_match_validation_date=DATE,
    spgid_match_validation_id=TEXT,
    spgid_match_resolution_source=TEXT,
    spgid_match_confidence_score=SCORE,
    duns_number=TEXT,
    duns_match_validation_code=TEXT,
    duns_match_validation_date=DATE,
    duns_match_validation_id=TEXT,
    duns_match_resolution_source=TEXT,
    duns_match_confidence_score=SCORE,
    merchant_usb_ac360_arrangement_id=TEXT,
    merchant_usb_lpid_txt=TEXT,
    merchant_usb_source_type=TEXT,
    merchant_acquirer_duns_number=TEXT,
    merchant_acquirer_duns_match_validation_code=TEXT,
    merchant_acquirer_duns_match_validation_date=DATE,
    merchant_acquirer_duns_match_validation_id=TEXT,
    merchant_acquirer_duns_match_resolution_source=TEXT,
    merchant_acquirer_duns_match_confidence_score=SCORE,
    merchant_nbr_clean=TEXT,
    first_occur_date=DATE,
)


def merchant_column_types(*names: str) -> dict[str, DataType]:
    """Map the given merchant target columns to their data types."""
    return {name: MERCHANTS_SCHEMA[name].dataType for name in names}


# The 17 target columns populated by a refresh, which are also the fields of a delimited summary.
SUMMARY_SCHEMA = schema_of(
    party_id=TEXT,
    **_ATTRIBUTE_TYPES,
    counter_party_cnt=BIGINT,
    total_usd_amount=TOTAL,
    total_tnx_count=BIGINT,
    last_tnx_date=DATE,
    record_load_date=DATE,
    first_occur_date=DATE,
)

# The other 38 target columns, populated by cleansing and registry matching.
ENRICHMENT_COLUMNS = tuple(
    name for name in MERCHANTS_SCHEMA.names if name not in SUMMARY_SCHEMA.names
)

MERCHANT_LOADS_SCHEMA = schema_of(
    load_seq=BIGINT,
    record_load_date=DATE,
    party_id=TEXT,
    total_tnx_count=INT,
    counter_party_cnt=INT,
    total_usd_amount=AMOUNT,
    first_occur_date=DATE,
    last_tnx_date=DATE,
    **_ATTRIBUTE_TYPES,
    card_network=TEXT,
)

MERCHANT_LINES_SCHEMA = schema_of(line_id=BIGINT, line=TEXT)

JOB_SPECS_SCHEMA = schema_of(
    job_name=TEXT,
    key_column=TEXT,
    start_date=DATE,
    end_date=DATE,
    batch_enabled=BooleanType(),
    window_days=INT,
    max_batches=INT,
    copy_replace=BooleanType(),
    partition_column=TEXT,
    partition_lower=TEXT,
    partition_upper=TEXT,
    partition_num=INT,
    target_table=TEXT,
)

JOB_AUDIT_SCHEMA = schema_of(
    audit_id=BIGINT,
    job_name=TEXT,
    initial_ts=TimestampNTZType(),
    final_ts=TimestampNTZType(),
    initial_record_count=BIGINT,
    final_record_count=BIGINT,
    count_delta=BIGINT,
    run_status=TEXT,
    audit_text=TEXT,
)

DOCUMENTS_SCHEMA = schema_of(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)

TABLE_SCHEMAS = {
    "card_trans": TRANSACTIONS_SCHEMA,
    "card_trans_keyed": KEYED_TRANSACTIONS_SCHEMA,
    "card_merchants": MERCHANTS_SCHEMA,
    "merchant_loads": MERCHANT_LOADS_SCHEMA,
    "merchant_lines": MERCHANT_LINES_SCHEMA,
    "job_specs": JOB_SPECS_SCHEMA,
    "job_audit": JOB_AUDIT_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
