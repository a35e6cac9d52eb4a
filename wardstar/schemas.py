"""Schemas for the source data, the landing table, and the fact and dimension tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def string_columns(schema: StructType) -> list[str]:
    """Return the names of a schema's string columns."""
    return [field.name for field in schema if field.dataType == STRING]


SOURCE_PAGES = make_schema(
    page_id=LONG,
    download_id=LONG,
    dataset=STRING,
    page_offset=LONG,
    http_status=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)

CSV_LINES = make_schema(line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING)

HOSPITAL_GENERAL = make_schema(
    provider_id=STRING,
    hospital_name=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    zip_code=STRING,
    county_name=STRING,
    phone_number=STRING,
    hospital_type=STRING,
    hospital_ownership=STRING,
    fetched_at=TIMESTAMP,
)

COMPLICATIONS_DEATHS = make_schema(
    provider_id=STRING,
    measure_id=STRING,
    measure_name=STRING,
    score=STRING,
    sample=STRING,
    footnote=STRING,
    start_date=STRING,
    end_date=STRING,
    fetched_at=TIMESTAMP,
)

LOS_REPORTS = make_schema(
    provider_id=STRING,
    measure_id=STRING,
    period_start=DATE,
    los_days=DOUBLE,
    reported_at=TIMESTAMP,
)

USER_REGIONS = make_schema(user_login=STRING, region=STRING)

HOSPITAL_QUALITY = make_schema(
    **dict.fromkeys(string_columns(HOSPITAL_GENERAL), STRING),
    measure_id=STRING,
    measure_name=STRING,
    score=DOUBLE,
    sample=LONG,
    footnote=STRING,
    start_date=DATE,
    end_date=DATE,
    loaded_at=TIMESTAMP,
)

DIM_HOSPITAL = make_schema(
    hospital_key=LONG,
    provider_id=STRING,
    hospital_name=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    zip_code=STRING,
    county_name=STRING,
    region=STRING,
    hospital_type=STRING,
    hospital_ownership=STRING,
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

DIM_DIAGNOSIS = make_schema(
    diagnosis_key=LONG,
    measure_id=STRING,
    measure_name=STRING,
    category=STRING,
    sub_category=STRING,
    created_at=TIMESTAMP,
)

DIM_DATE = make_schema(
    date_key=INT,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    week=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
    fiscal_year=INT,
    fiscal_quarter=INT,
)

FACT_ENCOUNTERS = make_schema(
    encounter_key=LONG,
    hospital_key=LONG,
    diagnosis_key=LONG,
    date_key=INT,
    score=DOUBLE,
    sample_size=LONG,
    readmission_rate=DOUBLE,
    avg_los_days=DOUBLE,
    cauti_index=DOUBLE,
    encounter_volume=LONG,
    period_start=DATE,
    period_end=DATE,
    loaded_at=TIMESTAMP,
)

# The expected schema of each dataset that the source publishes.
DATASETS = {
    "hospital_general": HOSPITAL_GENERAL,
    "complications_deaths": COMPLICATIONS_DEATHS,
}


def expected_fields(dataset: str) -> list[str]:
    """Return the normalized field names expected in a dataset's records."""
    return [name.upper() for name in string_columns(DATASETS[dataset])]


# The star schema tables, written by load jobs and read by reports.
STAR_TABLES = {
    "dim_hospital": DIM_HOSPITAL,
    "dim_diagnosis": DIM_DIAGNOSIS,
    "fact_encounters": FACT_ENCOUNTERS,
}

# All tables in an input data directory.
INPUT_TABLES = {
    "source_pages": SOURCE_PAGES,
    "quality_csv_lines": CSV_LINES,
    **DATASETS,
    "los_reports": LOS_REPORTS,
    "user_regions": USER_REGIONS,
    **STAR_TABLES,
}

# The maximum string length, in code points, of each column in any table. Parquet doesn't
# enforce these limits, so the data quality jobs audit them.
MAX_LENGTHS = {
    "provider_id": 10,
    "hospital_name": 200,
    "address": 200,
    "city": 100,
    "state": 2,
    "zip_code": 10,
    "county_name": 100,
    "region": 50,
    "phone_number": 20,
    "hospital_type": 100,
    "hospital_ownership": 100,
    "measure_id": 50,
    "measure_name": 300,
    "category": 100,
    "sub_category": 100,
    "footnote": 500,
}
