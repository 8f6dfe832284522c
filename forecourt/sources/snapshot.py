"""Read tables from a snapshot, a directory that stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas

TABLE_SCHEMAS = {
    "attribute_values": schemas.ATTRIBUTE_VALUES,
    "cv_results": schemas.CV_RESULTS,
    "extraction_rules": schemas.EXTRACTION_RULES,
    "fetch_log": schemas.FETCH_LOG,
    "fill_values": schemas.FILL_VALUES,
    "group_coefficients": schemas.GROUP_COEFFICIENTS,
    "listings": schemas.LISTINGS,
    "page_responses": schemas.PAGE_RESPONSES,
    "pages": schemas.PAGES,
    "price_requests": schemas.PRICE_REQUESTS,
    "raw_listings": schemas.RAW_LISTINGS,
    "run_files": schemas.RUN_FILES,
    "test_results": schemas.TEST_RESULTS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
