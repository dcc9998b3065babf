"""Schemas and readers for the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAIR_TYPE = "struct<value:string,display_value:string>"
_PROPERTIES_TYPE = "array<struct<name:string,value:string>>"


def _build_columns_ddl(data_type: str, names: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names.split())


_TASK_FIELDS = """
    sys_id number state priority assignment_group assigned_to cmdb_ci parent short_description
    sys_created_on sys_updated_on opened_at closed_at description comments work_notes
    comments_and_work_notes u_shared_work_notes close_notes approval_history
"""
_SLA_FIELDS = """
    sys_id task sla stage has_breached percentage start_time planned_end_time end_time
    sys_created_on sys_updated_on
"""
_ACCOUNT_FIELDS = """
    account_no company search_name income_balance account_category account_subcategory_descript
    account_type system_modified_at adf_run_time
"""
_JOB_CARD_FIELDS = """
    job_no company description bill_to_customer_no sell_to_customer_no global_dimension_1_code
    global_dimension_2_code status creation_date ending_date system_modified_at adf_run_time
"""
_DELIVERY_COLUMNS = "delivery_id bigint, polled_at timestamp_ntz"

SCHEMAS = {
    "devices": (
        "device_id bigint, name string, display_name string, "
        f"system_properties {_PROPERTIES_TYPE}, inherited_properties {_PROPERTIES_TYPE}"
    ),
    "datasources": "datasource_id bigint, device_id bigint, datasource_name string",
    "instances": "instance_id bigint, device_id bigint, datasource_id bigint, display_name string",
    "sample_pages": (
        "page_id bigint, device_id bigint, instance_id bigint, fetched_at timestamp_ntz, "
        "page_params string, next_page_params string, datapoints array<string>, "
        "times array<bigint>, cells array<array<string>>"
    ),
    "alerts": "alert_id bigint, device_id bigint, ts timestamp_ntz, severity string",
    "task_records": f"{_DELIVERY_COLUMNS}, {_build_columns_ddl(PAIR_TYPE, _TASK_FIELDS)}",
    "sla_records": f"{_DELIVERY_COLUMNS}, {_build_columns_ddl(PAIR_TYPE, _SLA_FIELDS)}",
    "api_pages": (
        "page_id bigint, scan_id bigint, feed string, entity string, run_at timestamp_ntz, "
        "page_offset bigint, page_limit int, http_status int, body string"
    ),
    "account_versions": _build_columns_ddl("string", _ACCOUNT_FIELDS),
    "job_card_versions": _build_columns_ddl("string", _JOB_CARD_FIELDS),
    "key_registry": "key_no string, registry string, source string, task_guid string",
    "dimension_codes": "code string, dimension_code string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landing table `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several landing tables, in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 2**40
) -> DataFrame:
    """Read a landing table as a stream that processes each file once.

    A backlog is split into micro-batches of about `batch_bytes`, so a restart repeats at most one.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A literal path must be a folder; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
