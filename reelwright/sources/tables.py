"""Required schemas and readers for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "play_log": """day_p date, user_id string, account_id bigint, play_time timestamp_ntz, duration int,
        play_type string, end_event string, program_sk bigint, episode_program_sk bigint""",
    "client_log": """day_p date, log_type string, user_id string, account_id bigint, log_time timestamp_ntz,
        sid string, collect_class string, access_area string,
        recommend_list array<struct<location_index int, content_id string>>, focus_list array<string>""",
    "programs": """program_sk bigint, sid string, parent_sid string, virtual_sid string, title string,
        content_type string, video_type int, feature_type int, status int, risk_flag int, supply_type string,
        copyright_code string, episode_index int, episode_count int, duration_min int, release_year int,
        rating double, people array<struct<person_sid string, name string>>, directors string, genres string,
        areas string, languages string, create_time timestamp_ntz, update_time timestamp_ntz,
        dim_invalid_time timestamp_ntz""",
    "other_programs": "row_id bigint, origin string, sid string, title string, program_type string, status int",
    "program_tags": """mapping_id bigint, sid string, tag_id bigint, tag_name string, tag_type int, tag_level int,
        tag_source int, status int""",
    "vector_lines": "content_type string, line string",
    "video_scores": "day_p date, sid string, video_score double",
    "subjects": """subject_id bigint, code string, title string, content_type string, copyright int, status int,
        recommend int, page_mode int, item_sids array<string>""",
    "devices": """device_sk bigint, user_id string, mac string, mac_md5 string, dangerous_level int, ab_arm string,
        open_time timestamp_ntz, dim_invalid_time timestamp_ntz""",
    "panel_history": "device_key string, history string",
    "topic_messages": "msg_offset bigint, topic string, msg_time timestamp_ntz, payload string",
    "char_readings": "glyph string, reading string",
}


class SchemaError(ValueError):
    """Raised when a required column is missing from an input or has the wrong type."""


def require_columns(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Validate ``df`` against a DDL ``schema`` and drop extra columns. All mismatches are reported in one error."""
    actual_types = dict(df.dtypes)
    required_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in required_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return (
        df if len(actual_types) == len(required_types) else df.select(*required_types)
    )


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and validate ``<folder>/<name>.parquet``, which may be a file or a partitioned directory."""
    return require_columns(
        spark.read.parquet(table_path(folder, name)), SCHEMAS[name], name
    )


def read_vector_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embedding tool's text files, one subdirectory per content type, as ``vector_lines``.

    Subdirectories may be named like ``movie`` or ``content_type=movie``.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    parent_dir_sql = "regexp_extract(_metadata.file_path, '([^/=]+)/[^/]+$', 1)"
    return lines.selectExpr(f"{parent_dir_sql} AS content_type", "value AS line")
