"""Input table schemas and readers. Each table is stored in the data directory as ``NAME.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": (
        "line_id bigint, web_node string, file_id bigint, line_no bigint, arrived_at timestamp_ntz, line string"
    ),
    "sales_text": "line_id bigint, file_id bigint, line_no bigint, arrived_at timestamp_ntz, line string",
    "sales_resends": "file_id bigint, revision int, line_no bigint, arrived_at timestamp_ntz, line string",
    "robot_reviews": "ip string, is_robot boolean, reviewed_at timestamp_ntz",
    "city_directory": "city string, province string, valid_from date",
    "network_blocks": "cidr_block string, network_name string",
}

# Metadata key on a stream's ``arrived_at`` column. Holds the source directory if a batch may leave files unprocessed.
BACKLOG_FOLDER = "backlog_folder"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` and its subdirectories, using the table's declared schema.

    If ``files_per_batch`` is set, a backlog is processed in multiple micro-batches, oldest files first.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if not files_per_batch:
        return reader.parquet(source_dir)
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return stream_df.withMetadata("arrived_at", {BACKLOG_FOLDER: source_dir})
