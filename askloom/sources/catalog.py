"""Read and write tables by their fully qualified ``catalog.schema.table`` name."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askloom.sources.folders import latest_version_folder, glob_paths, new_folder
from askloom.sources.tables import SCHEMAS
from askloom.workspace import Workspace

# Marks a table that publishes a change feed for the index to consume.
CHANGE_TRACKING_PROPERTIES = {"askloom.changeTracking": "true"}


def qualified_name(*parts: str) -> str:
    """Join name parts into a backtick-quoted SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _register_external_table(
    spark: SparkSession,
    workspace: Workspace,
    name: str,
    folder: str,
    schema: StructType,
    properties: Mapping[str, str],
) -> None:
    """Register a Parquet folder as a table. The table is external, so data files are never deleted."""
    namespace = qualified_name(workspace.catalog, workspace.schema)
    table = qualified_name(workspace.catalog, workspace.schema, name)
    # Use absolute paths, since the catalog resolves relative ones against its warehouse directory.
    (schema_location,), (table_location,) = glob_paths(
        spark, workspace.path("tables")
    ), glob_paths(spark, folder)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_sql_string_literal(schema_location)}"
    )
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table, so replacing it would delete its data."
            )
        # If the schema is unchanged, only update the location so the table stays available to readers.
        if spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_sql_string_literal(table_location)}"
            )
        else:
            spark.sql(f"DROP TABLE {table}")
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, table_location, "parquet", schema)
    for key, value in properties.items():
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ({_sql_string_literal(key)} = {_sql_string_literal(value)})"
        )


def scan_table(spark: SparkSession, catalog: str, schema: str, name: str) -> DataFrame:
    """Read a table by its qualified name."""
    return spark.table(qualified_name(catalog, schema, name))


def overwrite_table(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    properties: Mapping[str, str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite a table in the workspace's schema, creating the schema if needed, and read it back.

    Data is written to a new folder. The table location is updated only after the write completes and
    the optional ``check`` runs on the written data without raising. A failed load therefore leaves
    the previous version intact, and in-flight queries on that version are unaffected.
    """
    spark = df.sparkSession
    with new_folder(spark, workspace.path("tables", name)) as folder:
        df.write.parquet(folder)
        if check:
            check(spark.read.schema(df.schema).parquet(folder))
    _register_external_table(
        spark, workspace, name, folder, df.schema, properties or {}
    )
    return scan_table(spark, workspace.catalog, workspace.schema, name)


def restore_table(
    spark: SparkSession,
    workspace: Workspace,
    name: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the latest version of a workspace table, re-registering it if a restart lost the catalog entry."""
    table = qualified_name(workspace.catalog, workspace.schema, name)
    folder = latest_version_folder(spark, workspace.path("tables", name))
    if folder is None:
        raise FileNotFoundError(f"The workspace holds no load of {table}")
    df = spark.read.parquet(folder)
    if not spark.catalog.tableExists(table):
        _register_external_table(
            spark, workspace, name, folder, df.schema, properties or {}
        )
    return df


def save_eval_set(
    spark: SparkSession, records: DataFrame | Sequence, workspace: Workspace
) -> DataFrame:
    """Overwrite the workspace's evaluation table with ``records`` and read it back from the catalog.

    Records with missing columns or an incompatible nested schema are rejected before the table is overwritten.
    """
    schema = StructType.fromDDL(SCHEMAS["eval_set"])
    if not isinstance(records, DataFrame):
        records = spark.createDataFrame(records, schema)
    missing_columns = [name for name in schema.names if name not in records.columns]
    if missing_columns:
        raise ValueError(f"Evaluation records lack the columns {missing_columns}")
    return overwrite_table(records.to(schema), workspace, workspace.eval_table)
