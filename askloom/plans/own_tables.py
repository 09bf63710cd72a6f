"""Table overrides that let jobs read other jobs' workspace outputs instead of the tables in the data directory."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.plans.evaluation import RUN_RESULTS_PATH
from askloom.plans.optimization import OPTIMIZED_PROGRAM_PATH
from askloom.plans.streams import INDEX_SYNC, SERVING
from askloom.sources.catalog import restore_table
from askloom.sources.folders import BatchLog
from askloom.sources.program_files import save_or_load_programs, state_json
from askloom.sources.tables import TABLE_OVERRIDE_PREFIX, SCHEMAS
from askloom.streaming.corpus import read_synced_index
from askloom.streaming.serving import read_serving_log, read_serving_spans
from askloom.workspace import Workspace


def _read_optimized_program(spark: SparkSession, workspace: Workspace) -> DataFrame:
    programs = save_or_load_programs(spark, workspace.path(OPTIMIZED_PROGRAM_PATH))
    return programs.withColumns(
        {"saved_at": F.now(), "state_json": state_json(F.col("program"))}
    )


def _read_evaluations(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return BatchLog(
        spark, workspace.path(RUN_RESULTS_PATH), SCHEMAS["judged_responses"]
    ).read()


# Maps each output name to the input table it overrides and its reader function.
WORKSPACE_TABLES: dict[
    str, tuple[str, Callable[[SparkSession, Workspace], DataFrame]]
] = {
    "chunks": (
        "doc_chunks",
        lambda spark, workspace: restore_table(spark, workspace, workspace.chunk_table),
    ),
    "index": (
        "index_entries",
        lambda spark, workspace: restore_table(spark, workspace, workspace.index_table),
    ),
    "synced_index": (
        "index_entries",
        lambda spark, workspace: read_synced_index(spark, workspace.path(INDEX_SYNC)),
    ),
    "program": ("saved_programs", _read_optimized_program),
    "evaluations": ("judged_responses", _read_evaluations),
    "log": (
        "inference_log",
        lambda spark, workspace: read_serving_log(spark, workspace.path(SERVING)),
    ),
    "spans": (
        "request_spans",
        lambda spark, workspace: read_serving_spans(spark, workspace.path(SERVING)),
    ),
}


@contextmanager
def reading_own(
    spark: SparkSession, workspace: Workspace, *outputs: str
) -> Iterator[None]:
    """Temporarily override input tables with snapshots of the given ``WORKSPACE_TABLES``. Streaming reads are unaffected."""
    with ExitStack() as stack:
        for output in outputs:
            table, reader = WORKSPACE_TABLES[output]
            view_name, config_key = (
                f"askloom_{uuid.uuid4().hex}",
                f"{TABLE_OVERRIDE_PREFIX}.{table}",
            )
            if spark.conf.get(config_key, None):
                raise ValueError(f"Another table already stands in for {table}.")
            reader(spark, workspace).createTempView(view_name)
            stack.callback(spark.catalog.dropTempView, view_name)
            spark.conf.set(config_key, view_name)
            stack.callback(spark.conf.unset, config_key)
        yield
