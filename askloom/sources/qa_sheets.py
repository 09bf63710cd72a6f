"""Read curated question-and-answer CSV sheets, whose quoted cells may span multiple lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from askloom.functions.clock import floor_div
from askloom.limits import get_size_limit
from askloom.sources.folders import source_file_name

SHEET_COLUMNS = ("Question", "Answer")
# Partition column holding a file's record offset, i.e. the number of earlier records in the same sheet.
RECORDS_BEFORE = "records_before"

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_CELL_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_CELL_PATTERN}\z'
)


def read_qa_csv(spark: SparkSession, path: str, max_columns: int = 32) -> DataFrame:
    """Read sheets into ``Question`` and ``Answer``, with an ``example_id`` that distinguishes duplicates.

    Both columns are looked up case-insensitively in the first ``max_columns`` of each file's header.
    The job fails if a sheet has records but is missing either column. Quotes are escaped by doubling,
    backslashes are literal and empty cells are null. The ID combines the sheet name (its partition values,
    or the file name if unpartitioned) with the record number within the sheet.
    """
    cell_columns = [f"_cell{i}" for i in range(max_columns)]
    schema = ", ".join(f"{name} string" for name in cell_columns)
    raw_df = spark.read.csv(path, schema=schema, multiLine=True, escape='"')
    partition_columns = [
        name for name in raw_df.columns[max_columns:] if name != RECORDS_BEFORE
    ]
    # Multiline CSV files are never split and are read in order, so numbering is deterministic across task retries.
    records_df = raw_df.select(
        F.concat_ws("/", *(partition_columns or [source_file_name()])).alias("sheet"),
        F.col("_metadata.file_path").alias("file"),
        (F.col(RECORDS_BEFORE) if RECORDS_BEFORE in raw_df.columns else F.lit(0))
        .cast("bigint")
        .alias("before"),
        F.monotonically_increasing_id().alias("read_order"),
        F.array(*cell_columns).alias("cells"),
    )
    file_window = Window.partitionBy("file").orderBy("read_order")
    header_names = F.transform(
        "cells", lambda cell: F.lower(F.btrim(cell, F.lit(" \ufeff")))
    )
    with_header_df = records_df.withColumn(
        "position", F.row_number().over(file_window) - 1
    ).withColumn(
        "header",
        F.first(F.when(F.col("position") == 0, header_names)).over(file_window),
    )

    def extract_column(name: str) -> Column:
        column_position = F.array_position("header", name.lower()).cast("int")
        missing_column_error = F.raise_error(
            F.format_string(f"The sheet %s has no column {name}.", "sheet")
        )
        return (
            F.when(column_position > 0, F.get("cells", column_position - 1))
            .otherwise(missing_column_error)
            .alias(name)
        )

    example_id = F.concat_ws("#", "sheet", F.col("before") + F.col("position")).alias(
        "example_id"
    )
    return with_header_df.filter(F.col("position") > 0).select(
        example_id, *map(extract_column, SHEET_COLUMNS)
    )


def _add_quote_state(
    rows: DataFrame, order: WindowSpec, starts_open: Column, name: str
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_after``: whether each row starts and ends inside a quoted cell.

    ``if_closed`` and ``if_open`` give a row's end state for each possible start state, so a row either
    preserves the state, flips it or resets it to a fixed value. The current state is therefore the last
    reset value (or ``starts_open``), flipped once for each flip since.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(if_closed == if_open, if_open.cast("int") + flips), True
    ).over(running_window)
    return (
        rows.withColumn("flips", F.count_if(if_closed & ~if_open).over(running_window))
        .withColumn(
            f"{name}_after",
            (F.coalesce(last_reset, starts_open.cast("int")) + flips) % 2 == 1,
        )
        .withColumn(
            f"{name}_before",
            F.coalesce(F.lag(f"{name}_after").over(order), starts_open),
        )
        .drop("flips")
    )


def assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign a ``record_no`` to each physical line of a sheet, with 0 for the header.

    Whether a line continues a quoted cell depends on all preceding lines. Each block of lines is first
    aggregated for both possible start states, then a prefix scan over the block summaries resolves each
    block's actual start state. No window partition holds more than one block of lines. Empty lines between
    records are dropped, as is the CR of a CRLF that terminates a record.
    """
    text = F.col("line_text")
    is_empty = text.isin("", "\r")
    transitions_df = lines_df.select(
        "file_name",
        "line_id",
        "line_text",
        floor_div(F.col("line_id"), get_size_limit(lines_df, "linesPerBlock")).alias(
            "block"
        ),
        text.rlike(ENDS_INSIDE_QUOTES_PATTERN).alias("if_closed"),
        F.concat(F.lit('"'), text).rlike(ENDS_INSIDE_QUOTES_PATTERN).alias("if_open"),
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("line_id")
    block_summaries_df = (
        transitions_df.transform(
            _add_quote_state, block_window, F.lit(False), "from_closed"
        )
        .transform(_add_quote_state, block_window, F.lit(True), "from_open")
        .groupBy("file_name", "block")
        .agg(
            F.max_by("from_closed_after", "line_id").alias("if_closed"),
            F.max_by("from_open_after", "line_id").alias("if_open"),
            F.count_if(~F.col("from_closed_before") & ~is_empty).alias(
                "records_if_closed"
            ),
            F.count_if(~F.col("from_open_before") & ~is_empty).alias("records_if_open"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    n_records = F.when(F.col("block_before"), F.col("records_if_open")).otherwise(
        F.col("records_if_closed")
    )
    block_offsets_df = _add_quote_state(
        block_summaries_df, file_window, F.lit(False), "block"
    ).select(
        "file_name",
        "block",
        "block_before",
        (F.sum(n_records).over(file_window) - n_records).alias("earlier"),
    )
    starts_record = ~F.col("open_before")
    return (
        transitions_df.join(block_offsets_df, ["file_name", "block"])
        .transform(_add_quote_state, block_window, F.col("block_before"), "open")
        .filter(~(starts_record & is_empty))
        .select(
            "file_name",
            "line_id",
            (F.col("earlier") + F.count_if(starts_record).over(block_window) - 1).alias(
                "record_no"
            ),
            F.when(F.col("open_after"), text)
            .otherwise(F.regexp_replace(text, r"\r\z", ""))
            .alias("line_text"),
        )
    )
