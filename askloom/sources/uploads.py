"""Write uploads, which are archived as one row per line, back to files in a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.clock import floor_div
from askloom.limits import get_size_limit
from askloom.session import materialize
from askloom.sources.folders import glob_paths, new_folder
from askloom.sources.qa_sheets import RECORDS_BEFORE, assign_record_numbers

SHEET_FEED = "qa"
# Matches characters outside printable ASCII or past the first 60, as some file systems reject such names.
UNSAFE_FILE_NAME_PATTERN = "[^ -~]|(?<=.{60})."


def filter_chunk_export_lines(uploads: DataFrame) -> DataFrame:
    """Return the JSONL export lines, i.e. every feed except the Q&A sheets."""
    return uploads.filter(F.col("feed") != SHEET_FEED)


def land_chunk_exports(uploads: DataFrame, path: str) -> list[str]:
    """Write the exports as JSONL files under ``path`` and return one directory per feed.

    Line order and file boundaries do not matter in JSONL, so each task writes one file per feed.
    This avoids both a shuffle and small files.
    """
    with new_folder(uploads.sparkSession, path) as output_dir:
        filter_chunk_export_lines(uploads).select(
            "feed", "line_text"
        ).write.partitionBy("feed").text(output_dir)
    return glob_paths(uploads.sparkSession, f"{output_dir}/feed=*") or [output_dir]


def land_sheets(uploads: DataFrame, path: str) -> str:
    """Write the sheets as CSV files under ``path`` and return their directory.

    A multi-line CSV file is not splittable, so a long sheet is split at record boundaries into
    part files that each repeat the header.
    """
    sheet_id = F.concat_ws(
        " ",
        F.regexp_replace("file_name", UNSAFE_FILE_NAME_PATTERN, ""),
        F.hex(F.xxhash64("file_name")),
    )
    records_per_part = get_size_limit(uploads, "recordsPerPart")
    numbered = materialize(
        assign_record_numbers(uploads.filter(F.col("feed") == SHEET_FEED))
    )
    records = numbered.filter(F.col("record_no") > 0).withColumn(
        RECORDS_BEFORE,
        floor_div(F.col("record_no") - 1, records_per_part) * records_per_part,
    )
    parts = records.select("file_name", RECORDS_BEFORE).distinct()
    lines = (
        records.unionByName(
            numbered.filter(F.col("record_no") == 0).join(parts, "file_name")
        )
        .withColumn("sheet", sheet_id)
        .repartition("sheet", RECORDS_BEFORE)
        .sortWithinPartitions("sheet", RECORDS_BEFORE, "line_id")
        .select("sheet", RECORDS_BEFORE, "line_text")
    )
    with new_folder(uploads.sparkSession, path) as output_dir:
        lines.write.partitionBy("sheet", RECORDS_BEFORE).option(
            "maxRecordsPerFile", 0
        ).text(output_dir)
    return output_dir
