"""Data quality reports for a chunk export, run before it is loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.columns import compute_once
from askloom.functions.strict_json import json_type, parse_value
from askloom.functions.text import has_content
from askloom.session import materialize


def build_load_report(parsed_lines: DataFrame) -> DataFrame:
    """Count each file's lines by parse status, plus the ``good`` lines that are missing a key or text."""
    status = F.col("status")
    return parsed_lines.groupBy("feed", "file_name").agg(
        F.count("*").alias("n_lines"),
        *[
            F.count_if(status == name).alias(f"n_{name}")
            for name in ("blank", "malformed", "mistyped", "good")
        ],
        F.count_if((status == "good") & F.col("chunk_index").isNull()).alias(
            "n_no_key"
        ),
        F.count_if((status == "good") & ~has_content("page_content")).alias(
            "n_no_text"
        ),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines by feed, top-level field and JSON type."""
    fields = F.try_variant_get(parse_value("line_text"), "$", "map<string, variant>")
    # explode_outer keeps a null-field row for an empty object, so its feed still counts toward n_feeds.
    counts = materialize(
        lines.select("feed", compute_once(fields).alias("fields"))
        .filter(F.col("fields").isNotNull())
        .select("feed", F.explode_outer("fields").alias("field", "value"))
        .groupBy("feed", "field", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("n_lines"))
    )
    n_feeds = counts.agg(F.count_distinct("feed")).scalar()
    n_feeds_with_field = F.size(F.collect_set("feed").over(Window.partitionBy("field")))
    return counts.filter(F.col("field").isNotNull()).withColumn(
        "in_all_feeds", n_feeds_with_field == n_feeds
    )
