"""Span tree analysis. A span's parent is the span in the same request referenced by its ``parent_span_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.clock import MILLISECOND, SECOND, floor_div, sum_durations
from askloom.functions.columns import compute_once, is_true
from askloom.limits import get_size_limit
from askloom.operators.skew import KeySet, skew_join, preceding_max
from askloom.operators.traces import deduplicate_spans
from askloom.session import materialize, materialize_with_metrics


def compute_self_time_by_step(spans: DataFrame) -> DataFrame:
    """Compute total span duration and self time (time not covered by a direct child) per step.

    To avoid double-counting overlaps, children are ordered by start time and each contributes only the
    portion that extends past the preceding children.
    """
    intervals = materialize(
        deduplicate_spans(
            spans.filter(F.col("ended_at") >= F.col("started_at")),
            "request_id",
            "parent_span_id",
            "step",
            F.unix_micros("started_at").alias("start"),
            F.unix_micros("ended_at").alias("end"),
        )
    )
    parents = intervals.select(
        F.col("span_id").alias("parent_span_id"),
        F.struct("request_id", "step", "start", "end").alias("parent"),
    )
    start, end = F.col("start"), F.col("end")
    children = (
        skew_join(
            intervals.dropna(subset="parent_span_id"),
            parents,
            "parent_span_id",
            spread_by="span_id",
        )
        .filter(F.col("request_id") == F.col("parent.request_id"))
        .groupBy(
            "parent_span_id",
            F.col("parent.step").alias("step"),
            F.greatest(start, "parent.start").alias("start"),
        )
        .agg(F.max(F.least(end, "parent.end")).alias("end"))
        .filter(end > start)
    )
    child_coverage = preceding_max(
        children,
        "reached",
        "end",
        keys=["parent_span_id"],
        order=["start"],
        block=floor_div(start, 10 * SECOND),
    ).select(
        "step",
        F.greatest(end - F.greatest(start, "reached"), F.lit(0)).alias("covered"),
    )
    return (
        intervals.select("step", (end - start).alias("micros"))
        .unionByName(child_coverage, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            F.count("micros").alias("n_spans"),
            sum_durations(F.col("micros"), MILLISECOND).alias("total_ms"),
            sum_durations(F.coalesce("micros", -F.col("covered")), MILLISECOND).alias(
                "self_ms"
            ),
        )
    )


def _chain_columns(finished: Column) -> list[Column | str]:
    """Return the output columns for ancestor chains traversed up to ``top_span_id``, whose parent is ``next_id``."""
    resolved_cols = [
        F.when(finished, F.col(name)).alias(name)
        for name in ("top_span_id", "depth", "path")
    ]
    return [
        "span_id",
        "request_id",
        *resolved_cols,
        (finished & F.col("next_id").isNull()).alias("rooted"),
    ]


def _walk_traces(spans: DataFrame) -> DataFrame:
    """Collect each small trace into a single row and traverse every span's ancestors within that row."""
    nodes = F.col("nodes")
    parent_indices = F.col("parent_of")

    def resolve_ancestors(node: Column, node_index: Column) -> Column:
        def advance_to_parent(chain: Column, _: Column) -> Column:
            parent_index = parent_indices[chain["at"]]
            path = F.concat_ws("/", nodes[parent_index]["step"], chain["path"])
            extended = F.struct(
                parent_index.alias("at"),
                (chain["depth"] + 1).alias("depth"),
                path.alias("path"),
            )
            return F.when(parent_index >= 0, extended).otherwise(chain)

        def build_result(chain: Column) -> Column:
            return F.struct(
                node["span_id"].alias("span_id"),
                nodes[chain["at"]]["span_id"].alias("top_span_id"),
                nodes[chain["at"]]["parent_span_id"].alias("next_id"),
                chain["depth"].cast("bigint").alias("depth"),
                chain["path"].alias("path"),
                # After one iteration per span, a chain that still has a parent must be in a cycle.
                (~is_true(parent_indices[chain["at"]] >= 0)).alias("finished"),
            )

        initial_chain = F.struct(
            node_index.alias("at"), F.lit(0).alias("depth"), node["step"].alias("path")
        )
        return F.aggregate(nodes, initial_chain, advance_to_parent, build_result)

    parent_indices_expr = F.transform(
        nodes,
        lambda node: (
            F.array_position(nodes["span_id"], node["parent_span_id"]) - 1
        ).cast("int"),
    )
    return (
        spans.groupBy("request_id")
        .agg(
            F.collect_set(F.struct("span_id", "parent_span_id", "step")).alias("nodes")
        )
        .withColumn("parent_of", compute_once(parent_indices_expr))
        .select("request_id", F.inline(F.transform(nodes, resolve_ancestors)))
        .select(_chain_columns(F.col("finished")))
    )


def _resolve_by_pointer_jumping(spans: DataFrame) -> DataFrame:
    """Resolve ancestors with iterative self-joins, doubling the length of each unresolved chain per iteration.

    Depth ``d`` takes about ``log2(d)`` joins. If an iteration resolves no chains, only cycles remain.
    """
    finished = F.col("finished")
    ancestor = F.col("above")
    chains, n_unresolved = materialize_with_metrics(
        deduplicate_spans(
            spans,
            "request_id",
            F.col("span_id").alias("top_span_id"),
            F.col("parent_span_id").alias("next_id"),
            F.lit(0).cast("bigint").alias("depth"),
            F.col("step").alias("path"),
            F.col("parent_span_id").isNull().alias("finished"),
        ),
        F.count_if(~finished),
    )
    has_ancestor = is_true(ancestor["request_id"] == F.col("request_id"))
    updates = {
        "top_span_id": ancestor["top_span_id"],
        "next_id": ancestor["next_id"],
        "depth": ancestor["depth"] + 1 + F.col("depth"),
        "path": F.concat_ws("/", ancestor["path"], "path"),
    }
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        ancestor_chains = chains.select(
            F.col("span_id").alias("next_id"), F.struct("*").alias("above")
        )
        extended = skew_join(
            chains.filter(~finished),
            ancestor_chains,
            "next_id",
            "left",
            spread_by="span_id",
        ).select(
            "span_id",
            "request_id",
            *[
                F.when(has_ancestor, value).otherwise(F.col(name)).alias(name)
                for name, value in updates.items()
            ],
            (~has_ancestor | ancestor["finished"]).alias("finished"),
        )
        prev_n_unresolved = n_unresolved
        chains, n_unresolved = materialize_with_metrics(
            chains.filter(finished).unionByName(extended), F.count_if(~finished)
        )
    return chains.select(_chain_columns(finished))


def compute_tree_paths(spans: DataFrame) -> DataFrame:
    """Return each span's topmost ancestor, its depth and path from that ancestor, and whether the ancestor is a root.

    Typical traces need a single shuffle. Very large traces stay distributed and are resolved with
    self-joins. Spans in or descended from a cycle get nulls.
    """
    edges = spans.select("span_id", "request_id", "parent_span_id", "step")
    span_counts = edges.groupBy("request_id").count()
    large_traces = KeySet.of(
        span_counts.filter(
            F.col("count") > get_size_limit(spans, "spansPerTrace")
        ).select("request_id")
    )
    if not large_traces.size:
        return _walk_traces(edges)
    return _walk_traces(large_traces.exclude(edges)).unionByName(
        _resolve_by_pointer_jumping(large_traces.keep(edges))
    )
