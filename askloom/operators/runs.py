"""Analysis of recorded evaluation runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.columns import compute_once, is_true, zero_if_null
from askloom.functions.text import token_overlap
from askloom.operators.evaluation import doc_recall, expected_pages, is_yes
from askloom.operators.requests import extract_last_message
from askloom.operators.skew import skew_join
from askloom.session import materialize

Z_95 = 1.96
THRESHOLD_STEP_PCT = 5


def get_final_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return the latest attempt per run and question, with a ``correct`` flag and the given ``columns``."""
    attempt = F.struct(is_yes().alias("correct"), *columns)
    final_attempts = attempts.groupBy("run_id", "eval_id").agg(
        F.max_by(attempt, "attempt_id").alias("final")
    )
    return final_attempts.select("run_id", "eval_id", "final.*")


def with_expected_pages(final_attempts: DataFrame, eval_set: DataFrame) -> DataFrame:
    """Add the ``expected`` pages and ``doc_recall``. Questions no longer in ``eval_set`` have no expected pages."""
    joined = final_attempts.join(
        eval_set.select("eval_id", "expected_doc_uris"), "eval_id", "left"
    )
    return joined.withColumn("expected", expected_pages()).withColumn(
        "doc_recall", doc_recall("expected", "retrieved_uris")
    )


def with_expected_response(
    attempts: DataFrame, eval_set: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``question`` and ``expected_response`` to attempts, and rename ``verdict`` to ``hosted_verdict``."""
    expected = extract_last_message(eval_set).select(
        "eval_id", "question", "expected_response"
    )
    renamed_attempts = attempts.withColumnRenamed("verdict", "hosted_verdict")
    return skew_join(renamed_attempts, expected, "eval_id", how, spread_by="attempt_id")


def get_labelled_attempts(attempts: DataFrame, eval_set: DataFrame) -> DataFrame:
    """Return attempts that match ``eval_set`` and have a YES or NO hosted verdict, using it as the ``label``."""
    judged_attempts = attempts.filter(F.col("verdict").isin("YES", "NO"))
    return with_expected_response(judged_attempts, eval_set, "inner").withColumn(
        "label", is_yes("hosted_verdict")
    )


def _count_outcomes(
    baseline: Column, candidate: Column, weight: Column
) -> list[Column]:
    conditions = {
        "n_wins": candidate & ~baseline,
        "n_losses": baseline & ~candidate,
        "n_both_correct": baseline & candidate,
        "n_both_wrong": ~baseline & ~candidate,
        "n_only_baseline": baseline.isNotNull() & candidate.isNull(),
        "n_only_candidate": baseline.isNull() & candidate.isNotNull(),
    }
    return [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def compare_runs(final_attempts: DataFrame) -> DataFrame:
    """Count wins, losses, ties and non-overlapping questions for each run against every earlier run.

    Questions are pre-aggregated by their pattern of outcomes across runs. Runs are then compared on
    those few patterns, so the cost per question does not grow with the number of comparisons.
    """
    outcomes = F.sort_array(F.collect_list(F.struct("run_id", "correct"))).alias(
        "outcomes"
    )
    patterns = materialize(
        final_attempts.groupBy("eval_id").agg(outcomes).groupBy("outcomes").count()
    )
    run_ids = (
        patterns.select(F.explode("outcomes.run_id").alias("run_id"))
        .agg(F.collect_set("run_id"))
        .scalar()
    )
    outcome_by_run = F.map_from_entries("outcomes")
    return (
        patterns.withColumn("runs", run_ids)
        .withColumn("baseline_run", F.explode("runs"))
        .withColumn(
            "candidate_run",
            F.explode(F.filter("runs", lambda run_id: run_id > F.col("baseline_run"))),
        )
        .groupBy("baseline_run", "candidate_run")
        .agg(
            *_count_outcomes(
                outcome_by_run[F.col("baseline_run")],
                outcome_by_run[F.col("candidate_run")],
                F.col("count"),
            )
        )
    )


def compute_gain_intervals(final_attempts: DataFrame) -> DataFrame:
    """Compute each run's accuracy gain over the first run on shared questions, with a 95% confidence interval."""
    first_run = final_attempts.agg(F.min("run_id")).scalar()
    baseline = final_attempts.filter(F.col("run_id") == first_run).select(
        "eval_id",
        F.col("run_id").alias("baseline_run"),
        F.col("correct").alias("baseline_correct"),
    )
    difference = F.col("correct").cast("int") - F.col("baseline_correct").cast("int")
    gain, n_pairs = F.avg(difference), F.count("*")
    # Each difference is -1, 0 or 1, so the mean square equals the mean absolute value.
    margin = Z_95 * F.sqrt((F.avg(F.abs(difference)) - gain * gain) / n_pairs)
    return (
        final_attempts.join(baseline, "eval_id")
        .filter(F.col("run_id") != F.col("baseline_run"))
        .groupBy("run_id")
        .agg(
            n_pairs.alias("n_pairs"),
            gain.alias("gain"),
            (gain - margin).alias("low"),
            (gain + margin).alias("high"),
        )
        .withColumn("material", (F.col("low") > 0) | (F.col("high") < 0))
    )


def compute_recall_at_k(scored_attempts: DataFrame, max_depth: int = 5) -> DataFrame:
    """Compute each run's hit rate, recall and mean reciprocal rank at every ``k`` from 1 to ``max_depth``."""
    is_expected = F.transform(
        "retrieved_uris", lambda uri: is_true(F.array_contains("expected", uri))
    )
    first_hit, k = F.col("first_hit"), F.col("k")
    in_top_k = is_true(first_hit.between(1, k))
    return (
        scored_attempts.filter(F.size("expected") > 0)
        .withColumn("first_hit", F.array_position(is_expected, True))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_depth))))
        .groupBy("run_id", k.cast("bigint").alias("k"))
        .agg(
            F.count("*").alias("n_questions"),
            F.avg(in_top_k.cast("int")).alias("hit_rate"),
            F.avg(doc_recall("expected", F.slice("retrieved_uris", 1, k))).alias(
                "recall"
            ),
            F.avg(F.when(in_top_k, 1 / first_hit).otherwise(0.0)).alias("mrr"),
        )
    )


def compute_outcome_shares(scored_attempts: DataFrame) -> DataFrame:
    """Compute each run's count and share of questions by outcome: correct, or the first matching failure category."""
    outcome = (
        F.when(F.col("correct"), "correct")
        .when(F.col("error_text").isNotNull(), "error")
        .when(~F.col("verdict").eqNullSafe("NO"), "unjudged")
        .when(F.col("doc_recall").isNull(), "no_ground_truth")
        .when(F.col("doc_recall") == 0, "retrieval")
        .otherwise("generation")
    )
    counts = scored_attempts.groupBy("run_id", outcome.alias("outcome")).agg(
        F.count("*").alias("n_questions")
    )
    return counts.withColumn(
        "share",
        F.col("n_questions") / F.sum("n_questions").over(Window.partitionBy("run_id")),
    )


def build_question_history(final_attempts: DataFrame, eval_set: DataFrame) -> DataFrame:
    """Summarize each question's results across runs and flag regressions."""
    correct = F.col("correct")
    last_correct_run = F.max(F.when(correct, F.col("run_id")))
    history = (
        final_attempts.withColumn(
            "flipped",
            correct
            != F.lag(correct).over(Window.partitionBy("eval_id").orderBy("run_id")),
        )
        .groupBy("eval_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(correct).alias("n_correct"),
            F.count_if("flipped").alias("n_flips"),
            last_correct_run.alias("last_correct_run"),
            (last_correct_run < F.max("run_id")).alias("regressed"),
        )
    )
    return eval_set.join(history, "eval_id", "left").select(
        "eval_id",
        *[zero_if_null(name) for name in ("n_runs", "n_correct", "n_flips")],
        "last_correct_run",
        is_true(F.col("regressed")).alias("regressed"),
    )


def threshold_sweep(labelled_attempts: DataFrame) -> DataFrame:
    """Compute the confusion matrix of token F1 against the labels at thresholds of 5, 10, ... 100 percent.

    Attempts are first binned by integer F1 percentage and label, so each threshold is evaluated on about 200 bins.
    """
    f1_pct = F.call_function(
        "div", 200 * F.col("overlap.shared"), F.greatest("overlap.total", F.lit(1))
    )
    histogram = (
        labelled_attempts.withColumn(
            "overlap", compute_once(token_overlap("response", "expected_response"))
        )
        .groupBy(f1_pct.alias("f1_pct"), "label")
        .count()
        .agg(F.collect_list(F.struct("f1_pct", "label", "count")).alias("bins"))
    )
    threshold = F.col("threshold_pct")

    def count_attempts(passed: bool, label: bool) -> Column:
        def add_bin(acc: Column, f1_bin: Column) -> Column:
            is_match = ((f1_bin["f1_pct"] >= threshold) == passed) & (
                f1_bin["label"] == label
            )
            return acc + F.when(is_match, f1_bin["count"]).otherwise(0)

        return F.aggregate("bins", F.lit(0).cast("bigint"), add_bin)

    thresholds = F.sequence(
        F.lit(THRESHOLD_STEP_PCT).cast("bigint"), F.lit(100), F.lit(THRESHOLD_STEP_PCT)
    )
    # The unpartitioned window is safe because it sorts only the 20 threshold rows.
    accuracy_window = Window.orderBy(
        (F.col("true_yes") + F.col("true_no")).desc(), threshold
    )
    return (
        histogram.withColumn("threshold_pct", F.explode(thresholds))
        .select(
            threshold,
            count_attempts(passed=True, label=True).alias("true_yes"),
            count_attempts(passed=True, label=False).alias("false_yes"),
            count_attempts(passed=False, label=False).alias("true_no"),
            count_attempts(passed=False, label=True).alias("false_no"),
        )
        .withColumn("best", F.row_number().over(accuracy_window) == 1)
    )
