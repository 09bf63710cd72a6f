"""Size thresholds at which operators switch execution strategy. They never affect results.

Each can be overridden per session with ``spark.askloom.limits.<name>``.
"""

from pyspark.sql import DataFrame

DEFAULT_LIMITS = {
    # Maximum number of ids to broadcast (tens of megabytes).
    "broadcastKeys": 500_000,
    # Maximum vector elements in broadcast queries, and in a query block or page of centroids (64 MB each).
    "broadcastNumbers": 16_000_000,
    "numbersPerBlock": 16_000_000,
    # Maximum rows per join key in one task. Keys with more rows are salted.
    "rowsPerSalt": 20_000,
    # Salting threshold for rows with the same question. Each row is answered separately, which is expensive.
    "questionsPerSalt": 250,
    # Salting threshold for entities in one text. Each entity is scored against all of the text's terms.
    "entitiesPerSalt": 64,
    # Stored cases answered per task.
    "casesPerTask": 20_000,
    # Search hits per task when assembling their texts into contexts (tens of megabytes).
    "textsPerTask": 30_000,
    # Maximum rows of a single trace, conversation or sheet that are processed together.
    "spansPerTrace": 128,
    "messagesPerPart": 10_000,
    "linesPerBlock": 65_536,
    "recordsPerPart": 100_000,
    # Hosted model results are saved in batches: rows in the first batch, then target seconds per batch.
    "firstInstalment": 100,
    "secondsPerInstalment": 120,
}


def get_size_limit(df: DataFrame, name: str) -> int:
    """Return the named limit from the DataFrame's session config, falling back to its default."""
    return int(
        df.sparkSession.conf.get(
            f"spark.askloom.limits.{name}", str(DEFAULT_LIMITS[name])
        )
    )
