"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Only a histogram of piece lengths is collected to the driver. A plan built from it assigns the n-th piece of
each length to a slot, so the corpus is packed globally regardless of how it is partitioned.
"""

import math
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.columns import collect_in_order, let
from askloom.llm.bpe import ID_BYTES
from askloom.llm.frames import columns_except
from askloom.llm.packing_plan import PackingPattern, plan_sequences
from askloom.operators.skew import running_sum
from askloom.session import materialize

SEQUENCE_CAPACITY = 1024
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "offset",
)


def split_into_pieces(
    encoded: DataFrame, eos_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Append ``eos_id`` to each row's ``ids`` and split them into rows of ``piece``, ``start``, ``length`` and ``ids``.

    The first piece holds the remainder, and all others are full. Null or empty ids produce one piece
    containing only ``eos_id``. Other columns are repeated for each piece, so drop the text first.
    """

    def build_pieces(ids: Column) -> Column:
        n_tokens = (F.length(ids) / ID_BYTES).cast("bigint")

        def build_piece(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            length = end - start
            piece_ids = F.substring(
                ids, (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
            )
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                length.alias("length"),
                piece_ids.alias("ids"),
            )

        return F.transform(
            F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity)),
            build_piece,
        )

    with_eos = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    return encoded.select(
        *columns_except(encoded, ["piece", "start", "length", "ids"]),
        F.inline(let(with_eos, build_pieces)),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per run of equal lengths in a pattern, with the rank range of the pieces assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, run in groupby(lengths):
            copies = len(list(run))
            values = (
                length,
                next_rank[length],
                next_rank[length] + copies * n_sequences,
                copies,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(_SLOT_COLUMNS, values, strict=True)))
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    key: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned in an order determined
    by ``key``. Duplicate rows and rows with a null key each get their own position.
    """
    payload = F.struct(*columns_except(pieces, ["sequence_id", "offset"]))
    keyed_pieces = materialize(
        pieces.select(payload.alias("carried"), "length", F.struct(*key).alias("key"))
    )
    counts = dict(keyed_pieces.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")

    # Rank each length's pieces in blocks. Block count and size both grow as sqrt(n), keeping per-task sorts small.
    n_blocks = [
        math.isqrt(counts.get(length, 0) // 100) + 1 for length in range(capacity + 1)
    ]
    block = F.pmod(
        F.xxhash64("key"),
        F.expr(f"array{tuple(n_blocks)}")[F.col("length").cast("int")],
    )
    ranked = running_sum(
        keyed_pieces, "number", F.lit(1), keys=["length"], order=["key"], block=block
    )

    # Nearly every pattern exhausts a length, so the capacity bounds the size of this broadcast table.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(counts, capacity))
    )
    rank_in_slot = F.col("number") - 1 - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (F.col("number") <= F.col("end_rank")))
        .select(
            "carried.*",
            (F.col("first_sequence") + F.floor(rank_in_slot / F.col("copies"))).alias(
                "sequence_id"
            ),
            (F.col("offset") + rank_in_slot % F.col("copies") * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            collect_in_order("offset", F.col("ids")),
            F.lit(b""),
            lambda acc, x: F.concat(acc, x),
        ).alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )
