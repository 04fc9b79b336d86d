"""Best-fit packing of texts into training sequences of several permitted lengths.

Texts are placed longest first, each into the open sequence that it fills best.
When none has room, the permitted length is opened that costs least per token of
content, counting what the texts still to come can fill.  At the end every
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.llm.rows import text_or_empty
from gradwell.llm.token_counts import TokenCounter


def pack(lengths: list[int], capacities: list[int], overhead: int = 64, attention_span: int = 16384) -> list[tuple[int, int, int]]:
    """For each length its (sequence, offset, final capacity); no length exceeds the largest capacity.

    A sequence of length c costs ``overhead + c + c * c / attention_span``: a fixed
    part, one part for each position, and attention, which compares all positions.
    """
    capacities = sorted(set(capacities))
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    ascending = [lengths[i] for i in reversed(order)]
    volume = [0, *accumulate(ascending)]
    open_room: list[tuple[int, int]] = []  # (free space, sequence), ascending
    used: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for rank, i in enumerate(order):
        n = lengths[i]
        at = bisect_left(open_room, (n, -1))
        if at < len(open_room):
            free, k = open_room.pop(at)
        else:
            left = len(order) - rank - 1  # texts still to place: the `left` shortest ones

            def cost(capacity: int) -> float:
                gap = capacity - n
                fits = min(bisect_left(ascending, gap + 1), left)
                return (overhead + capacity + capacity * capacity / attention_span) / max(1, n + min(gap, volume[fits]))

            free, k = min((c for c in capacities if c >= n), key=cost), len(used)
            used.append(0)
        placed[i] = (k, used[k])
        used[k] += n
        if free > n:
            insort(open_room, (free - n, k))
    final = [next(c for c in capacities if c >= u) for u in used]
    return [(k, offset, final[k]) for k, offset in placed]


SCHEMA = (
    "sequence_id string, capacity int, seq_offset int, doc_id long, piece int, n_tokens int, n_bytes long, text string"
)


def pack_documents(
    docs: DataFrame,
    capacities: list[int],
    tokenizer_path: str,
    overhead: int = 64,
    attention_span: int = 16384,
    window_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every text into sequences of the permitted ``capacities``, in tokens.

    The executors read the byte-pair tokenizer file at ``tokenizer_path``.  Texts of more
    tokens than the largest capacity are cut, before white space where they have any, into
    several pieces.  Each task packs the texts of its own partition, about
    ``window_bytes`` at a time, so nothing is shuffled and memory stays bounded.
    Returns one row per piece: ``sequence_id``, ``capacity`` of the sequence,
    ``seq_offset`` (the token at which the piece begins in it), ``doc_id``, ``piece`` (its
    number in the text), ``n_tokens``, ``n_bytes`` (UTF-8) and ``text``.  The pieces of a text
    joined in order give the text back.

    A null or empty text is one piece of 0 tokens.  Rows without an id and repeated
    rows are packed like any other; an empty table gives no sequences; other
    columns are ignored.
    """
    if min(capacities) < 4:
        raise ValueError("a capacity must hold at least one character of 4 tokens")
    longest = max(capacities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counter = TokenCounter(tokenizer_path)
        partition, window, held, size = TaskContext.get().partitionId(), 0, [], 0

        def packed() -> pa.RecordBatch:
            places = pack([n for _, _, _, n, _ in held], capacities, overhead, attention_span)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([f"{partition}-{window}-{k}" for k, _, _ in places], pa.string()),
                    pa.array([c for _, _, c in places], pa.int32()),
                    pa.array([o for _, o, _ in places], pa.int32()),
                    pa.array([d for d, _, _, _, _ in held], pa.int64()),
                    pa.array([p for _, p, _, _, _ in held], pa.int32()),
                    pa.array([n for _, _, _, n, _ in held], pa.int32()),
                    pa.array([b for _, _, _, _, b in held], pa.int64()),
                    pa.array([t for _, _, t, _, _ in held], pa.string()),
                ],
                names=["sequence_id", "capacity", "seq_offset", "doc_id", "piece", "n_tokens", "n_bytes", "text"],
            )

        for batch in batches:
            for doc_id, text, tokens in zip(*(c.to_pylist() for c in batch.columns), counter.count_all(batch.column(1))):
                pieces = [(text, tokens)] if tokens <= longest else counter.split(text, longest)
                for piece, (part, n) in enumerate(pieces):
                    n_bytes = len(part.encode())
                    held.append((doc_id, piece, part, n, n_bytes))
                    size += n_bytes
                    if size >= window_bytes:
                        yield packed()
                        window, held, size = window + 1, [], 0
        if held:
            yield packed()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return texts.mapInArrow(run, SCHEMA)
