"""Pack tokenised documents so that every sequence holds each source in its share.

Each source is a queue of tokens. Sequences are filled serving by serving: every
queue's credit grows by its weight, the queue with the largest credit is served,
and what it was served beyond its share stays as a deficit for later. Weights are
whole numbers of servings for a cycle of sequences, so all deficits are settled
when a cycle ends. That makes the schedule of one cycle hold for all of them, and
a task finds the place of any token from its position in its queue alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.frames import small_side, stored
from chronofeat.llm.word_ids import spaceless_encoder

#: Tokens that a queue is served at a time, so that documents are not cut into smaller pieces.
SERVING = 64
#: Sequences in a cycle at most.
CYCLE = 256
#: Queues at most; the smallest sources share one, each task's documents in turn.
QUEUES = 256
PIECE_COLUMNS = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


class Phase(NamedTuple):
    """Cycles with one schedule. Queue ``q`` is served ``len(sequence[q])`` times in each."""

    first_sequence: int
    cycles: int
    length: int  # sequences in a cycle
    sequence: list[np.ndarray]  # of each serving, within the cycle
    offset: list[np.ndarray]


def _apportion(weights: np.ndarray, servings: int, most: np.ndarray) -> np.ndarray:
    """Servings of each queue, in proportion to the weights but no more than it has left."""
    given = np.zeros(len(weights), np.int64)
    while (rest := servings - int(given.sum())) > 0:
        open_ = np.where(given < most, weights, 0.0)
        if not open_.any():  # only queues without a weight are left
            open_ = np.where(given < most, 1.0, 0.0)
        share = rest * open_ / open_.sum()
        more = np.minimum(np.floor(share), most - given).astype(np.int64)
        if not more.any():  # less than one serving each: the largest remainders come first
            more[np.argsort(-share, kind="stable")[: min(rest, int((open_ > 0).sum()))]] = 1
        given += more
    return given


def _schedule(servings: np.ndarray, per_sequence: int, serving: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sequence and offset of every serving of a cycle, by queue."""
    credit, left = np.zeros(len(servings), np.int64), servings.copy()
    total, served = int(servings.sum()), []
    for _ in range(total):
        credit += servings
        queue = int(np.where(left > 0, credit, np.iinfo(np.int64).min).argmax())
        credit[queue] -= total
        left[queue] -= 1
        served.append(queue)
    queues, sequence = np.array(served), np.arange(total) // per_sequence
    order = np.lexsort((queues, sequence))  # a queue's servings in a sequence stand together
    offset = np.empty(total, np.int64)
    offset[order] = np.arange(total) % per_sequence * serving
    chosen = [np.flatnonzero(queues == queue) for queue in range(len(servings))]
    by_place = [at[np.lexsort((offset[at], sequence[at]))] for at in chosen]
    return [sequence[at] for at in by_place], [offset[at] for at in by_place]


class Plan:
    """Where every token of every queue goes.

    ``tokens`` and ``weights`` have one entry for each queue. Without weights,
    queues are served in proportion to what they have, and all end together. Of
    the last tokens, too few for another cycle, all that do not fill a sequence
    go to sequences whose lengths are powers of two, so nothing is padded.
    """

    def __init__(self, tokens: list[int], capacity: int, weights: list[float] | None = None) -> None:
        self.serving = min(SERVING, capacity)
        per_sequence = capacity // self.serving
        if per_sequence * self.serving != capacity:
            raise ValueError(f"capacity has to be a multiple of {self.serving}")
        left = np.array(tokens, np.int64)
        self.phases: list[Phase] = []
        #: First serving of each phase, then of the rest, by queue.
        self.starts = [np.zeros(len(tokens), np.int64)]
        sequences = 0
        while (whole := left // self.serving).sum() >= per_sequence:
            length = min(CYCLE, 1 << (int(whole.sum()) // per_sequence).bit_length() - 1)
            share = np.where(whole > 0, left if weights is None else weights, 0).astype(float)
            while length > 1 and (share * (length * per_sequence) > (whole + 1) * share.sum()).any():
                length //= 2  # no queue may run dry within a cycle
            servings = _apportion(share, length * per_sequence, whole)
            cycles = int((whole[servings > 0] // servings[servings > 0]).min())
            self.phases.append(Phase(sequences, cycles, length, *_schedule(servings, per_sequence, self.serving)))
            self.starts.append(self.starts[-1] + cycles * servings)
            sequences += cycles * length
            left -= cycles * servings * self.serving
        rest = int(left.sum())
        self.rest_first = np.cumsum(left) - left  # place of each queue's rest among all rests
        tail = [capacity] * (rest // capacity) + [1 << bit for bit in reversed(range(capacity.bit_length())) if rest % capacity >> bit & 1]
        self.tail_starts = np.cumsum([0, *tail])
        self.tail_sequence = sequences
        self.sequences = sequences + len(tail)

    def place(self, queue: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """(text, start, length, sequence, offset) of the pieces of texts that lie at ``at`` in their queues."""
        first, last = at // self.serving, (at + length - 1) // self.serving
        text = np.repeat(np.arange(len(at)), last - first + 1)
        serving = np.arange(len(text)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[text]
        start = np.maximum(serving * self.serving, at[text])
        end = np.minimum((serving + 1) * self.serving, (at + length)[text])
        owner = queue[text]
        starts = np.stack(self.starts)[:, owner]
        phase = (starts[1:] <= serving).sum(axis=0)
        sequence, offset = np.empty(len(text), np.int64), start % self.serving
        for number, held in enumerate(self.phases):
            for q in np.unique(owner[phase == number]):
                here = np.flatnonzero((phase == number) & (owner == q))
                cycle, nth = np.divmod(serving[here] - starts[number, here], len(held.sequence[q]))
                sequence[here] = held.first_sequence + cycle * held.length + held.sequence[q][nth]
                offset[here] += held.offset[q][nth]
        # What is left after the last phase may cross the ends of shorter sequences.
        rest = phase == len(self.phases)
        place = np.where(rest, start - starts[-1] * self.serving + self.rest_first[owner], 0)
        low = np.searchsorted(self.tail_starts, place, "right") - 1
        many = np.where(rest, np.searchsorted(self.tail_starts, place + end - start - 1, "right") - low, 1)
        again = np.repeat(np.arange(len(text)), many)
        tail = np.arange(len(again)) - np.repeat(np.cumsum(many) - many, many) + low[again]
        text, start, end, rest, place, sequence, offset = (x[again] for x in (text, start, end, rest, place, sequence, offset))
        lower = np.where(rest, np.maximum(self.tail_starts[tail], place), 0)
        upper = np.where(rest, np.minimum(np.append(self.tail_starts, 0)[tail + 1], place + end - start), 0)
        sequence = np.where(rest, self.tail_sequence + tail, sequence)
        offset = np.where(rest, lower - self.tail_starts[tail], offset)
        start, end = np.where(rest, start + lower - place, start), np.where(rest, start + upper - place, end)
        # Neighbouring servings of one text are one piece.
        joined = (text[1:] == text[:-1]) & (sequence[1:] == sequence[:-1]) & (offset[1:] == offset[:-1] + end[:-1] - start[:-1])
        opens = np.flatnonzero(np.concatenate([[True], ~joined])) if len(text) else np.empty(0, np.int64)
        ends = np.append(opens[1:], len(text))[: len(opens)] - 1
        return text[opens], start[opens] - at[text[opens]], end[ends] - start[opens], sequence[opens], offset[opens]


def _tokenised(content: str, end_id: int) -> Callable:
    """Ids of each text and the tokens of its source before it in the same task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = spaceless_encoder(content).encode, TaskContext.get().partitionId(), {}
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                ids = [own + end for own in encoder(part["text"].fill_null("").to_pylist())]
                before = []
                for source, own in zip(part["source"].to_pylist(), ids, strict=True):
                    before.append(seen.get(source, 0))
                    seen[source] = before[-1] + len(own) // 4
                columns = {"doc_id": part["doc_id"], "source": part["source"], "ids": pa.array(ids, pa.binary())}
                yield pa.RecordBatch.from_pydict({**columns, "task": pa.array([task] * len(ids), pa.int32()), "before": before})

    return encode


def _placed(plan: Plan) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                ids = part["ids"].to_pylist()
                total = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                text, start, length, sequence, offset = plan.place(part["queue"].to_numpy(), part["at"].to_numpy(), total)
                # Pieces follow each other as the ids do.
                ends = np.concatenate([[0], np.cumsum(4 * length)]).astype(np.int32)
                pieces = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(ids))])
                columns = [part["doc_id"].take(pa.array(text)), start, length, pieces, total[text], sequence, offset]
                yield pa.RecordBatch.from_pydict(dict(zip(PIECE_COLUMNS, columns, strict=True)))

    return place


def pack_mixture(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, weights: Mapping[str | None, float] | None = None
) -> DataFrame:
    """Return the pieces of all documents with their places in sequences of ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file. Each document is its ids
    and ``end_id``; null text is empty. Each sequence holds the sources in
    proportion to ``weights``, to within a serving of 64 tokens that the next
    ones make up for. Sources without a weight come when the others are used up.
    By default the weights are the sources' own tokens, so that the mixture stays
    the same to the end. All sequences are full, but for a last few whose lengths
    are powers of two. A null source is one of its own.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Repeated rows are packed each on its own, an
    empty table gives no pieces, other columns are dropped. Only token counts of
    the ``QUEUES`` largest sources come to the driver.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    tokenised = stored(
        texts.mapInArrow(_tokenised(tokenizer, end_id), f"doc_id {ids}, source string, ids binary, task int, before long"), "mixture-tokens"
    )
    parts = tokenised.groupBy("source", "task").agg(F.sum(F.length("ids") / 4).cast("long").alias("tokens"))
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    largest = sources.orderBy(F.desc("tokens"), "source").limit(QUEUES - 1).collect()
    number = {row["source"]: n for n, row in enumerate(largest)}
    queue = F.lit(len(largest))
    if number:
        known = F.create_map(*[F.lit(x) for source, n in number.items() if source is not None for x in (source, n)] or [F.lit(""), F.lit(-1)])
        queue = F.when(F.col("source").isNull(), number.get(None, len(largest))).otherwise(F.coalesce(known[F.col("source")], queue))
    # The common queue takes turns between its sources, task by task.
    earlier = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(
        parts.withColumn("queue", queue.cast("long")).withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "mixture-queues"
    )
    held = {row["queue"]: row["tokens"] for row in bases.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    tokens = [held.get(n, 0) for n in range(len(largest) + 1)]
    share = None if weights is None else [*(weights.get(row["source"], 0.0) for row in largest), 0.0]
    bases = small_side(bases.select(F.col("source").alias("own"), F.col("task").alias("part"), "queue", "base"), 1_000_000)
    same = F.col("source").eqNullSafe(F.col("own")) & (F.col("task") == F.col("part"))
    located = tokenised.join(bases, same).select("doc_id", "ids", "queue", (F.col("base") + F.col("before")).alias("at"))
    columns = f"doc_id {ids}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return located.mapInArrow(_placed(Plan(tokens, capacity, share)), columns)
