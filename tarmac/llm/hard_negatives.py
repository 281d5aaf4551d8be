"""Hard negatives: rows of another label that look almost as much like an anchor as its positives do.

Vectors are rotated at random and written as one-bit codes: the signs of the rotated
entries, then the signs of what is left after a step towards them, with half the step
each time. The codes' weighted sum points almost where the vector does; its alignment
with the vector is stored, and so is the length of the remainder. Counting the bits in
which two vectors' codes differ estimates their inner product, and by the Cauchy-Schwarz
inequality the true value lies within a known distance of the estimate.
Only pairs whose interval reaches the wanted scores are scored, in whole numbers.

The anchors are searched against all rows in blocks: every block of rows meets every
block of anchors, and hands on its few best rows per anchor. Nothing is approximate;
the codes only save work.

Rows without an id, a label or a usable vector take no part, and vectors of another
length than most don't either. Rows that share an id count as one, the one with the
smallest label and then vector. Equal scores are ordered by id. An anchor alone with
its label has no positives, and then no negatives. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored
from tarmac.llm.vectors import common_length, fixed_point, matrix

CODES = 6
ROWS_A_BLOCK = 8192
ANCHORS_A_BLOCK = 1024
ANCHORS_AT_ONCE = 16
BLOCK = "ids binary, labels binary, vectors binary, target_ids binary, targets binary, codes binary, alignments binary, rests binary"
OUTPUT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Block:
    """Some rows with their codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray  # (rows, width) whole numbers
    target_ids: np.ndarray  # (rows, positives) of anchors; no columns for other rows
    targets: np.ndarray  # and their scores
    codes: np.ndarray  # (rows, CODES, words of 64 bits)
    alignments: np.ndarray  # what to multiply the codes' sum by to come closest to the vector
    rests: np.ndarray  # length of what that leaves over, rounded up

    @classmethod
    def read(cls, row: dict[str, bytes]) -> Block:
        ids = np.frombuffer(row["ids"], np.int64)
        shaped = lambda name, kind, *shape: np.frombuffer(row[name], kind).reshape(len(ids), *shape)
        return cls(
            ids,
            np.frombuffer(row["labels"], np.int64),
            shaped("vectors", np.int64, -1),
            shaped("target_ids", np.int64, -1),
            shaped("targets", np.int64, -1),
            shaped("codes", np.uint64, CODES, -1),
            shaped("alignments", np.float64),
            shaped("rests", np.float64),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.vectors.astype(float), axis=1)


def rotation(width: int, seed: int = 7) -> np.ndarray:
    """Random orthonormal rows that turn vectors into ones of the next multiple of 64 entries."""
    bits = -(-width // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0][:width]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignments, rests) of the rows of ``vectors``."""
    turned = vectors @ turn
    rest, sums, codes = turned.copy(), np.zeros_like(turned), []
    step = np.abs(turned).max(axis=1, keepdims=True) / 2
    for k in range(CODES):
        positive = rest >= 0
        signs = np.where(positive, 1.0, -1.0)
        rest -= signs * step / 2**k
        sums += signs * 2.0 ** (CODES - 1 - k)
        codes.append(np.packbits(positive, axis=1).view(np.uint64))
    alignments = (turned * sums).sum(axis=1) / (sums * sums).sum(axis=1)
    # Rounding errors of the steps above are far below this margin.
    margin = 1e-9 * np.linalg.norm(vectors, axis=1)
    return np.stack(codes, axis=1), alignments, np.linalg.norm(turned - alignments[:, None] * sums, axis=1) + margin


def intervals(anchors: Block, rows: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of every anchor with every row."""
    words = rows.codes.shape[2]
    differing = np.zeros((len(anchors.ids), len(rows.ids)), dtype=np.int64)
    for k in range(CODES):
        for j in range(CODES):
            for word in range(words):
                count = np.bitwise_count(anchors.codes[:, None, j, word] ^ rows.codes[None, :, k, word])
                differing += count.astype(np.int32) << 2 * CODES - 2 - j - k
    of_sums = 64 * words * (2**CODES - 1) ** 2 - 2 * differing  # inner products of the codes' sums
    estimate = of_sums * (anchors.alignments[:, None] * rows.alignments[None, :])
    # What the codes leave over on one side meets at most the full length of the other.
    lengths = rows.lengths[None, :]
    slack = (anchors.lengths + anchors.rests)[:, None] * (rows.rests[None, :] + 1e-9 * lengths) + anchors.rests[:, None] * lengths
    return estimate - slack, estimate + slack


def scores(anchors: Block, rows: Block, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Exact inner products of anchors[a] and rows[r]."""
    parts = [slice(at, at + 100_000) for at in range(0, len(a), 100_000)]
    return np.concatenate([np.einsum("ij,ij->i", anchors.vectors[a[p]], rows.vectors[r[p]]) for p in parts] or [np.zeros(0, np.int64)])


def firsts(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` best entries of each group, by falling score, then id."""
    order = np.lexsort((ids, -score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < most]


def _packed(rows: DataFrame, width: int, size: int) -> DataFrame:
    """``rows`` (vec_id, label, x, target_ids, targets) as blocks of up to ``size`` rows with their codes."""
    turn = rotation(width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def blocks(least: int) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            while table.num_rows >= least:
                own, table = table.slice(0, size), table.slice(size)
                x = matrix(own["x"].combine_chunks(), width)
                numbers = [own[c].to_numpy() for c in ("vec_id", "label")]
                lists = [own[c].combine_chunks().flatten().to_numpy() for c in ("target_ids", "targets")]
                arrays = (*numbers, x, *lists, *encode(x.astype(float), turn))
                names = [c.split()[0] for c in BLOCK.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names)
            held.extend(table.to_batches())

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= size:
                yield from blocks(size)
        if held:
            yield from blocks(1)

    return rows.select("vec_id", "label", "x", "target_ids", "targets").mapInArrow(pack, BLOCK)


def _search(rows: DataFrame, anchors: DataFrame, find: Callable[[Block, Block], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """What ``find`` returns for every block of rows and every block of anchors."""
    wanted = anchors.select(F.struct("*").alias("anchors"))
    pairs = rows.select(F.struct("*").alias("rows")).crossJoin(wanted)  # a few blocks, not rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                pair = batch.slice(at, 1).to_pylist()[0]
                every, own = Block.read(pair["anchors"]), Block.read(pair["rows"])
                for start in range(0, len(every.ids), ANCHORS_AT_ONCE):
                    part = slice(start, start + ANCHORS_AT_ONCE)
                    few = Block(*(getattr(every, f)[part] for f in Block.__dataclass_fields__))
                    found = find(few, own)
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in found.values()], list(found))

    return pairs.mapInArrow(search, schema)


def _best(found: DataFrame, groups: list[str], most: int) -> DataFrame:
    """The ``most`` best rows of each group with their ``rank`` from 1."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _anchor_blocks(anchors: DataFrame, width: int) -> DataFrame:
    """``anchors`` as full blocks in few partitions, written once because every partition of rows reads them."""
    parts = anchors.count() // (4 * ANCHORS_A_BLOCK) + 1
    return stored(_packed(anchors.repartition(parts), width, ANCHORS_A_BLOCK), "anchor-blocks")


def positives_of(rows: DataFrame, anchors: DataFrame, most: int) -> DataFrame:
    """The ``most`` best other rows of each anchor's own label: (anchor_id, vec_id, score, rank)."""

    def find(anchors: Block, rows: Block) -> dict[str, np.ndarray]:
        low, high = intervals(anchors, rows)
        own = (anchors.labels[:, None] == rows.labels[None, :]) & (anchors.ids[:, None] != rows.ids[None, :])
        low[~own] = -np.inf
        if low.shape[1] > most:  # rows that cannot reach the surest ones are out
            surest = np.partition(low, -most, axis=1)[:, -most]
            own &= high >= surest[:, None]
        a, r = np.nonzero(own)
        score = scores(anchors, rows, a, r)
        kept = firsts(a, score, rows.ids[r], most)
        return {"anchor_id": anchors.ids[a[kept]], "vec_id": rows.ids[r[kept]], "score": score[kept]}

    return _best(_search(rows, anchors, find, "anchor_id long, vec_id long, score long"), ["anchor_id"], most)


def negatives_of(rows: DataFrame, anchors: DataFrame, most: int, least_percent: int) -> DataFrame:
    """The ``most`` best rows of another label for each target of each anchor, scoring from ``least_percent`` of it up to all of it.

    (anchor_id, positive_id, positive_score, vec_id, score, rank)
    """

    def find(anchors: Block, rows: Block) -> dict[str, np.ndarray]:
        low, high = intervals(anchors, rows)
        from_, to = anchors.targets.min(axis=1, where=anchors.targets >= 0, initial=np.iinfo(np.int64).max), anchors.targets.max(axis=1)
        reached = (100 * high >= least_percent * from_[:, None].astype(float)) & (low <= to[:, None])
        a, r = np.nonzero(reached & (anchors.labels[:, None] != rows.labels[None, :]))
        score = scores(anchors, rows, a, r)
        parts = []
        for k in range(anchors.targets.shape[1]):
            target = anchors.targets[a, k]
            fits = np.flatnonzero((least_percent * target <= 100 * score) & (score <= target))
            kept = fits[firsts(a[fits], score[fits], rows.ids[r[fits]], most)]
            parts.append((anchors.ids[a[kept]], anchors.target_ids[a[kept], k], target[kept], rows.ids[r[kept]], score[kept]))
        names = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
        return {name: np.concatenate(columns) for name, columns in zip(names, zip(*parts))}

    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    return _best(_search(rows, anchors, find, schema), ["anchor_id", "positive_id", "positive_score"], most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for each anchor and positive of ``vectors`` (vec_id, label and a vector column).

    An anchor's positives are its ``positives`` best rows of its own label; their
    negatives are the ``negatives`` best rows of other labels that score at least
    ``least_percent`` of the positive and no more than it. ``is_anchor`` is a
    condition on vec_id. Entries become floor(scale * entry) first.

    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    """
    x = fixed_point(F.col(vector_col), scale)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.alias("x")).dropna()
    width = common_length(rows, "x")
    rows = rows.where(F.size("x") == width).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
    rows = stored(rows.select("vec_id", "row.*"), "vectors")
    if not width:
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    none = F.array().cast("array<long>")
    blocks = stored(_packed(rows.withColumns({"target_ids": none, "targets": none}), width, ROWS_A_BLOCK), "vector-blocks")
    anchors = rows.where(is_anchor).withColumns({"target_ids": none, "targets": none})
    best = positives_of(blocks, _anchor_blocks(anchors, width), positives)
    best = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))

    def filled(field: str) -> Column:
        """One entry per positive; where there are fewer, -1, a score that no negative can match."""
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.coalesce(F.get("best", k)[field], F.lit(-1)))

    targets = best.select(F.col("anchor_id").alias("vec_id"), filled("vec_id").alias("target_ids"), filled("score").alias("targets"))
    targets = stored(rows.join(targets, "vec_id"), "anchors")
    found = negatives_of(blocks, _anchor_blocks(targets, width), negatives, least_percent)
    return found.select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
