"""Packing: fill fixed windows with documents so that little is padded.

Documents are cut at full windows; what remains of each is a piece of known
length. From the histogram of lengths, shallow combinations of two or three
lengths that fill a window are listed, and non-negative least squares finds how
often to repeat each so that together they use up the histogram. The counts are
rounded down and the pieces left over are packed greedily, longest first.

The plan depends on the histogram alone, which has at most one entry per length.
Pieces are then numbered within their length and look up their place in the plan.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import numbered, stored, text_rows
from tarmac.llm.tokens import WordEncoder, ready, tokenizer_bytes

WINDOW = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


def combinations(lengths: np.ndarray, window: int, partners: int = 12) -> np.ndarray:
    """Rows of up to three of ``lengths`` (0: none) that fill ``window`` as far as the lengths allow.

    Every length is listed alone, with the longest second length that fits, and
    with ``partners`` evenly spread second lengths, each completed by the longest
    third that fits.
    """
    longest = np.zeros(window + 1, dtype=np.int64)
    longest[lengths] = lengths
    longest = np.maximum.accumulate(longest)  # the longest given length up to each size
    pairs = np.stack([lengths, longest[window - lengths], np.zeros_like(lengths)], axis=1)
    first = np.repeat(lengths, partners)
    share = np.tile(np.arange(1, partners + 1) / (partners + 1), len(lengths))
    second = longest[((window - first) * share).astype(np.int64)]
    triples = np.stack([first, second, longest[window - first - second]], axis=1)
    return np.unique(np.sort(np.concatenate([pairs, triples]), axis=1)[:, ::-1], axis=0)


def repeats(combos: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: x >= 0 with the lengths in ``combos``, x times each, close to ``histogram``.

    Multiplicative updates keep x non-negative and only touch the few lengths of each combination.
    """
    used = combos > 0
    wanted = np.where(used, histogram[combos], 0).sum(axis=1).astype(float)
    x = wanted / np.maximum(1, used.sum(axis=1)) / 10
    for _ in range(rounds):
        made = np.bincount(combos.ravel(), weights=np.repeat(x, combos.shape[1]), minlength=len(histogram))
        have = np.where(used, made[combos], 0).sum(axis=1)
        x *= wanted / np.maximum(have, 1e-9)
    return x


def plan_sequences(histogram: np.ndarray, window: int = WINDOW) -> pd.DataFrame:
    """Places for every piece: rows (length, first, count, sequence, offset).

    Pieces ``first`` to ``first + count - 1`` of ``length`` go to consecutive
    sequences from ``sequence`` on, at ``offset``. ``histogram[n]`` counts the
    pieces of length n.
    """
    left = histogram.astype(np.int64).copy()
    taken = np.zeros_like(left)
    rows: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def place(pattern: list[int], count: int) -> None:
        nonlocal sequence
        offset = 0
        for length in pattern:
            rows.append((length, int(taken[length]), count, sequence, offset))
            taken[length] += count
            left[length] -= count
            offset += length
        sequence += count

    if left[window]:
        place([window], int(left[window]))
    lengths = np.flatnonzero(left)
    if len(lengths):
        combos = combinations(lengths, window)
        combos = combos[combos.sum(axis=1) >= window - window // 128]
        x = repeats(combos, left) if len(combos) else np.zeros(0)
        for k in np.argsort(-x, kind="stable"):
            if x[k] < 1:
                break
            pattern = [int(n) for n in combos[k] if n]
            fits = min(left[n] // pattern.count(n) for n in pattern)
            if count := int(min(np.floor(x[k]), fits)):
                place(pattern, count)
    while left.any():
        free = left.copy()
        room, pattern = window, []
        while room and len(fitting := np.flatnonzero(free[: room + 1])):
            length = int(fitting[-1])
            copies = int(min(free[length], room // length))
            pattern += [length] * copies
            free[length] -= copies
            room -= copies * length
        place(pattern, int(min(left[n] // pattern.count(n) for n in set(pattern))))
    return pd.DataFrame(rows, columns=["length", "first", "count", "sequence", "offset"])


def cut_texts(docs: DataFrame, window: int, folder: str | None) -> DataFrame:
    """Pieces of at most ``window`` tokens of every text: (doc_id, start, length, ids_crc32, doc_tokens)."""
    content = tokenizer_bytes(VOCABULARY, folder)

    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        encoder, end = ready(WordEncoder, content), np.asarray([END_ID], dtype="<u4").tobytes()

        def pieces(text: str) -> list[dict[str, int]]:
            ids = memoryview(encoder.ids(text) + end)
            parts = [(at, ids[at : at + 4 * window]) for at in range(0, len(ids), 4 * window)]
            return [
                {"start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4}
                for at, part in parts
            ]

        return texts.map(pieces)

    return text_rows(docs, "doc_id", "text").select("doc_id", F.inline(cut("text")))


def pack_documents(documents: DataFrame, window: int = WINDOW, folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens; one row per piece.

    A document is the ids of its text (null: none) and one end id. Columns:
    doc_id, start (the document's ids before the piece), length, ids_crc32,
    doc_tokens, sequence_id and offset (where the piece begins there). Repeated
    rows are packed one by one; an empty table gives an empty result.
    """
    pieces = stored(cut_texts(documents, window, folder), "packing-pieces")
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in counts:
        histogram[row["length"]] = row["n"]
    plan = plan_sequences(histogram, window).sort_values(["length", "first"])
    # Length and number make one ascending key, so a piece finds its row of the plan by bisection.
    shift = 1 << 48
    keys = (plan["length"] * shift + plan["first"]).to_numpy(np.int64)
    firsts, sequences, offsets = (plan[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * shift + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number.to_numpy() - firsts[at], "offset": offsets[at]})

    ranked = numbered(pieces, ["length"], ["doc_id", "start", "ids_crc32"], "number")
    return ranked.withColumn("place", placed("length", "number")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"
    )
