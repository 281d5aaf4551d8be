"""Document fingerprints: Bloom filters of a text's most improbable byte windows.

Each window of 32 bytes is ranked by how rare its entropy is in the corpus. The
rarest window of every run of 64 is a feature, so features depend on what stands
around them and not on where it stands. They are entered in text order into a
chain of Bloom filters, a new one whenever the last is full. Two texts are compared
filter by filter: the bits they share, less those shared by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tarmac.llm.common import text_rows

WINDOW = 32
RUN = 64
PAIRS = WINDOW * (WINDOW - 1) // 2
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio: spreads bits when multiplied
BYTE_VALUES = np.cumsum(np.full(256, MIX)) ^ np.cumsum(np.full(256, MIX)) >> np.uint64(29)


def padded(text: str) -> np.ndarray:
    """UTF-8 bytes of ``text``; short texts are filled up with zeros to one run of windows."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return np.pad(data, (0, max(0, WINDOW + RUN - 1 - len(data))))


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """Pairs of equal bytes in each window: 0 at the highest (collision) entropy, ``PAIRS`` at none."""
    before = np.zeros(len(data), dtype=np.uint8)  # equal bytes among the window's earlier ones
    after = np.zeros(len(data), dtype=np.uint8)
    for gap in range(1, WINDOW):
        same = data[gap:] == data[:-gap]
        before[gap:] += same
        after[:-gap] += same
    total = np.cumsum(before, dtype=np.int64)
    gone = np.concatenate([[0], np.cumsum(after[: len(data) - WINDOW], dtype=np.int64)])
    return total[WINDOW - 1 :] - gone


def window_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of each window, built from the hashes of its halves."""
    out, width = BYTE_VALUES[data], 1
    factor = MIX
    while width < WINDOW:
        out = out[:-width] * factor + out[width:]
        factor = factor * factor
        width *= 2
    return (out ^ out >> np.uint64(31)) * MIX


def features(text: str, ranks: np.ndarray) -> np.ndarray:
    """The rarest window of each run, in text order; ``ranks`` gives the rarity of each count of equal pairs."""
    data = padded(text)
    keys = ranks[equal_pairs(data)].astype(np.uint64) << np.uint64(54) | window_hashes(data) >> np.uint64(10)
    width = 1
    while width < RUN:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def filters(found: np.ndarray) -> bytes:
    """The chain of Bloom filters that holds the features ``found``."""
    chain = np.arange(len(found)) // FEATURES_PER_FILTER
    bits = np.zeros((chain[-1] + 1) * FILTER_BYTES * 8, dtype=bool)
    mixed = found * MIX
    for k in range(BITS_PER_FEATURE):
        place = mixed >> np.uint64(9 + 11 * k) & np.uint64(FILTER_BYTES * 8 - 1)
        bits[chain * FILTER_BYTES * 8 + place.astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def likeness_of(a: bytes, b: bytes) -> float:
    """Share of common bits beyond chance, from 0 to 1; each filter of the shorter chain takes its best match."""
    if a == b:
        return 1.0
    x, y = sorted((np.frombuffer(f, dtype=np.uint64).reshape(-1, FILTER_BYTES // 8) for f in (a, b)), key=len)
    nx, ny = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (x, y))
    best = np.zeros(len(x))
    for k, (own, n) in enumerate(zip(x, nx)):
        common = np.bitwise_count(own & y).sum(axis=1, dtype=np.int64)
        chance = n * ny / (FILTER_BYTES * 8)
        best[k] = max(0.0, ((common - chance) / np.maximum(np.minimum(n, ny) - chance, 1)).max())
    return float(min(1.0, (best * nx).sum() / nx.sum()))


def rarity_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each count of equal pairs over all windows of the corpus, the rarest first; its size is fixed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PAIRS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(equal_pairs(padded(text.as_py())), minlength=PAIRS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PAIRS + 1)), pa.array(total)], ["pairs", "n"])

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sums = texts.mapInArrow(counted, "pairs long, n long").groupBy("pairs").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(PAIRS + 1, dtype=np.int64)
    for row in sums:
        totals[row["pairs"]] = row["n"]
    return np.argsort(np.argsort(totals, kind="stable"), kind="stable")


def fingerprinter(ranks: np.ndarray) -> Callable[[Column], Column]:
    """A column function that gives the fingerprint of each text, as bytes; null texts are empty."""

    @F.pandas_udf("binary")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: filters(features(text or "", ranks)))

    return fingerprint


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprints, from 0 to 1."""
    return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype="float64")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document. Equal texts have equal fingerprints; an empty table gives an empty result."""
    fingerprint = fingerprinter(rarity_ranks(docs, text_col))
    return text_rows(docs, id_col, text_col).select("doc_id", fingerprint("text").alias("fingerprint"))
