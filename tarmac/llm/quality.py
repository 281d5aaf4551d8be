"""Quality classifier: overlapping weak labellers teach a hashed linear scorer.

Simple rules each look for one kind of bad text and otherwise abstain; a table of
given labels, where there is one, votes too. Expectation-maximisation over the
counts of all vote patterns estimates how often each labeller is right and with
that the probability that a document is bad. These posteriors train the scorer: a
sum of weights of hashed features (words, word beginnings and the votes of the
rules), each weight the log-odds of finding the feature in bad documents. Features
without clear evidence weigh nothing, so ordinary words don't add up in long texts.

Null and empty texts get no vote and no features and are kept. Labelled documents
that don't exist are ignored, repeated labels of a document count as bad if any is.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tarmac.llm.common import held, stored, text_rows

BUCKETS = 1 << 20
PREFIXES = (3, 4, 5, 6)
WORDS_KEPT = 200_000
RARE = 1e-5  # added to the share of documents with a feature, so that unseen ones have finite odds
SYMBOLS = "#$%&*!|"
STRIPPED = "\"'.,;:!?()[]{}#$%&*|"
RULES = ("repeats", "shouts", "symbols", "cycles")
GIVEN = len(RULES)  # position of the given label among the votes


def rule_votes(words: list[str], text: str) -> tuple[bool, ...]:
    """Votes of ``RULES``: true for bad, false for no opinion."""
    n = len(words)
    if n < 5:
        return (False,) * len(RULES)
    return (
        sum(map(operator.eq, words, words[1:])) > 0.2 * n,
        sum(map(str.isupper, words)) > 0.5 * n,
        sum(text.count(s + " ") for s in SYMBOLS) > 0.25 * n,
        n >= 50 and len(set(words)) < 0.2 * n,
    )


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 200, trust: float = 0.98) -> tuple[dict[tuple[int, ...], float], np.ndarray]:
    """Probability of "bad" for each vote pattern, and each rule's accuracy: how often it is right when it votes.

    A pattern is the rules' votes (0: no opinion, 2: bad) and the given label (0:
    none, 1: good, 2: bad). Given labels are right with probability ``trust`` and
    anchor the classes; the rest follows from the counts by expectation-maximisation.
    Having no opinion says nothing about a document, since each rule looks for one
    kind of bad text only. Rules start out as reliable as labels, with the weight of one vote.
    """
    votes = np.array(list(patterns), dtype=np.int64).reshape(len(patterns), -1)
    counts = np.array(list(patterns.values()), dtype=float)
    cast, given = votes[:, :GIVEN] == 2, votes[:, GIVEN]
    accuracy = np.full(GIVEN, trust)
    for _ in range(rounds):
        odds = cast @ np.log(accuracy / (1 - accuracy))
        bad = np.select([given == 2, given == 1], [trust, 1 - trust], 1 / (1 + np.exp(-odds)))
        new = ((bad * counts) @ cast + trust) / (counts @ cast + 1)
        if np.abs(new - accuracy).max() < 1e-9:
            break
        accuracy = new
    return dict(zip(patterns, bad.tolist())), accuracy


def word_features(word: str) -> set[int]:
    """Buckets of a word and its beginnings, apart from case and punctuation."""
    plain = word.lower().strip(STRIPPED)
    parts = {plain[:n] + "-" for n in PREFIXES if len(plain) > n} | {plain}
    return {crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in parts if plain}


def vote_features(votes: tuple[bool, ...]) -> list[int]:
    """Buckets beyond those of words, one per rule that votes bad."""
    return [BUCKETS + k for k, vote in enumerate(votes) if vote]


def feature_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature in a task, weighted by their posteriors: (feature, bad, good)."""
    bad, good = np.zeros(BUCKETS + len(RULES)), np.zeros(BUCKETS + len(RULES))
    for batch in batches:
        for text, p in zip(batch.column("text").to_pylist(), batch.column("posterior").to_pylist()):
            words = text.split()
            # A rule that votes explains the document, so its words are no evidence.
            own = vote_features(rule_votes(words, text)) or list(set().union(*map(word_features, set(words))))
            bad[own] += p
            good[own] += 1 - p
    found = np.flatnonzero(bad + good)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(bad[found]), pa.array(good[found])], ["feature", "bad", "good"])


def learn_weights(trained: DataFrame, n_bad: float, n_good: float, least_share: float = 0.01) -> dict[int, float]:
    """Weights of the features that tell bad documents apart, from (text, posterior) rows.

    ``n_bad`` and ``n_good`` count the documents that no rule explains, in which
    words are evidence. A feature counts if it is e^3 times as common in the bad ones,
    at least ``least_share`` of them have it, and chance would hardly do that: the
    log-likelihood ratio against an even spread is 8 or more. There are at most as
    many features as buckets.
    """
    sums = trained.mapInArrow(feature_sums, "feature long, bad double, good double").groupBy("feature")
    sums = sums.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log(F.col("bad") / max(n_bad, 1.0) + RARE) - F.log(F.col("good") / max(n_good, 1.0) + RARE)
    even = (n_bad + 1) / (n_bad + n_good + 2)
    enough = (F.col("bad") >= least_share * n_bad) & (F.col("bad") * -math.log(even) >= 8)
    strong = sums.withColumn("weight", odds).where((F.col("weight") > 3) & enough)
    return {r["feature"]: r["weight"] for r in strong.select("feature", "weight").collect()}


def scorer(weights: dict[int, float], start: float = 0.0) -> Callable[[Column], Column]:
    """A column function that adds the weights of a text's features, over its distinct words, to ``start``."""
    table = np.zeros(BUCKETS + len(RULES))
    for feature, weight in weights.items():
        table[feature] = weight
    features = np.flatnonzero(table)
    values = table[features]
    name = hash((features.tobytes(), values.tobytes()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, float] = held(name, dict)
        if len(known) > WORDS_KEPT:
            known.clear()
        weight = dict(zip(features.tolist(), values.tolist()))

        def one(text: str) -> float:
            words = text.split()
            distinct = set(words)
            for word in distinct.difference(known):
                known[word] = sum(weight.get(f, 0.0) for f in word_features(word))
            return start + sum(map(known.__getitem__, distinct)) + sum(weight.get(f, 0.0) for f in vote_features(rule_votes(words, text)))

        return pd.Series([one(text or "") for text in texts], dtype="float64")

    return score


VOTED = StructType([StructField("votes", ArrayType(IntegerType())), StructField("sketch", StringType())])


@F.pandas_udf(VOTED)
def voted(texts: pd.Series) -> pd.DataFrame:
    """Votes of the rules on each text (2: bad, 0: no opinion) and its longest word in context, which near copies share."""
    rows = []
    for text in texts:
        words = (text or "").split()
        most = max(map(len, words), default=0)
        at = next((k for k, word in enumerate(words) if len(word) == most), 0)
        rows.append(([2 * vote for vote in rule_votes(words, text or "")], " ".join(words[max(0, at - 1) : at + 2])))
    return pd.DataFrame(rows, columns=["votes", "sketch"])


def fit(docs: DataFrame, labels: DataFrame, training_documents: int = 40_000) -> Callable[[Column], Column]:
    """Train the scorer on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality, toxic).

    The labellers are judged over all documents. The scorer learns from documents
    with any vote, about ``training_documents`` of them picked by a hash of their id:
    that bound keeps training cheap however many labels there are.
    """
    wrong = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    given = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.when(wrong, 2).otherwise(1)).alias("given"))
    votes = stored(docs.select("doc_id", voted("text").alias("voted")).select("doc_id", "voted.*"), "quality-votes")
    votes = votes.join(given, "doc_id", "left").withColumn("votes", F.concat("votes", F.array(F.coalesce("given", F.lit(0)))))
    votes = stored(votes.select("doc_id", "votes", "sketch"), "quality-votes")
    patterns = {tuple(r["votes"]): r["n"] for r in votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not patterns:
        return scorer({})
    posteriors, _ = estimate(patterns)
    judged = {v: p for v, p in posteriors.items() if any(v)}
    if not judged:
        return scorer({})
    share = min(1.0, training_documents / sum(patterns[v] for v in judged))
    table = docs.sparkSession.createDataFrame([(list(v), p) for v, p in judged.items()], "votes array<int>, posterior double")
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    # One document per sketch: a text copied many times would make its own words look like evidence.
    sample = votes.where(picked).join(F.broadcast(table), "votes")
    sample = sample.groupBy("votes", "posterior", "sketch").agg(F.min("doc_id").alias("doc_id"))
    sample = stored(sample, "quality-sample")
    plain = sample.where(~F.exists(F.slice("votes", 1, GIVEN), lambda v: v == 2))
    n_bad, n = plain.agg(F.coalesce(F.sum("posterior"), F.lit(0.0)), F.count(F.lit(1))).first()
    rows = docs.join(F.broadcast(sample.select("doc_id", "posterior")), "doc_id").select("text", "posterior")
    # Start from how rare bad documents are; where most labels are bad ones, that says nothing about the rest.
    start = min(0.0, math.log(max(n_bad, 1.0) / max(n - n_bad, 1.0)))
    return scorer(learn_weights(rows, n_bad, n - n_bad), start)


def rated_documents(documents: DataFrame, labels: DataFrame, threshold: float = 3.85) -> DataFrame:
    """(doc_id, score, rejected) of every document; one is rejected from ``threshold`` on.

    The score is about the log-odds of a bad document: 3.85 is nearly as sure as a label that says so.
    """
    docs = text_rows(documents, "doc_id", "text")
    score = fit(docs, labels)
    return docs.select("doc_id", score("text").alias("score")).withColumn("rejected", F.col("score") >= threshold)


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 3.85) -> DataFrame:
    """``documents`` without the rejected ones; all columns stay."""
    score = fit(text_rows(documents, "doc_id", "text"), labels)
    return documents.where(score(F.col("text")) < threshold)
