"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

Few texts are ever confirmed as toxic, and a text without a mark may be toxic
too.  So no text counts as a negative example: the classifiers minimise the
non-negative positive-unlabelled risk

    prior * R(toxic, 1) + max(0, R(unlabelled, 0) - prior * R(toxic, 0))

where ``prior`` is the share of toxic texts among all labelled ones.  Each
classifier is logistic regression in numpy over words and their beginnings and
endings, fitted in its own task on its own bounded sample.  Every text is then
scored whole by the mean of the classifiers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters stay, A to Z in lower case; all other ASCII characters part words.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
STEP = 0.05          # step size of the optimiser
LEAST_GAIN = 5       # standard errors by which a part's shares must differ


def words(text: str | None) -> set[bytes]:
    """The different words of a whole text; a NULL text has none."""
    return set((text or "").encode("utf-8", "replace").translate(LETTERS).split())


def parts(word: bytes) -> set[bytes]:
    """A word and its beginnings and endings of three to six bytes, marked by a hyphen where it is cut."""
    cuts = range(3, min(6, len(word) - 1) + 1)
    return {word, *(word[:n] + b"-" for n in cuts), *(b"-" + word[-n:] for n in cuts)}


@dataclass
class Classifier:
    """Weights of word parts, counted once for each different word, and the log-odds of a text without any."""

    weights: dict[bytes, float]
    bias: float


def part_numbers(texts: list[set[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """The parts of all words of each text as numbers, repeats included, and the parts in their order."""
    numbers: dict[bytes, int] = {}
    known: dict[bytes, list[int]] = {}
    out = []
    for text in texts:
        found: list[int] = []
        for word in text:
            if word not in known:
                known[word] = [numbers.setdefault(p, len(numbers)) for p in parts(word)]
            found += known[word]
        out.append(np.array(found, np.int64))
    return out, list(numbers)


def telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray], size: int, most: int) -> np.ndarray:
    """Parts whose share of texts differs clearly between toxic and unlabelled texts, the clearest first.

    The difference counts in standard errors; parts found in fewer than five toxic texts are left out.
    """
    p, q = (np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=size)
            for texts in (toxic, unlabelled))
    n, m = len(toxic), len(unlabelled)
    both = (p + q + 1) / (n + m + 2)
    gain = np.abs(p / n - q / m) / np.sqrt(both * (1 - both) * (1 / n + 1 / m))
    gain[p < 5] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return best[gain[best] > LEAST_GAIN]


def fit(toxic: list[set], unlabelled: list[set], prior: float, most: int = 1000, steps: int = 200,
        decay: float = 1e-4) -> Classifier:
    """Logistic regression under the non-negative positive-unlabelled risk.

    Where the estimated risk of the unseen negatives turns negative, the model has
    begun to learn the unlabelled texts by heart; the step then only raises that
    estimate again.  Without toxic or unlabelled texts every score is the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    bias = float(np.log(prior / (1 - prior)))
    numbers, names = part_numbers(toxic + unlabelled)
    chosen = telling(numbers[:len(toxic)], numbers[len(toxic):], len(names), most) if toxic and unlabelled else []
    if not len(chosen):
        return Classifier({}, bias)
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    both = np.ones((len(numbers), len(chosen) + 1), np.float32)
    for row, found in zip(both, numbers):
        at = place[found]
        row[:-1] = np.bincount(at[at >= 0], minlength=len(chosen))
    x, u = both[:len(toxic)], both[len(toxic):]
    theta = np.zeros(x.shape[1], np.float32)
    theta[-1] = bias
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gx, gu = x @ theta, u @ theta
        sx, su = 1 / (1 + np.exp(-gx)), 1 / (1 + np.exp(-gu))
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gx).mean()
        down = su @ u / len(u) - prior * (sx @ x) / len(x)
        grad = -down if negative < 0 else prior * ((sx - 1) @ x) / len(x) + down
        grad = grad + decay * theta
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
        theta = theta - STEP * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Classifier({names[i]: float(w) for i, w in zip(chosen, theta)}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          classifiers: int = 4, most_toxic: int = 2000, most_unlabelled: int = 4000) -> list[Classifier]:
    """Fit classifiers on texts of ``docs``, each on its own sample.

    ``labels`` has the key and a label, 1 for confirmed toxic texts.  A sample has about
    ``most_toxic`` of these and ``most_unlabelled`` texts of ``docs`` whatever their label,
    or fewer if there are no more; rows with one key count once.  The prior comes from all labels.  A key with several
    labels is toxic if one of them is 1; rows without a key are not learnt from.  Without
    any toxic text, one classifier is returned that gives every text the prior.
    """
    known = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(key).alias("_key")).agg(F.max(F.col(label)).alias("_label")))
    n, toxic = known.agg(F.count("*"), F.count_if(F.col("_label") == 1)).first()
    prior = toxic / n if n else 0.0
    place = F.pmod(F.xxhash64("_key", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = min(1.0, classifiers * most_toxic / max(toxic, 1))
    confirmed = known.where((F.col("_label") == 1) & (place < share)).select("_key", F.lit(True).alias("_toxic"))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    share = min(1.0, classifiers * most_unlabelled / max(rows.count(), 1))
    roles = F.array_compact(F.array(F.when(F.col("_toxic"), F.lit(True)), F.when(place < share, F.lit(False))))
    # the confirmed keys are broadcast: about classifiers * most_toxic of them, whatever the input
    sample = (rows.join(F.broadcast(confirmed), "_key", "left")
              .select("_key", "_text", F.explode(roles).alias("_toxic")).dropDuplicates(["_key", "_toxic"])
              .withColumn("_group", F.pmod(F.xxhash64("_key"), F.lit(classifiers))))

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        found = [[words(t) for t in group["_text"][group["_toxic"] == kind]] for kind in (True, False)]
        return pd.DataFrame({"model": [pickle.dumps(fit(*found, prior))]})

    models = sample.groupBy("_group").applyInPandas(fit_group, "model binary").collect()
    found = [m for m in (pickle.loads(row["model"]) for row in models) if m.weights]
    return found or [fit([], [], prior)]


def score(docs: DataFrame, classifiers: list[Classifier], text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic, the mean over the classifiers; no other column counts.

    Whole texts are scored.  A NULL or empty text has no words and gets what the classifiers
    give to any text without telling words.
    """
    weights: dict[bytes, np.ndarray] = {}
    for i, model in enumerate(classifiers):
        for part, weight in model.weights.items():
            weights.setdefault(part, np.zeros(len(classifiers)))[i] = weight
    bias = np.array([m.bias for m in classifiers])

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, np.ndarray | None] = {}
        for batch in batches:
            out = []
            for value in batch:
                odds = bias.copy()
                for word in words(value):
                    if word not in known:
                        telling = [weights[p] for p in parts(word) if p in weights]
                        known[word] = sum(telling) if telling else None
                    if known[word] is not None:
                        odds += known[word]
                out.append(float(np.mean(1 / (1 + np.exp(-np.clip(odds, -500, 500))))))
                if len(known) > 500_000:
                    known.clear()
            yield pd.Series(out, dtype="float64")

    return docs.withColumn(name, probability(F.col(text)))


def held_out(key: Column) -> Column:
    """A fixed quarter of all documents, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
