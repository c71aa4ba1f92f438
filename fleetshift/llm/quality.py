"""Quality rules with a verdict per host.

Every text is measured against simple rules.  Failures are then counted per
host, each host's failure rate is shrunk towards the fleet-wide rate with a
beta prior fitted to all hosts, and documents of hosts whose shrunk rate is
too high are rejected along with the documents that fail by themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..workspace import cut_lineage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a window of ``window`` words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(numbers) == len(words):
        return 0
    same = ids[:n]  # a number for each distinct run of 1, 2, ... words
    for i in range(1, window):
        same = np.unique(same * len(numbers) + ids[i:n + i], return_inverse=True)[1]
    starts = np.bincount(same)[same] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:n] += starts
    edges[window:] -= starts
    return int((np.cumsum(edges) > 0).sum())


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measure(text: pa.Array) -> pa.Array:
    """The rule measures of each text; a NULL text has no words."""
    rows = []
    for chars, data in zip(pc.fill_null(pc.utf8_length(text), 0).to_pylist(),
                           text.cast(pa.large_binary())):
        data = data.as_py() or b""
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        rows.append((len(words), chars - len(data) + len(data.translate(None, WHITE)),
                     len(data) - len(data.translate(None, SYMBOLS)),
                     len(lines) - len(set(lines)), repeated_words(words)))
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))


def fails(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Whether a measured document fails by itself: too short, or too repetitive."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by a beta prior.

    The prior's mean is the overall failure rate.  Its strength comes from how
    far host rates spread beyond what chance alone explains (the method of
    moments); hosts that differ by chance only all get the overall rate.
    """
    hosts = cut_lineage(measured.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("host_docs"),
        F.sum(F.col("base_failed").cast("long")).alias("host_failures")))
    n, k = F.col("host_docs"), F.col("host_failures")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.count("*").alias("hosts"),
                      F.sum(n * n).cast("double").alias("nn"),
                      F.sum(k * k / n).alias("kk")).first()
    docs = float(total["n"] or 0)
    mean = (total["k"] or 0) / docs if docs else 0.0
    chance = mean * (1 - mean)
    free = docs - (total["nn"] or 0.0) / docs if docs else 0.0
    between = ((total["kk"] or 0.0) - docs * mean * mean - (total["hosts"] - 1) * chance)
    spread = between / free if free > 0 else 0.0
    if spread <= 0 or chance == 0:
        return hosts.withColumn("host_rate", F.lit(mean))
    strength = max(chance / spread - 1, 0.0)
    return hosts.withColumn("host_rate", (k + mean * strength) / (n + strength))


def assess(docs: DataFrame, text: str = "text", host: str = "source",
           max_host_rate: float = 0.5) -> DataFrame:
    """Add the rule measures, ``base_failed``, ``host_rate`` and ``kept`` to every document.

    A document is kept unless it fails by itself or its host's shrunk failure
    rate exceeds ``max_host_rate``.  Documents without a host form one host.
    A NULL or empty text has no words and fails.  Repeated rows are judged
    alike, an empty table gives an empty result, and columns that bear the
    name of a result column are replaced.  Texts are measured once for the
    host rates and once for the result, which is cheaper than storing or
    shuffling them.
    """
    def measured(df: DataFrame) -> DataFrame:
        df = df.withColumn("_measures", measure(F.col(text)))
        return (df.withColumns({m: F.col("_measures")[m] for m in MEASURES}).drop("_measures")
                .withColumn("base_failed", fails()))

    hosts = host_rates(measured(docs.select(text, host)), host).select(
        "_host", F.col("host_rate").alias("_rate"))
    out = measured(docs.drop("host_rate", "kept", "_host", "_rate"))
    return (out.join(hosts, out[host].eqNullSafe(hosts["_host"]), "left")
            .withColumn("host_rate", F.col("_rate"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("_rate") <= max_host_rate))
            .drop("_host", "_rate"))
