"""Near-copy detection between articles: word shingles, banded MinHash
candidates, exact Jaccard similarity.

Per document, an Arrow-batched pandas UDF (a small helper) splits the
lower-cased text on Python whitespace, forms the shingles and computes a
MinHash signature with numpy: ``bands * rows`` universal hashes (Carter-Wegman,
modulo 2^31 - 1) of a CRC32 of each shingle, minimised over the shingles. Everything between documents
runs in Spark: two texts become candidates when all ``rows`` values of some
band agree (an equi-join on (band, band hash)), which for 20 bands of 5
finds a pair of similarity 0.8 with probability above 0.999 and one of 0.3
with probability about 0.05. Texts with the very same shingle set are first
collapsed to one representative, so a large group of exact copies costs one
signature and its pairs are produced only as the output itself requires.
Every candidate's similarity is computed exactly from the shingle sets.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 5
# Universal hashes (a * x + b) mod p over the Mersenne prime p = 2^31 - 1,
# with fixed random coefficients a, b in [1, p); products stay below 2^62.
_PRIME = (1 << 31) - 1
_rng = np.random.default_rng(20_240_601)
HASH_A = _rng.integers(1, _PRIME, size=BANDS * ROWS, dtype=np.uint64)
HASH_B = _rng.integers(1, _PRIME, size=BANDS * ROWS, dtype=np.uint64)


def shingle_set(text: str | None, k: int = SHINGLE_WORDS) -> list[str]:
    """Distinct sets of ``k`` consecutive words (lower-cased, split on
    Python whitespace); under ``k`` words, one shingle of all its words."""
    words = (text or "").lower().split()
    if not words:
        return []
    if len(words) < k:
        return [" ".join(words)]
    return sorted({" ".join(words[i : i + k]) for i in range(len(words) - k + 1)})


def minhash(shingle_list: list[str]) -> list[int]:
    x = np.fromiter(
        (zlib.crc32(s.encode("utf-8")) % _PRIME for s in shingle_list), dtype=np.uint64, count=len(shingle_list)
    )
    values = (HASH_A[:, None] * x[None, :] + HASH_B[:, None]) % np.uint64(_PRIME)
    return [int(v) for v in values.min(axis=1)]


_SIGNED = StructType(
    [StructField("shingles", ArrayType(StringType())), StructField("sig", ArrayType(LongType()))]
)


@F.pandas_udf(_SIGNED)
def shingles_and_signature(text: pd.Series) -> pd.DataFrame:
    sets = [shingle_set(t) for t in text]
    sigs = [minhash(s) if s else [] for s in sets]
    return pd.DataFrame({"shingles": sets, "sig": sigs})


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)).cast("double") / F.size(F.array_union(a, b)).cast("double")


def near_duplicates(docs: DataFrame, min_similarity: float = 0.7, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs ``(id_a < id_b)`` of documents (``id``, ``text``) with Jaccard
    similarity of at least ``min_similarity``, reported exactly."""
    # A worker holds a whole batch's shingles, which take many times the texts' room.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    prepared = (
        docs.select("id", shingles_and_signature(F.col("text")).alias("_s"))
        .select("id", "_s.shingles", "_s.sig")
        .filter(F.size("shingles") > 0)
        .withColumn("_text", F.sha2(F.array_join("shingles", "\u0001"), 256))
        .checkpoint(eager=True)
    )
    reps = prepared.groupBy("_text").agg(F.first("shingles").alias("shingles"), F.first("sig").alias("_sig"))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.struct(j.alias("band"), F.xxhash64(F.slice(F.col("_sig"), j * rows + 1, rows)).alias("key")),
    )
    buckets = reps.select("_text", F.explode(band_keys).alias("b")).select("_text", "b.band", "b.key")
    left = buckets.withColumnRenamed("_text", "text_a")
    right = buckets.withColumnRenamed("_text", "text_b")
    candidates = (
        left.join(right, ["band", "key"]).filter(F.col("text_a") < F.col("text_b")).select("text_a", "text_b").distinct()
    )
    sh = reps.select("_text", "shingles")
    scored = (
        candidates.join(sh.withColumnRenamed("_text", "text_a").withColumnRenamed("shingles", "sa"), "text_a")
        .join(sh.withColumnRenamed("_text", "text_b").withColumnRenamed("shingles", "sb"), "text_b")
        .withColumn("similarity", jaccard(F.col("sa"), F.col("sb")))
        .filter(F.col("similarity") >= min_similarity)
        .select("text_a", "text_b", "similarity")
    )
    members = prepared.select("_text", "id")
    across = (
        scored.join(members.withColumnRenamed("_text", "text_a").withColumnRenamed("id", "x"), "text_a")
        .join(members.withColumnRenamed("_text", "text_b").withColumnRenamed("id", "y"), "text_b")
        .select("x", "y", "similarity")
    )
    copies = (
        members.withColumnRenamed("id", "x")
        .join(members.withColumnRenamed("id", "y"), "_text")
        .filter(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(copies).select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
