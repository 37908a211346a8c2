"""Near-duplicate texts by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most of a text's shingle
hashes have that bit. Texts that share most shingles have fingerprints that
differ in few bits.

Pairs within ``max_bits`` differing bits are found by pigeonring filtering.
Cut the fingerprint into ``m`` segments on a ring. If two fingerprints differ in
at most ``t`` bits, then some segment starts a chain in which every first ``l``
segments together differ in at most ``l * t / m`` bits. With ``m`` above ``t``
the first segment is therefore equal and the first two differ in one bit at
most. So each fingerprint is looked up by its two segments as they are and with
each single bit of the second one flipped; longer chains are checked on what
this finds, and the whole ring last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstone.llm.components import components
from inkstone.llm.storage import prepare, saved, unused, utf8
from inkstone.llm.words import word_lists

def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text as an unsigned 64-bit number. Each shingle counts as
    often as it occurs. A text of fewer words is a single shingle; a text
    without words has fingerprint 0."""
    digest = xxhash.xxh64_digest
    ones, n, kept = np.zeros(64, np.int64), 0, []
    for words in word_lists(text.lower()):
        words = kept + words
        hashes = b"".join([digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(shingle)))])
        n += len(hashes) // 8
        # Eight one-byte counters per number, summed before any can overflow.
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).view(np.uint64).reshape(-1, 8)
        for i in range(0, len(bits), 255):
            ones += bits[i : i + 255].sum(axis=0, dtype=np.uint64).view(np.uint8)
        kept = words[-(shingle - 1) :] if shingle > 1 else []
    if not n and kept:
        return xxhash.xxh64_intdigest(b" ".join(kept), 42)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text_col: str, shingle: int) -> Column:
    """The fingerprints of a text column as signed 64-bit numbers; null texts
    count as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return of(utf8(text_col))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values in column ``fingerprint`` that
    differ in 1 to ``max_bits`` bits (1 to 31). A pair can occur more than once."""
    segments = 1 << max_bits.bit_length()
    width = 64 // segments
    turned = [
        F.struct(F.lit(i).alias("turn"), _turn(F.col("fingerprint"), i * width).alias("ring")) for i in range(segments)
    ]
    rings = prints.select(F.inline(F.array(*turned)))
    two = (1 << 2 * width) - 1
    first_two = F.col("ring").bitwiseAND(F.lit(_signed(two)))
    flips = [0] + [1 << b for b in range(width, 2 * width)]
    held = rings.select("turn", F.col("ring").alias("x"), first_two.alias("start"))
    asked = rings.select("turn", F.col("ring").alias("y"), F.explode(F.array(*(F.lit(_signed(f)) for f in flips))).alias("flip"), first_two.alias("start"))
    asked = asked.select("turn", "y", F.col("start").bitwiseXOR(F.col("flip")).alias("start"))
    differ = F.col("x").bitwiseXOR(F.col("y"))
    close = F.col("x") < F.col("y")
    for chain in range(3, segments + 1):
        part = F.lit(_signed((1 << chain * width) - 1))
        close &= F.bit_count(differ.bitwiseAND(part)) <= chain * max_bits // segments
    if segments == 2:
        close &= F.bit_count(differ) <= max_bits
    back = [
        F.when(F.col("turn") == i, _turn(F.col(c), 64 - i * width)) for c in ("x", "y") for i in range(segments)
    ]
    return (
        held.hint("merge").join(asked, ["turn", "start"])
        .where(close)
        .select(F.coalesce(*back[:segments]).alias("a"), F.coalesce(*back[segments:]).alias("b"))
    )


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _turn(x: Column, bits: int) -> Column:
    """Rotate 64 bits to the right."""
    return F.shiftrightunsigned(x, bits).bitwiseOR(F.shiftleft(x, 64 - bits)) if bits % 64 else x


def _groups(prints: DataFrame, max_bits: int, least: Column) -> DataFrame:
    """Each distinct fingerprint with the ``root`` of its group and the aggregate
    ``least`` of its rows."""
    distinct = prints.groupBy("fingerprint").agg(least.alias("least"))
    roots = components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    # Roots grow with the texts, so they don't go through the driver.
    return distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id among the texts that links lead to.

    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows come out as often as they came in. A group whose ids are all null has a
    null ``component_id``. Other columns of ``docs`` are not read. Equal
    fingerprints are joined into one before any pair is sought, so the number of
    copies of a text doesn't matter.
    """
    prepare(docs.sparkSession)
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprints(text_col, shingle).alias("fingerprint")), "fingerprints")
    grouped = _groups(prints, max_bits, F.min("id"))
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    members = grouped.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` with one row of each group of near duplicates: the
    one with the smallest id, and of several texts under that id the one with the
    smallest hash. Of rows equal in both one stays. An id on texts of different
    groups can stay in each. Rows without an id stay, as nothing names them. The
    columns stay as they are."""
    prepare(docs.sparkSession)
    text_hash = F.xxhash64(text_col)
    prints = saved(docs.select(F.col(id_col).alias("id"), text_hash.alias("text_hash"), fingerprints(text_col, shingle).alias("fingerprint")), "fingerprints")
    least = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "text_hash")))
    kept = _groups(prints, max_bits, least).groupBy("root").agg(F.min("least").alias("kept")).where("kept is not null")
    kept = kept.select(F.col("kept.id").alias("_kept"), F.col("kept.text_hash").alias("_kept_hash"))
    own_hash = unused("text_hash", docs)
    hashed = docs.withColumn(own_hash, text_hash)
    named = hashed.join(kept.hint("merge"), (hashed[id_col] == kept["_kept"]) & (hashed[own_hash] == kept["_kept_hash"]), "left_semi")
    named = named.dropDuplicates([id_col, own_hash]).drop(own_hash)
    return named.unionByName(docs.where(docs[id_col].isNull()))
