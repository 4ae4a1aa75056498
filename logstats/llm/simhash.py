"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in at most two bits are linked; linked fingerprints
form a group.  The fingerprint is cut into two segments of 32 bits.  For each
segment all values within one bit of it are enumerated, and the fingerprint is
filed under each of them together with its other segment.  Two fingerprints
within two bits of each other always share such an entry, and an entry holds
65 fingerprints at most, so dense groups of near copies never turn into all
pairs.  Neighbours in an entry are linked once their complete distance is
verified; equal fingerprints count as one throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.llm.arrow_rows import add_columns, text_buffer, whole_rows
from logstats.llm.components import connected_components
from logstats.session import stored

SEED = 42
MAX_BITS = 2


def _fingerprints(shingle_words: int):
    def compute(texts: pa.Array) -> list:
        raw, bounds = text_buffer(texts)
        raw = raw.lower()  # of bytes: A to Z only
        digest, hashes, counts = xxhash.xxh64_intdigest, [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            words = raw[a:b].split()
            before = len(hashes)
            if len(words) >= shingle_words:
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                starts = [0, *ends[:-1].tolist()]
                stops = (ends[shingle_words - 1:] - 1).tolist()
                hashes += [digest(joined[i:j], SEED) for i, j in zip(starts, stops, strict=False)]
            elif words:
                hashes.append(digest(b" ".join(words), SEED))
            counts.append(len(hashes) - before)
        n = np.array(counts)
        ones = np.zeros((len(counts), 64), np.int64)
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
            full = np.flatnonzero(n)
            first = (np.cumsum(n) - n)[full]
            ones[full] = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        packed = np.packbits(2 * ones > n[:, None], axis=1)
        return [pa.array(np.ascontiguousarray(packed).view(">i8").ravel().astype(np.int64))]
    return compute


def add_fingerprints(docs: DataFrame, text: str | Column = "text", shingle_words: int = 3,
                     column: str = "simhash") -> DataFrame:
    """Add the 64-bit SimHash of each text as a long.

    Words are what white space leaves, A to Z in lower case; shingles are
    ``shingle_words`` words joined by one space, repeats included, hashed with
    XXH64.  A bit is set if it is set in over half of the hashes.  A text of
    fewer words is one shingle; a null text or one without words gets 0.
    """
    return add_columns(docs, text, f"`{column}` bigint", _fingerprints(shingle_words))


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` within ``MAX_BITS`` bits of each other."""
    bits = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    low, high = bits[:32], bits[32:]  # one flipped bit in either segment, the other as it is
    flips = F.array(F.lit(0).cast("long"), *[F.lit(b).cast("long") for b in low + high])
    filed = prints.select("fp", F.explode(flips).alias("flip")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("entry"))
    before = F.lag("fp").over(Window.partitionBy("entry").orderBy("fp"))
    near = filed.select("fp", before.alias("other")).filter(F.col("other").isNotNull())
    near = near.filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS)
    return near.distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``simhash``, ``component_id`` and ``group_simhash``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; null only if all ids of the group are null.  ``group_simhash``,
    the group's smallest fingerprint, names the group whatever its ids.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    prints = stored(add_fingerprints(docs.select(docs[doc_id].alias("_id"), docs[text].alias("_text")), "_text",
                                     shingle_words, "fp").select("_id", "fp"), "fingerprints")
    groups = group_fingerprints(prints)
    return prints.join(groups, "fp").select(F.col("_id").alias(doc_id), F.col("fp").alias("simhash"),
                                            "component_id", "group_simhash")


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """One row per distinct ``fp`` of (``_id``, ``fp``): its group's smallest id and smallest fingerprint."""
    distinct = stored(prints.groupBy("fp").agg(F.min("_id").alias("least")), "distinct_fingerprints")
    groups = connected_components(_links(distinct.select("fp")), "fp", "other")
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "least", F.coalesce("component", "fp").alias("group_simhash"))
    rooted = stored(rooted, "grouped_fingerprints")
    least = stored(rooted.groupBy("group_simhash").agg(F.min("least").alias("component_id")), "group_ids")
    return stored(rooted.join(least, "group_simhash").select("fp", "component_id", "group_simhash"), "groups")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id stays.

    Of repeated rows with that id one stays; a group without ids keeps one row.
    """
    printed = add_fingerprints(whole_rows(docs), F.col(f"row.`{text}`"), shingle_words, "fp") \
        .withColumn("_id", F.col(f"row.`{doc_id}`"))
    groups = group_fingerprints(stored(printed.select("_id", "fp"), "fingerprints"))
    first = printed.join(groups, "fp").filter(F.col("_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["_id", "group_simhash"]).select("row.*")
