"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Each hash table keys fingerprints by the bits selected by one mask. For any ``radius`` bits, at
least one mask excludes them all (Pagh, 2016), so every pair within that Hamming distance collides
in some table and there are no false negatives. Fingerprints are deduplicated first, and oversized
buckets are split again on their unmasked bits, so a task only compares a few values at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import Columns, map_batches, map_texts
from gleanery.llm.documents import document_key, keyed_rows
from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import broadcast_if_small, join_on_keys, filter_by_keys
from gleanery.operators.ranking import first_per_group
from gleanery.storage.scratch import save_table

MAX_RADIUS = 4

_SEED = 42
_ALL_BITS = 2**64 - 1
_SHINGLE_BATCH_SIZE = 32 * 1024


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text's word shingles.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text returns 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "BIGINT"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents transitively linked by fingerprints within Hamming distance ``radius``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint`` and
    ``component_id``: the smallest id in the group, or null if all its ids are null. Null and blank
    texts have fingerprint 0 and are grouped normally. Each text is loaded in full and needs about
    15 times its size in memory. Other columns are ignored. Empty input produces empty output.
    """
    return _with_group_representatives(docs, shingle_words, radius).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by row content.
    """
    counts = (
        _with_group_representatives(docs, shingle_words, radius)
        .groupBy("document", "leader")
        .count()
    )
    duplicates = save_table(
        counts.filter("count > 1 OR document != leader"), "simhash-copies"
    )
    keyed = keyed_rows(docs)
    tied_keys = duplicates.filter("document = leader")
    deduped = keyed.join(
        broadcast_if_small(duplicates.select("document")), "document", "left_anti"
    )
    if not tied_keys.isEmpty():
        content_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
        tied_rows = filter_by_keys(keyed, tied_keys, ["document"])
        deduped = deduped.union(
            first_per_group(tied_rows, ["document"], [content_hash])
        )
    return deduped.select("row.*")


def covering_masks(radius: int, free_bits: int = _ALL_BITS) -> list[int]:
    """Return masks over ``free_bits`` such that any ``radius`` bits are all excluded by some mask.

    Each bit is assigned a non-zero binary vector of dimension ``radius + 1``. Each such vector
    also defines a mask, selecting the bits whose vectors are not orthogonal to it. Coverage holds
    because any ``radius`` vectors share a non-zero orthogonal vector. Unit vectors are assigned
    first to avoid empty masks where possible.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [1 << position for position in range(64) if free_bits >> position & 1]
    return [
        sum(
            bit
            for bit, bit_vec in zip(bits, cycle(vectors))
            if (bit_vec & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def connect_fingerprints(
    df: DataFrame, radius: int, max_bucket: int = 256
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connectivity as all pairs within ``radius``.

    ``df`` must be unique on ``fingerprint``. Each bucket produces fewer edges than it has members.
    ``max_bucket`` limits the work per bucket and does not affect connectivity.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and max_bucket at least 2**radius"
        )
    oversized, masks, buckets = (
        df.select("fingerprint", F.lit(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        entries = _explode_covering_masks(oversized, masks, radius)
        sizes = entries.groupBy("mask", "key").count().filter("count > 1")
        candidates = save_table(
            join_on_keys(entries, sizes, ["mask", "key"]), "simhash-buckets"
        )
        buckets.append(candidates.filter(F.col("count") <= max_bucket))
        oversized = candidates.filter(F.col("count") > max_bucket)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    grouped = reduce(DataFrame.union, buckets).groupBy("mask", "key")
    members = grouped.agg(F.collect_set("fingerprint").alias("members")).select(
        "members"
    )
    return map_batches(
        members, partial(_bucket_edges, radius=radius), "src BIGINT, dst BIGINT"
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group's minimum key (``leader``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = save_table(
        docs.select(document_key().alias("document"), simhash), "simhash"
    )
    first_docs = hashed_docs.groupBy("fingerprint").agg(
        F.min("document").alias("first")
    )
    fingerprints = save_table(first_docs, "simhash-values")
    components = connected_components(connect_fingerprints(fingerprints, radius))
    components = components.select(F.col("node").alias("fingerprint"), "component")
    labelled = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = join_on_keys(labelled, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return join_on_keys(hashed_docs, lookup, ["fingerprint"])


def _explode_covering_masks(
    entries: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Expand each entry to one row per covering mask over the bits outside its current mask."""
    mask_pairs = {
        (mask, mask | extra_bits)
        for mask in (signed_mask & _ALL_BITS for signed_mask in masks)
        for extra_bits in covering_masks(radius, _ALL_BITS ^ mask)
    }
    parents, children = np.array(sorted(mask_pairs), np.uint64).view(np.int64).T
    # Each refinement halves the free bits, so the number of masks is bounded by the radius alone.
    lookup = entries.sparkSession.createDataFrame(
        pa.table({"mask": parents, "finer": children})
    )
    refined = F.col("finer")
    return entries.join(F.broadcast(lookup), "mask").select(
        "fingerprint",
        refined.alias("mask"),
        refined.bitwiseAND(F.col("fingerprint")).alias("key"),
    )


def _bucket_edges(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    for batch in batches:
        edges = (
            edge
            for members in batch["members"]
            for edge in _star_edges(members.as_py(), radius)
        )
        yield list(np.fromiter(edges, np.dtype((np.int64, 2))).T)


def _star_edges(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Link each member to the smallest member of its connected component within the bucket."""
    unvisited = set(members)
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for node in component:
            neighbours = [
                other
                for other in unvisited
                if ((node ^ other) & _ALL_BITS).bit_count() <= radius
            ]
            unvisited.difference_update(neighbours)
            component.extend(neighbours)
        yield from zip(repeat(component[0]), component[1:])


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    bits = np.array(
        [_majority_bits(text.lower().split(), shingle_words) for text in texts]
    )
    return np.packbits(bits, axis=1).view("<i8").ravel()


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles
