"""Benchmark contamination detection using size-partitioned MinHash in pure Spark SQL.

A short item contained in a long document has a very low Jaccard similarity with it, so no single
MinHash signature length suits all documents. As in LSH Ensemble (Zhu et al., 2016), documents are
partitioned by size, and a partition's upper bound determines how many hash values to compare for an
item. A pair that matches on any of them is a candidate, verified by comparing its shingles as text.

Signatures use one permutation hashing (Li, Owen and Zhang, 2012): the leading bits of a hash select
a bin, and each bin keeps its minimum. A minimum remains a minimum when its bin is halved. Each hash
therefore has a level, the shortest prefix length at which it is its bin's minimum, and a single
entry serves every partition.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Callable
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.documents import keyed_rows, keyed_texts
from gleanery.operators.columns import compute_once, let
from gleanery.operators.joins import broadcast_if_small, join_on_keys, filter_by_keys
from gleanery.storage.scratch import save_table

_WORD = r"[\p{L}\p{M}\p{N}]+"
_HASH_BITS = 63

# Signatures have 2**resolution bins for each shingle of the partition's largest document.
_RESOLUTIONS = range(-8, 32)

# Shingles that occur in more items than this, such as question template text, are not indexed.
_COMMON_SHINGLE_THRESHOLD = 32

# Maximum number of item hashes to broadcast, at 8 bytes each.
_MAX_PROBED_IN_PLACE = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
    min_item_words: int = 1,
) -> DataFrame:
    """Find the document and benchmark item pairs whose containment is at least ``min_containment``.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id`` and
    ``containment``, the exact fraction of the item's distinct word shingles found in the document.
    There are no false positives, and the false negative rate at the threshold is about
    ``miss_rate``.

    Words are lowercased runs of letters and digits. An item shorter than ``shingle_words`` is
    matched as a single shingle of its own length, costing one extra pass per such length. Increase
    ``min_item_words`` to exclude items short enough to appear in many documents by chance.

    Null texts and texts without words match nothing. Each text is shingled in full, using about 10
    times its size in memory. Null ids are passed through, and rows are deduplicated on id and text.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    options = shingle_words, min_containment, miss_rate, min_item_words
    pairs = _find_verified_pairs(docs, benchmark, *options)
    return pairs.join(
        _with_item_key(benchmark).select("item", "item_id").distinct(), "item"
    ).select("document.doc_id", "item_id", "containment")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return a contamination summary per input row. Takes the ``find_contamination`` options.

    The columns are ``doc_id``, ``contaminated``, ``n_items`` (deduplicated by item text), and the
    ``item_id`` and ``containment`` of the best match, with ties broken by smallest id. A clean
    document has a null ``item_id`` and a containment of 0.
    """
    item_ids = (
        _with_item_key(benchmark).groupBy("item").agg(F.min("item_id").alias("item_id"))
    )
    pairs = join_on_keys(
        _find_verified_pairs(docs, benchmark, **options), item_ids, ["item"]
    )
    match_summary = pairs.groupBy("document").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    return join_on_keys(keyed_texts(docs), match_summary, ["document"], "left").select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches to any item, preserving all columns."""
    contaminated = broadcast_if_small(
        _find_verified_pairs(docs, benchmark, **options).select("document")
    )
    return keyed_rows(docs).join(contaminated, "document", "left_anti").select("row.*")


def _find_verified_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
    min_item_words: int = 1,
) -> DataFrame:
    if min(shingle_words, min_item_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "both numbers of words must be positive, and min_containment at most 1"
        )
    if not 0 < miss_rate < 1:
        raise ValueError("miss_rate must lie between 0 and 1")
    num_words = F.regexp_count(F.lower("text"), F.lit(_WORD))
    items = (
        _with_item_key(benchmark)
        .filter(num_words >= min_item_words)
        .dropDuplicates(["item"])
    )
    items = items.select(
        "item", "text", F.least(num_words, F.lit(shingle_words)).alias("width")
    )
    widths = [row.width for row in items.select("width").distinct().collect()] or [
        shingle_words
    ]
    find_matches = partial(_matches, keyed_texts(docs), min_containment, miss_rate)
    matches_by_width = (
        find_matches(items.filter(F.col("width") == width), width) for width in widths
    )
    return reduce(DataFrame.union, matches_by_width)


def _matches(
    texts: DataFrame,
    min_containment: float,
    miss_rate: float,
    items: DataFrame,
    shingle_words: int,
) -> DataFrame:
    text_shingles = F.array_distinct(
        _shingles(shingle_words, partial(F.concat_ws, " "))
    )
    items = save_table(
        items.withColumn("size", F.array_size(text_shingles)), "benchmark-items"
    )
    index = _build_index(items, shingle_words, min_containment, miss_rate)
    candidates = save_table(
        _candidates(texts, index, shingle_words), "benchmark-candidates"
    )

    shingle = F.explode(text_shingles).alias("shingle")
    item_shingles = items.select("item", "size", shingle)
    doc_shingles = (
        filter_by_keys(texts, candidates, ["document"])
        .select("document", shingle)
        .join(
            broadcast_if_small(item_shingles.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
    )
    shared_shingles = candidates.join(item_shingles, "item").join(
        doc_shingles, ["document", "shingle"], "left_semi"
    )
    pairs = shared_shingles.groupBy("document", "item").agg(
        (F.count("*") / F.max("size")).alias("containment")
    )
    return save_table(
        pairs.filter(F.col("containment") >= min_containment), "benchmark-matches"
    )


def _with_item_key(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        "item_id", "text", F.unhex(F.sha2("text", 256)).alias("item")
    )


def _shingles(shingle_words: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each word shingle of the ``text`` column. Null if there are no words."""

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        shingles = F.transform(
            starts,
            lambda start: combine(
                *(F.get(words, start + k) for k in range(shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, shingles)

    return let(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0), build_shingles)


def _hash(*words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*words), 64 - _HASH_BITS)


def _prefix_level(value: Column, predecessor: Column) -> Column:
    """Count the leading bits needed to distinguish a hash from its predecessor. Null if equal."""
    prefix_length = _HASH_BITS - F.floor(F.log2(value.bitwiseXOR(predecessor)))
    return F.when(predecessor.isNull(), 0).otherwise(prefix_length)


def _build_index(
    items: DataFrame, shingle_words: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Index each ``item``'s ``hash`` values with their ``item_level`` and the item's ``resolution``.

    Common shingles are skipped, provided a match must still share at least one remaining shingle.
    The resolution increases to compensate, so the false negative rate is unchanged.
    """
    min_overlap = F.greatest(F.floor(F.col("size") * threshold), F.lit(1)).alias(
        "needed"
    )
    shingle_hash = F.explode(F.array_distinct(_shingles(shingle_words, _hash))).alias(
        "hash"
    )
    hashes = items.select("item", min_overlap, shingle_hash)
    with_counts = join_on_keys(hashes, hashes.groupBy("hash").count(), ["hash"])
    item_window = Window.partitionBy("item")
    frequency_rank = F.row_number().over(item_window.orderBy(F.desc("count"), "hash"))
    is_skipped = (F.col("count") > _COMMON_SHINGLE_THRESHOLD) & (
        frequency_rank < F.col("needed")
    )
    entries = (
        with_counts.withColumn("skipped", is_skipped)
        .withColumn("shared", F.col("needed") - F.count_if("skipped").over(item_window))
        .filter("NOT skipped")
    )
    return entries.select(
        "item",
        "hash",
        _prefix_level(
            F.col("hash"), F.lag("hash").over(item_window.orderBy("hash"))
        ).alias("item_level"),
        _choose_resolution(F.col("shared"), threshold, miss_rate).alias("resolution"),
    )


def _choose_resolution(shared: Column, threshold: float, miss_rate: float) -> Column:
    """Choose the lowest resolution that meets ``miss_rate`` given ``shared`` overlapping shingles.

    A match is found if any shared shingle is its bin's minimum. The union of a matching item and
    document has at most (partition upper bound / threshold) shingles. With ``load`` shingles per
    bin, each is the minimum with probability (1 - e^-load) / load.
    """
    loads = (2.0**-resolution / threshold for resolution in _RESOLUTIONS[:-1])
    required_overlaps = [
        math.log(miss_rate) / math.log1p(math.expm1(-load) / load) for load in loads
    ]
    return _RESOLUTIONS[0] + F.size(
        F.filter(F.lit(required_overlaps), lambda count: count > shared)
    )


def _candidates(texts: DataFrame, index: DataFrame, shingle_words: int) -> DataFrame:
    """Return candidate ``document`` and ``item`` pairs whose signatures match in at least one bin.

    Short items need nearly all of a document's hashes, so the highest-resolution items are probed
    map-side with a broadcast join. Other document hashes are kept only if the remaining resolutions
    need them.
    """
    index = broadcast_if_small(index)
    max_resolution, max_coarse_resolution = _resolution_limits(index)
    fine_hashes = index.filter(F.col("resolution") > max_coarse_resolution).selectExpr(
        "hash", "true AS is_fine"
    )
    hashes = F.col("hashes")
    with_hashes = compute_once(
        texts, "hashes", F.sort_array(_shingles(shingle_words, _hash))
    )
    with_partition = with_hashes.withColumn(
        "partition", F.ceil(F.log2(F.array_size(hashes)))
    )
    adjacent_hashes = F.arrays_zip(
        hashes, F.concat(F.array(F.lit(None).cast("long")), hashes)
    )
    exploded_hashes = F.inline(adjacent_hashes).alias("hash", "next_lower")
    entries = with_partition.select("document", "partition", exploded_hashes)
    level = _prefix_level(F.col("hash"), F.col("next_lower"))
    partition = F.col("partition")
    signatures = (
        entries.filter(level <= partition + max_resolution)
        .join(F.broadcast(fine_hashes.distinct()), "hash", "left")
        .filter(F.col("is_fine") | (level <= partition + max_coarse_resolution))
    )
    in_both_signatures = F.greatest(level, "item_level") <= partition + F.col(
        "resolution"
    )
    return (
        signatures.join(index, "hash")
        .filter(in_both_signatures)
        .select("document", "item")
        .distinct()
    )


def _resolution_limits(index: DataFrame) -> tuple[int, int]:
    """Return the highest resolution overall, and the highest that is not probed map-side."""
    resolution_counts = sorted(
        index.groupBy("resolution").count().collect(), reverse=True
    )
    resolutions = [*(resolution for resolution, _ in resolution_counts), -_HASH_BITS]
    cumulative_counts = list(accumulate(count for _, count in resolution_counts))
    return resolutions[0], resolutions[bisect(cumulative_counts, _MAX_PROBED_IN_PLACE)]
