"""Refine LSH buckets into small groups of near-duplicate candidates using signatures only, without reading content.

Locality-sensitive hashing also produces collisions for a fixed fraction of moderately similar pairs, such as pages
that share a template or vectors with a common direction, and the number of those pairs grows quadratically. Each node
therefore has a *signature* of a few hundred short hashes, most of which match between near duplicates.

* A small bucket is divided into the connected components of similar signatures. Singletons are dropped.
* An oversized bucket is split on a subset of the hashes. The split is repeated with different subsets so that similar
  pairs share at least one sub-bucket. The sub-buckets are then refined in the same way.
* An oversized bucket whose pair count would not shrink enough is a real cluster of near duplicates and is kept as is.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from sensefinder.operators.distribution import lookup_join
from sensefinder.sources.workspace import materialize_as_table

MAX_SMALL_BUCKET_SIZE = 128

# Probability that a pair at the threshold collides in a single split, which gives about 96% recall over all splits.
# That is enough because such a pair shares many buckets and only has to survive in one of them.
_SURVIVAL_RATE = 0.15
_NUM_SPLITS = 20

# Signatures are similar up to this many standard deviations above the expected Hamming distance at the threshold.
_NUM_STDDEVS = 5

_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SignatureSpec:
    """Layout of a signature with ``hashes`` hash values of ``width`` bits each, where ``width`` is a power of two.

    ``chance`` is the probability that a single hash differs for a pair at the similarity threshold.
    """

    hashes: int
    width: int
    chance: float

    @property
    def words(self) -> int:
        """Number of 64-bit words in a packed signature."""
        return math.ceil(self.hashes * self.width / 64)

    @property
    def lowest_bits(self) -> int:
        """Bitmask that selects the lowest bit of each hash in a word."""
        return sum(1 << bit for bit in range(0, 64, self.width))

    @property
    def most_differing(self) -> int:
        """Maximum Hamming distance, in hashes, at which two signatures count as similar."""
        mean = self.hashes * self.chance
        return math.ceil(mean + _NUM_STDDEVS * math.sqrt(mean * (1 - self.chance))) + 1

    @property
    def split_hashes(self) -> int:
        """Number of hashes sampled for each split."""
        match_prob = 1 - max(self.chance, 1 / (self.hashes + 1))
        return min(math.floor(math.log(_SURVIVAL_RATE, match_prob)), self.hashes)

    def pack(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the lowest ``width`` bits of each hash into 64-bit words, row by row."""
        truncated = hashes.astype(np.uint64) & np.uint64(2**self.width - 1)
        shifts = np.arange(0, 64, self.width, dtype=np.uint64)
        padded = np.pad(
            truncated, [(0, 0), (0, self.words * len(shifts) - self.hashes)]
        )
        return (
            (padded.reshape(len(hashes), self.words, len(shifts)) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )

    def differing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row-wise Hamming distance, in hashes, between two arrays of packed signatures."""
        diff_bits = (left ^ right).view(np.uint64)
        folded = reduce(
            np.bitwise_or, (diff_bits >> np.uint64(bit) for bit in range(self.width))
        )
        return np.bitwise_count(folded & np.uint64(self.lowest_bits)).sum(axis=1)


def refine_buckets(
    postings: DataFrame, nodes: DataFrame, signature: SignatureSpec
) -> DataFrame:
    """Return the node columns plus ``bucket, size, resident`` for each member of each non-singleton refined bucket.

    ``postings`` has the columns ``digest, bucket, resident``. Buckets without a resident row are dropped. ``nodes``
    provides an ``id`` and a ``signature`` for each ``digest``.
    """
    refined_dfs = []
    for level in itertools.count():
        sizes = postings.groupBy("bucket").agg(
            F.expr("count(*) AS size"), F.expr("max(resident) AS inhabited")
        )
        sizes = materialize_as_table(
            sizes.filter("size > 1 AND inhabited").drop("inhabited")
        )
        members = materialize_as_table(
            lookup_join(postings, sizes, ["bucket"]).join(nodes, "digest")
        )
        refined_dfs.append(
            _find_candidate_groups(
                members.filter(f"size <= {MAX_SMALL_BUCKET_SIZE}"),
                nodes.drop("signature"),
                signature,
            )
        )
        if sizes.filter(f"size > {MAX_SMALL_BUCKET_SIZE}").isEmpty():
            break
        oversized = members.filter(f"size > {MAX_SMALL_BUCKET_SIZE}")
        splittable = materialize_as_table(
            _find_splittable_buckets(oversized, signature)
        )
        flagged = lookup_join(oversized, splittable, ["bucket"], "left")
        refined_dfs.append(
            flagged.filter("surviving IS NULL").drop("surviving", "signature")
        )
        if splittable.isEmpty():
            break
        sub_bucket = F.explode(_parts(signature, level)).alias("bucket")
        postings = flagged.filter("surviving IS NOT NULL").select(
            "digest", sub_bucket, "resident"
        )
    return reduce(DataFrame.unionByName, refined_dfs)


def _find_splittable_buckets(
    oversized: DataFrame, signature: SignatureSpec
) -> DataFrame:
    """Return the buckets whose candidate pair count, summed over all splits, would be at most half the current one.

    The ratio, ``surviving``, is estimated by comparing every member with one sampled member of its bucket.
    """
    samples = oversized.groupBy("bucket").agg(
        F.expr("min_by(signature, xxhash64(digest, bucket)) AS drawn")
    )

    @F.arrow_udf("double")
    def estimate_collision_prob(member: pa.Array, sample: pa.Array) -> pa.Array:
        distances = signature.differing(
            *(_words(side, signature) for side in (member, sample))
        )
        return pa.array((1 - distances / signature.hashes) ** signature.split_hashes)

    with_sample = lookup_join(oversized, materialize_as_table(samples), ["bucket"])
    pair_ratio = (
        _NUM_SPLITS * F.avg(estimate_collision_prob("signature", "drawn"))
    ).alias("surviving")
    return with_sample.groupBy("bucket").agg(pair_ratio).filter("surviving <= 0.5")


def _words(signatures: pa.Array, signature: SignatureSpec) -> np.ndarray:
    return signatures.flatten().to_numpy().reshape(len(signatures), signature.words)


def _parts(signature: SignatureSpec, level: int) -> Column:
    """Build an array column with a member's sub-bucket key for each split."""
    permutations = (
        np.random.default_rng(level)
        .random((_NUM_SPLITS, signature.hashes))
        .argsort(axis=1)
    )
    sub_buckets = []
    for split, masks in enumerate(
        signature.pack(np.where(permutations < signature.split_hashes, -1, 0)).tolist()
    ):
        masked_words = (
            F.col("signature")[word_idx].bitwiseAND(mask)
            for word_idx, mask in enumerate(masks)
            if mask
        )
        sub_buckets.append(F.xxhash64("bucket", F.lit(split), *masked_words))
    return F.array(*sub_buckets)


def _find_candidate_groups(
    small_buckets: DataFrame, nodes: DataFrame, signature: SignatureSpec
) -> DataFrame:
    buckets = small_buckets.groupBy("bucket").agg(
        F.collect_list(F.struct(F.struct(*nodes.columns), "signature"))
    )
    schema = nodes.selectExpr(
        "*", "0L AS bucket", "0L AS size", "true AS resident"
    ).schema
    return buckets.drop("bucket").mapInArrow(partial(_group_batches, signature), schema)


def _group_batches(
    signature: SignatureSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch[0].value_lengths().to_numpy().astype(np.int64) ** 2 // 2)
            // _PAIRS_PER_BATCH
        )
        for start, stop in itertools.pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(batch)]
        ):
            yield _group_members(signature, batch[0][start:stop])


def _group_members(signature: SignatureSpec, buckets: pa.ListArray) -> pa.RecordBatch:
    """Group each bucket's members into connected components of similar signatures, dropping singletons.

    The group id is a hash of its members, so a group found in several buckets always gets the same id.
    """
    lengths = buckets.value_lengths().to_numpy()
    nodes, signatures = buckets.flatten().flatten()
    indices = np.arange(len(nodes))
    num_following = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - indices - 1
    left = np.repeat(indices, num_following)
    right = concat_ranges(indices + 1, num_following)
    words = _words(signatures, signature)
    is_similar = (
        signature.differing(words[left], words[right]) <= signature.most_differing
    )
    left = left[is_similar]
    right = right[is_similar]
    roots = indices.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]

    group_ids = np.zeros(len(nodes), np.uint64)
    sizes = np.bincount(roots)[roots]
    ids = nodes.field("id").to_numpy().view(np.uint64)
    np.add.at(group_ids, roots, mix64(mix64(ids) ^ words.view(np.uint64)[:, 0]))
    groups = {
        "bucket": group_ids[roots].view(np.int64),
        "size": sizes,
        "resident": np.ones(len(nodes), bool),
    }
    return pa.record_batch(
        dict(zip(nodes.type.names, nodes.flatten())) | groups
    ).filter(sizes > 1)
