"""Top-N retrieval for a batch of queries, using block-max pruning of the posting lists.

An entry is matched on the rarest feature it shares with a query, so only that feature and the more frequent ones
(its *tail*) contribute to the score. This gives an upper bound for a whole block from its stored maxima, and for a
single posting from its scale and the query tail features that its mask may contain
(see :mod:`sensefinder.operators.posting_lists`).

1. Probe the heads of a query's posting lists and compute exact scores for the most promising entries, its *seeds*.
   The ``top_n``-th of these scores is the query's score threshold (``floor``): no hit can score below it.
2. Probe only the blocks whose upper bound reaches the threshold. Frequent words have short tails, so most of their
   long posting lists are pruned here.
3. Keep only the postings whose own bound reaches the threshold, and only the first duplicates of a text.
   This filter runs inside the join, so rejected postings are never grouped, sorted or shuffled.
4. Compute exact scores for the candidates, reading the lists from their heads down to the lowest candidate scale.

The join is exact by default. A ``tail_share`` below 1 makes it approximate, in the same way at any data size. Few
entries contain a query's whole tail, so a block is probed only if that fraction of the tail would bring it up to the
threshold, and only the most promising candidates are scored. Returned entries still have exact scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.scores import TOLERANCE
from sensefinder.operators.distribution import (
    broadcast_if_few_rows,
    run_concurrently,
    join_large_table,
    fits_broadcast,
    lookup_join,
)
from sensefinder.operators.model import Model
from sensefinder.operators.posting_lists import (
    BLOCK_GROWTH_FACTOR,
    FEATURE_MASK_SQL,
    FIRST_BLOCK_SIZE,
    PostingsSubset,
    PostingLists,
    down_to,
    tail_aggregate_sql,
)
from sensefinder.operators.ranking import top_n_per_group
from sensefinder.operators.similarity import POSTINGS_PER_SALT, QueryVectors
from sensefinder.sources.workspace import materialize

# Number of tail features checked against a posting's mask. The remaining, more frequent ones are assumed present.
CHECKED_TAIL = 12

# Per requested hit: the number of postings probed in each of the query's lists, and the number of seeds scored.
_HEAD_POSTINGS_PER_HIT = 2
_SEEDS_PER_HIT = 2

# Break-even point: scanning this many postings takes about as long as working out which ones to skip.
QUICK_SCAN = 20_000_000

_PAIR_KEYS = ["query_id", "entry_id"]
_BLOCK_KEYS = ["feature", "block"]


def find_top_candidates(
    lists: PostingLists,
    vectors: QueryVectors,
    limits: DataFrame,
    depth: int,
    total_hits: int,
    tail_share: float = 1.0,
) -> DataFrame:
    """Return ``query_id, entry_id, similarity`` candidates, with exact scores, that include each query's top entries.

    ``limits`` has each ``query_id`` to answer and its ``top_n``, at most ``depth`` each and ``total_hits`` overall.
    Two optional columns raise the score threshold. A query needs no hits that score below its ``least`` or
    ``sought``, and none at all if ``top_n`` entries are guaranteed to score above ``sought``.
    """
    optional_cols = [
        name if name in limits.columns else f"double(NULL) AS {name}"
        for name in ("least", "sought")
    ]
    limits = limits.selectExpr("query_id", "top_n", *optional_cols)
    probes, full_lists = run_concurrently(
        limits.sparkSession,
        lambda: materialize(
            lists.with_blocks(
                _with_tail_stats(vectors.rows.join(limits, "query_id"), lists.model)
            )
        ),
        lambda: lists.extract(lists.with_blocks(vectors.rows)),
    )

    def select_postings(selected_probes: DataFrame) -> tuple[DataFrame, PostingsSubset]:
        if full_lists.size <= QUICK_SCAN and fits_broadcast(
            selected_probes, full_lists.requests
        ):
            return selected_probes, full_lists
        selected_probes = materialize(selected_probes)
        return selected_probes, lists.extract(selected_probes)

    in_head = f"block = 0 OR {FIRST_BLOCK_SIZE} * pow({BLOCK_GROWTH_FACTOR}, block - 1) < {_HEAD_POSTINGS_PER_HIT}L * top_n"
    head_probes, heads = select_postings(probes.filter(in_head))
    seeds = _top_pairs_by_estimate(_join_probes_to_postings(head_probes, heads), depth)
    seed_postings = down_to(full_lists.postings, heads.least_scale)
    thresholds = _compute_score_thresholds(
        _compute_exact_scores(
            seeds, _SEEDS_PER_HIT * total_hits, seed_postings, vectors
        ),
        limits,
        depth,
    )

    block_max_bound = f"own_weight * top_weight + least(own_tail, {tail_share}D * top_scale * tail_pull)"
    block_bound = f"least({block_max_bound}, hypot(own_weight, own_tail))"
    viable_probes = probes.join(
        broadcast_if_few_rows(thresholds, total_hits), "query_id"
    ).filter(f"{block_bound} >= floor")
    matches = _join_probes_to_postings(*select_postings(viable_probes)).filter(
        "bound >= floor"
    )
    if tail_share < 1:
        return _compute_exact_scores(
            _top_pairs_by_estimate(matches, depth),
            _SEEDS_PER_HIT * total_hits,
            full_lists.postings,
            vectors,
        )
    candidates = materialize(matches.select(*_PAIR_KEYS, "scale").distinct())
    count, min_scale = candidates.selectExpr(
        "count(*)", "coalesce(min(scale), 0)"
    ).first()
    return _compute_exact_scores(
        candidates.drop("scale"),
        count,
        down_to(full_lists.postings, min_scale),
        vectors,
    )


def _with_tail_stats(vectors: DataFrame, model: Model) -> DataFrame:
    """Add tail statistics to each query feature. A feature contributes at most ``pull`` times an entry's scale."""
    max_contribution = F.col("weight") * model.profile.idf(model.size)
    annotated = vectors.withColumns(
        {"bits": F.expr(FEATURE_MASK_SQL), "pull": max_contribution}
    )
    lag_cols = [
        f"lag({name}, {offset}, 0) OVER (PARTITION BY query_id ORDER BY df DESC, feature DESC) AS {name}_{offset}"
        for offset in range(1, CHECKED_TAIL + 1)
        for name in ("bits", "pull")
    ]
    return annotated.selectExpr(
        "query_id",
        "top_n",
        "feature",
        "weight AS own_weight",
        f"sqrt({tail_aggregate_sql('sum(weight * weight)', 'query_id')}) AS own_tail",
        f"{tail_aggregate_sql('sum(pull)', 'query_id')} AS tail_pull",
        f"{tail_aggregate_sql('sum(pull)', 'query_id', CHECKED_TAIL)} AS unchecked_pull",
        *lag_cols,
    )


def _join_probes_to_postings(probes: DataFrame, subset: PostingsSubset) -> DataFrame:
    """Join probes to the postings of their blocks, and add the upper ``bound`` on each pair's score.

    ``estimate`` is the same bound assuming each tail feature occurs once in the entry, which is the usual case.
    If the probes are too large to broadcast, only the requested blocks are shuffled, salted in proportion to size.
    """
    if fits_broadcast(probes, subset.requests):
        matches = subset.postings.join(F.broadcast(probes), _BLOCK_KEYS)
    else:
        max_salt = F.expr(f"size DIV {POSTINGS_PER_SALT}")
        requested = lookup_join(
            subset.postings,
            materialize(probes.select(*_BLOCK_KEYS, "size").distinct()),
            _BLOCK_KEYS,
        )
        salted = requested.withColumn(
            "salt", F.pmod(F.xxhash64("entry_id"), max_salt + 1)
        )
        matches = salted.join(
            probes.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt))),
            [*_BLOCK_KEYS, "salt"],
        )
    tail_terms = (
        f"IF((mask & bits_{offset}) = bits_{offset}, pull_{offset}, 0D)"
        for offset in range(1, CHECKED_TAIL + 1)
    )
    tail_sum = " + ".join(["unchecked_pull", *tail_terms])

    def score_bound(scale: str) -> Column:
        return F.expr(
            f"own_weight * weight + least(own_tail * tail_length, {scale} * ({tail_sum}))"
        )

    return matches.filter("copy <= top_n").withColumns(
        {"bound": score_bound("scale"), "estimate": score_bound("weight / tfidf")}
    )


def _top_pairs_by_estimate(matches: DataFrame, depth: int) -> DataFrame:
    """Return the pairs with the highest estimated scores for each query."""
    estimates = matches.groupBy(*_PAIR_KEYS, "top_n").agg(
        F.expr("max(estimate) AS estimate")
    )
    ranked = top_n_per_group(
        estimates,
        ["query_id"],
        [F.desc("estimate"), "entry_id"],
        _SEEDS_PER_HIT * depth,
    )
    return ranked.filter(f"rank <= {_SEEDS_PER_HIT}L * top_n").select(*_PAIR_KEYS)


def _compute_score_thresholds(
    seeds: DataFrame, limits: DataFrame, depth: int
) -> DataFrame:
    """Return ``query_id, floor``. A query with fewer than ``top_n`` seeds has short lists and gets no seed threshold."""
    ranked = top_n_per_group(
        seeds.drop("entry_id"), ["query_id"], [F.desc("similarity")], depth, "top_n"
    )
    nth_scores = limits.join(ranked, ["query_id", "top_n"], "left")
    viable_queries = nth_scores.filter(
        f"(sought < similarity - {TOLERANCE}) IS NOT TRUE"
    )
    return viable_queries.selectExpr(
        "query_id", f"greatest(0D, similarity, least, sought) - {TOLERANCE} AS floor"
    )


def _compute_exact_scores(
    pairs: DataFrame, count: int, postings: DataFrame, vectors: QueryVectors
) -> DataFrame:
    """Compute the ``similarity`` of at most ``count`` pairs. ``postings`` must cover every feature a pair shares."""
    entry_weights = join_large_table(
        pairs, count, postings.select("entry_id", "feature", "weight"), "entry_id"
    )
    query_weights = broadcast_if_few_rows(
        vectors.rows.selectExpr("query_id", "feature", "weight AS own_weight"),
        vectors.count,
    )
    shared_features = entry_weights.join(query_weights, ["query_id", "feature"])
    return shared_features.groupBy(*_PAIR_KEYS).agg(
        F.expr("sum(weight * own_weight) AS similarity")
    )
