"""Search variants: headword-level results, filtered search, per-source search and relevance feedback."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensefinder.functions.patterns import contains_pattern
from sensefinder.functions.scores import ranking_order, quantize_score
from sensefinder.operators.dictionary import with_headwords
from sensefinder.operators.distribution import (
    broadcast_if_few_rows,
    broadcast_if_small,
    run_concurrently,
    join_large_table,
    lookup_join,
    repartition_by_key,
    repartition_if_few_files,
)
from sensefinder.operators.index import Index
from sensefinder.operators.model import Model, l2_normalize, with_tfidf_weights
from sensefinder.operators.profiles import HashedProfile, VocabProfile
from sensefinder.operators.ranking import (
    MAP_SIDE_LIMIT,
    top_n_per_group,
    top_n_with_row_number,
)
from sensefinder.operators.search import (
    HIT_COLUMNS,
    HitLimits,
    filter_valid_queries,
    find_top_hits,
    prepare_queries,
    search,
)
from sensefinder.operators.similarity import (
    QueryVectors,
    cosine_scores,
    compute_pair_similarity,
)
from sensefinder.operators.word_patterns import match_patterns
from sensefinder.sources.workspace import materialize, materialize_as_table

# Extra hits fetched beyond top_n to detect entries that tie for the last rank.
TIE_ROOM = 200


def search_in_dictionary_order(index: Index, queries: DataFrame) -> DataFrame:
    """Like :func:`search`, but return ``word, definition`` and break ties on them (nulls last) instead of the id.

    Ids can then be arbitrary, so records without a key need not be sorted for a single batch of searches.
    Scores are ranked without the text columns, which are joined only for entries that reach a query's cutoff score.
    """
    vectors, limits = prepare_queries(index, filter_valid_queries(queries))
    entries = index.entries.selectExpr(
        "word IS NULL AS nameless", "word", "definition", "entry_id"
    )
    order = [quantize_score("similarity").desc(), *map(F.col, entries.columns)]
    hits = limits.rank(
        join_large_table(
            *_find_candidates_with_ties(index, vectors, limits), entries, "entry_id"
        ),
        order,
    )
    padding = limits.fillers(
        top_n_with_row_number(entries, limits.depth, "slot")
    ).withColumn("similarity", F.lit(0.0))
    combined = hits.drop("rank").unionByName(padding).repartition("query_id")
    return limits.rank(
        combined.groupBy("query_id", *entries.columns).agg(
            F.expr("max(similarity) AS similarity")
        ),
        order,
    )


def _find_candidates_with_ties(
    index: Index, vectors: QueryVectors, limits: HitLimits
) -> tuple[DataFrame, int]:
    """Return the scored pairs at or above their query's top-N cutoff score, and their row count.

    A query whose ties overflow ``TIE_ROOM`` is rescored against the cutoff found in the first pass.
    """
    score_columns = ["query_id", "entry_id", "similarity"]
    quantized_score = quantize_score("similarity")
    cutoff = F.min(F.when(F.expr("rank <= top_n"), quantized_score)).over(
        Window.partitionBy("query_id")
    )
    overfetched = limits.with_limits(
        find_top_hits(index, vectors, limits.deepened(TIE_ROOM))
    ).withColumn("cut_off", cutoff)
    top_hits = materialize(overfetched.filter(quantized_score >= F.col("cut_off")))
    hit_count, overflow_count = top_hits.selectExpr(
        "count(*)", f"count_if(rank = top_n + {TIE_ROOM})"
    ).first()
    if not overflow_count:
        return top_hits.select(*score_columns), hit_count
    cutoffs = broadcast_if_few_rows(
        top_hits.filter(f"rank = top_n + {TIE_ROOM}").select("query_id", "cut_off"),
        overflow_count,
    )
    overflow_vectors = replace(vectors, rows=vectors.rows.join(cutoffs, "query_id"))
    rescored = cosine_scores(
        overflow_vectors, index.postings_for(overflow_vectors.rows)
    ).filter(quantized_score >= F.col("cut_off"))
    complete_hits = top_hits.join(cutoffs, "query_id", "left_anti")
    candidates = materialize(
        complete_hits.select(*score_columns).union(rescored.select(*score_columns))
    )
    return candidates, candidates.count()


def search_headwords(index: Index, queries: DataFrame) -> DataFrame:
    """Return the top distinct headwords per query, each with its best entry and its ``matching_senses`` count.

    A query's top entries, selected map-side before the shuffle, nearly always contain enough headwords, so only
    the senses of those headwords are counted. A query with too few falls back to aggregating all its matches.
    """
    vectors, limits = prepare_queries(index, filter_valid_queries(queries))
    headwords = with_headwords(index.entries).select("entry_id", "headword")
    scored = cosine_scores(vectors, index.postings).join(headwords, "entry_id")

    def rank_headwords(senses: DataFrame) -> DataFrame:
        best_sense = F.min(
            F.struct(-quantize_score("similarity"), "entry_id", "similarity")
        ).alias("best")
        per_headword = senses.groupBy("query_id", "headword").agg(
            best_sense, F.expr("count(*) AS matching_senses")
        )
        return limits.rank(
            per_headword.select(
                "query_id",
                "headword",
                "best.entry_id",
                "best.similarity",
                "matching_senses",
            )
        )

    top_headwords = materialize(
        rank_headwords(
            top_n_per_group(scored, ["query_id"], ranking_order(), MAP_SIDE_LIMIT)
        )
    )
    complete_queries = (
        limits.with_limits(top_headwords)
        .filter("rank = top_n")
        .selectExpr("query_id", "true AS full")
    )
    selected_headwords = top_headwords.selectExpr("query_id", "headword", "true AS won")
    flagged = lookup_join(
        scored, complete_queries, ["query_id"], "left", limits.queries
    )
    flagged = lookup_join(
        flagged, selected_headwords, ["query_id", "headword"], "left", limits.total
    )
    return rank_headwords(flagged.filter("won OR full IS NULL"))


def build_merged_sense_index(entries: DataFrame, profile: HashedProfile) -> Index:
    """Build an index with one document per headword, with the headword as ``entry_id`` and a ``senses`` count.

    Bucket counts are summed instead of concatenating definitions, so a word may have any number of senses.
    """
    senses = with_headwords(
        repartition_if_few_files(
            entries.filter(profile.accepts("definition")), "entry_id"
        )
    )
    senses = senses.selectExpr("headword AS entry_id", "definition")
    grouped_counts = profile.bucket_counts(senses, "definition", ["entry_id"]).groupBy(
        "entry_id", "feature"
    )
    headwords, counts = run_concurrently(
        entries.sparkSession,
        lambda: materialize(
            senses.groupBy("entry_id").agg(F.expr("count(*) AS senses"))
        ),
        lambda: materialize_as_table(grouped_counts.agg(F.expr("sum(tf) AS tf"))),
    )
    features = materialize(
        profile.bucket_frequencies(counts.selectExpr("feature", "1L AS df"))
    )
    model = Model(profile, headwords.count(), features)
    return Index(
        model, headwords, model.weigh(model.describe(counts, "df"), "entry_id")
    )


def search_filtered(index: Index, queries: DataFrame) -> DataFrame:
    """Search the entries that match each query's ``pos`` and ``word_pattern``; a null disables that filter."""
    vectors, limits = prepare_queries(index, filter_valid_queries(queries))
    filters = filter_valid_queries(queries).selectExpr(
        "query_id", "pos AS wanted_pos", "word_pattern AS pattern"
    )
    entries = index.entries.select("entry_id", "word", "pos")
    is_eligible = F.expr("wanted_pos IS NULL OR pos = wanted_pos") & (
        F.isnull("pattern") | contains_pattern("word", "pattern")
    )
    vectors_with_filters = replace(
        vectors, rows=vectors.rows.join(broadcast_if_small(filters), "query_id")
    )
    scored = cosine_scores(
        vectors_with_filters, index.postings.join(entries, "entry_id"), is_eligible
    )
    hits = limits.rank(scored.select("query_id", "entry_id", "similarity"))
    padded_hits = limits.fill(
        hits,
        _find_lowest_eligible_ids(
            repartition_if_few_files(entries, "entry_id"),
            limits.with_limits(filters),
            limits.depth,
        ),
    )
    return limits.attach(padded_hits.select(*HIT_COLUMNS), entries, ["word", "pos"])


def _find_lowest_eligible_ids(
    entries: DataFrame, filters: DataFrame, depth: int
) -> DataFrame:
    """Return the ``top_n`` lowest eligible ids per query, computed once per distinct filter combination."""
    pattern_matches = match_patterns(entries, filters.select("pattern").distinct())
    eligible_entries = pattern_matches.unionByName(
        entries, allowMissingColumns=True
    ).selectExpr(
        "entry_id", "pattern", "explode(array_distinct(array(pos, NULL))) AS wanted_pos"
    )
    lowest_ids = top_n_per_group(
        eligible_entries, ["pattern", "wanted_pos"], ["entry_id"], depth
    )
    join_key = "struct(pattern, wanted_pos) AS filter"
    ids_by_filter = materialize(lowest_ids.selectExpr(join_key, "entry_id", "rank"))
    candidates = lookup_join(
        filters.selectExpr(join_key, "query_id", "top_n"), ids_by_filter, ["filter"]
    )
    return candidates.filter("rank <= top_n").select("query_id", "entry_id")


def search_each_source(
    entries: DataFrame, profile: VocabProfile, queries: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` hits scoring above 0 per query and source, using a separate model for each source.

    All models share one table, and no step is keyed by source alone until its rows are limited to the
    vocabulary size. This avoids skew when one source makes up most of the dictionary.
    """
    documents = entries.filter(profile.accepts("definition")).filter(
        "source IS NOT NULL"
    )
    num_tasks = profile.term_tasks(documents, "definition")
    statistics = profile.term_statistics(
        repartition_if_few_files(documents, "entry_id"),
        "definition",
        ["source"],
        num_tasks,
    )
    vocabularies = top_n_per_group(
        statistics, ["source"], [F.desc("total_count"), "term"], profile.max_features
    )
    features = materialize_as_table(
        vocabularies.join(documents.groupBy("source").count(), "source").select(
            "source",
            "term",
            "df",
            profile.idf(F.col("count")).alias("idf"),
            F.monotonically_increasing_id().alias("feature"),
        )
    )

    query_terms = profile.term_counts(queries, "query", ["query_id"])
    vectors = with_tfidf_weights(
        lookup_join(query_terms, features, ["term"]),
        ["query_id", "source"],
        F.col("idf"),
    )
    partitioned = (
        documents.repartition(num_tasks, "entry_id")
        if num_tasks
        else repartition_by_key(documents, "entry_id")
    )
    entry_terms = lookup_join(
        profile.term_counts(partitioned, "definition", ["entry_id", "source"]),
        features,
        ["source", "term"],
    )
    postings = with_tfidf_weights(
        entry_terms.repartition(num_tasks, "entry_id") if num_tasks else entry_terms,
        ["entry_id"],
        F.col("idf"),
    )
    scored = cosine_scores(
        QueryVectors.measure(vectors.drop("source", "term", "idf")),
        postings.drop("term", "idf"),
    )
    return top_n_per_group(scored, ["query_id", "source"], ranking_order(), top_n)


def search_widened(
    index: Index,
    queries: DataFrame,
    feedback_hits: int = 5,
    feedback_weight: float = 0.75,
) -> DataFrame:
    """Expand each query with the mean vector of its top hits (Rocchio feedback) and search again.

    ``first_similarity`` is a hit's score for the original query.
    """
    index = index.materialized()
    vectors, limits = prepare_queries(index, filter_valid_queries(queries))
    feedback_limits = HitLimits.measure(
        limits.limits.withColumn("top_n", F.lit(feedback_hits)), index.model.size
    )
    feedback = find_top_hits(index, vectors, feedback_limits).selectExpr(
        "query_id",
        "entry_id",
        f"{feedback_weight}D / count(*) OVER (PARTITION BY query_id) AS share",
    )
    feedback_postings = index.postings.join(
        broadcast_if_few_rows(feedback, feedback_limits.total), "entry_id"
    )
    expanded_vectors = (
        vectors.rows.unionByName(
            feedback_postings.withColumn("weight", F.expr("weight * share")).select(
                *vectors.rows.columns
            )
        )
        .groupBy("query_id", "feature", "df")
        .agg(F.expr("sum(tf) AS tf"), F.expr("sum(weight) AS tfidf"))
    )
    hits = materialize(
        find_top_hits(
            index,
            QueryVectors.measure(l2_normalize(expanded_vectors, ["query_id"])),
            limits,
        )
    )
    pairs = hits.select("query_id", "entry_id")
    original_scores = compute_pair_similarity(
        pairs, vectors.rows, "query_id", index.postings, "entry_id"
    )
    return hits.join(
        original_scores.withColumnRenamed("similarity", "first_similarity"),
        pairs.columns,
        "left",
    ).select(*HIT_COLUMNS, F.expr("coalesce(first_similarity, 0D) AS first_similarity"))


def search_each_profile(
    indexes: Mapping[str, Index], queries: DataFrame, **options
) -> DataFrame:
    """Run :func:`search` on every index and union the results, with a leading ``profile`` column."""

    def search_profile(name: str) -> DataFrame:
        return search(indexes[name], queries, **options).select(
            F.lit(name).alias("profile"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            queries.sparkSession, *(partial(search_profile, name) for name in indexes)
        ),
    )


def search_fused(
    indexes: Mapping[str, Index],
    queries: DataFrame,
    list_length: int = 50,
    damping: int = 60,
) -> DataFrame:
    """Merge each query's per-profile results by reciprocal rank fusion, keeping each hit's ``<profile>_rank``."""
    profile_hits = search_each_profile(
        indexes, queries.withColumn("top_n", F.lit(list_length)), fill=False
    )
    rank_columns = [
        F.min(F.when(F.col("profile") == name, F.col("rank"))).alias(f"{name}_rank")
        for name in indexes
    ]
    fused = profile_hits.groupBy("query_id", "entry_id").agg(
        F.expr(f"sum(1D / ({damping} + rank)) AS score"), *rank_columns
    )
    return HitLimits.measure(
        filter_valid_queries(queries), list_length * len(indexes)
    ).rank(fused, ranking_order("score"))
