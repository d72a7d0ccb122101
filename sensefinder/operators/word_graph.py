"""Graph analysis of dependencies between headwords: cross-references and usage in definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensefinder.functions.text import headword
from sensefinder.operators.dictionary import with_headwords
from sensefinder.operators.distribution import (
    run_concurrently,
    lookup_join,
    repartition_if_few_files,
)
from sensefinder.operators.graphs import (
    follow_pointers,
    page_rank,
    with_topological_layers,
)
from sensefinder.operators.profiles import Profile
from sensefinder.sources.workspace import materialize, materialize_as_table

IS_CROSS_REFERENCE = "startswith(definition, 'See ') AND endswith(definition, '.') AND length(definition) > 5"


def resolve_cross_references(entries: DataFrame) -> DataFrame:
    """Follow every ``See X.`` entry until it reaches a definition, a ``missing`` headword or a cycle (``loop``).

    A headword that has only cross-references redirects to the target of the one with the lowest ``entry_id``.
    """
    defined_entries = entries.filter("definition IS NOT NULL")
    target = headword(F.expr("substring(definition, 5, length(definition) - 5)")).alias(
        "headword"
    )
    per_headword = (
        with_headwords(defined_entries)
        .groupBy("headword")
        .agg(
            F.expr(f"min(entry_id) FILTER (WHERE NOT ({IS_CROSS_REFERENCE})) AS sense"),
            F.expr("min(entry_id) AS lowest"),
        )
    )
    references, headwords = run_concurrently(
        entries.sparkSession,
        lambda: materialize(
            defined_entries.filter(IS_CROSS_REFERENCE).select("entry_id", target)
        ),
        lambda: materialize(per_headword),
    )
    links = materialize(lookup_join(references, headwords, ["headword"], "left"))

    is_redirect = "sense IS NULL AND lowest IS NOT NULL"
    chains = follow_pointers(
        links.filter(is_redirect).selectExpr("entry_id AS source", "lowest AS target")
    )
    terminal_links = links.filter(f"NOT ({is_redirect})")
    endpoints = chains.union(terminal_links.selectExpr("entry_id", "entry_id", "0L"))
    return lookup_join(
        endpoints,
        terminal_links.withColumnRenamed("entry_id", "target"),
        ["target"],
        "left",
    ).selectExpr(
        "source AS entry_id",
        "CASE WHEN target IS NULL THEN 'loop' WHEN sense IS NULL THEN 'missing' ELSE 'resolved' END AS status",
        "IF(sense IS NULL, NULL, headword) AS final_headword",
        "sense AS final_entry_id",
        "IF(sense IS NULL, NULL, int(hops + 1)) AS hops",
    )


def build_usage_graph(
    entries: DataFrame, profile: Profile
) -> tuple[DataFrame, DataFrame]:
    """Return ``headword, node`` rows and the edges from each headword to the other headwords in its definitions."""
    senses = with_headwords(repartition_if_few_files(entries, "entry_id"))
    nodes = materialize(
        senses.select("headword")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    tokens = profile.distinct_tokens(senses, "definition", ["headword"])
    usages = lookup_join(tokens, nodes.toDF("token", "target"), ["token"])
    edges = lookup_join(usages, nodes.toDF("headword", "source"), ["headword"]).filter(
        "source <> target"
    )
    return nodes, materialize_as_table(edges.select("source", "target").distinct())


def compute_headword_page_rank(
    entries: DataFrame, profile: Profile, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the usage graph and return ``headword, score, uses, used_by``."""
    ranked = page_rank(*build_usage_graph(entries, profile), iterations, damping)
    return ranked.selectExpr(
        "headword", "score", "out_degree AS uses", "in_degree AS used_by"
    )


def find_core_vocabulary(entries: DataFrame, profile: Profile) -> DataFrame:
    """Iteratively remove headwords not used to define any other and return ``headword, removed_in, in_core``."""
    layered_nodes = with_topological_layers(*build_usage_graph(entries, profile))
    return layered_nodes.selectExpr(
        "headword", "int(layer) AS removed_in", "layer IS NULL AS in_core"
    )
