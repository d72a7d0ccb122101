"""Main-text extraction from HTML, using majority votes across the pages of each host.

Single-page heuristics can fail, for example when the comments are longer than the article. Pages from the
same host share templates, so aggregating over them corrects these errors:

1. Each page is parsed once into text blocks and scored containers (:mod:`sensefinder.llm.html_layout`).
2. Each page votes for several variants of the tag-and-class path of its best container. A path wins if most
   of the host's pages that contain it vote for it, so each of a host's templates can have its own winner.
3. Each page is re-extracted from its container on the best winning path.
4. Pages vote again on boilerplate candidates: elements inside the article whose names suggest boilerplate.
   The name alone is never enough. A page flags a candidate only if the article has prose elsewhere and the
   candidate is short, has no paragraphs, is link-heavy or trails the prose. If most of a host's pages agree
   on a path, that decision applies to all of them.
5. *Template* text is removed from articles: text that stays constant in its slot (the path of its container)
   while the main prose changes.

Votes are plain counts, aggregated map-side before the shuffle, so a host may have any number of pages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest, xxh32_intdigest

from sensefinder.llm.arrays import slice_batches
from sensefinder.llm.frames import sanitize_text
from sensefinder.llm.html_layout import MIN_PROSE_LENGTH, parse_page_layout
from sensefinder.operators.distribution import lookup_join, repartition_if_few_files
from sensefinder.sources.workspace import materialize_as_table

_LAYOUT_SCHEMA = (
    "page_id bigint, url string, blocks array<struct<"
    " text: string, fence: int, doubt: int, slot: string, slot_depth: int>>,"
    " containers array<struct<paths: array<string>, score: double, fenced: boolean,"
    " depth: int, first: int, stop: int, title: int>>,"
    " suspects array<struct<path: string, depth: int, first: int, stop: int, suspicion: int, own_header: boolean,"
    " chars: int, link_chars: int, paragraph_chars: int>>"
)
_SLOT_CONTENT_SCHEMA = (
    "article binary, host string, slot string, content binary, sketch array<bigint>"
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Minimum fraction of a host's pages that must vote for a path to make it a rule. This also bounds the number
# of rules per host. Paths that look like boilerplate need much higher support.
_MIN_SUPPORT = 0.02
_MIN_BOILERPLATE_SUPPORT = 0.4

# Maximum number of boilerplate decisions per host. For rarer paths, each page falls back to its own decision.
_MAX_VERDICTS = 1000

# A text is template text if it appears in at least this many unrelated articles, and its slot averages at least
# this many articles per distinct text.
_ARTICLES_PER_TEMPLATE_TEXT = 3

# Prose is summarized by a bottom-k sketch of its word trigrams. Near-duplicates share at least half of a sketch.
_SKETCH_SIZE = 32
_IS_UNRELATED_SQL = (
    "2 * size(array_intersect(sketch, taken)) < least(size(sketch), size(taken))"
)

# A page votes for its best container, but is extracted from one on a winning path, preferably with text of its own.
_PATH_VOTES_SQL = "sort_array(transform(box.paths, path -> coalesce(try_element_at(votes, path), 0)), false)"
_BEST_CONTAINER_SQL = (
    "array_max(transform(containers, box -> struct(box.score, -box.first, box))).box"
)
_CHOSEN_CONTAINER_SQL = f"""array_max(transform(
    filter(containers, box -> {_PATH_VOTES_SQL}[0] > 0 OR box.score > 0 AND NOT box.fenced),
    box -> struct({_PATH_VOTES_SQL}[0] * sign(box.score), {_PATH_VOTES_SQL}, box.score, -box.first, box))).box"""

# Indices of the chosen container's blocks outside structural boilerplate, and the span of its high-confidence prose.
_INNER_BLOCKS_SQL = "filter(sequence(chosen.first, chosen.stop), at -> at < chosen.stop AND blocks[at].fence <= chosen.depth)"
_CONFIDENT_PROSE_SQL = """aggregate(filter(inside, at -> blocks[at].slot_depth >= 0 AND blocks[at].doubt <= chosen.depth),
    struct(int(NULL) AS first, int(NULL) AS last, 0 AS chars),
    (sure, at) -> struct(coalesce(sure.first, at), at, sure.chars + length(blocks[at].text)))"""

# A candidate's name scores 1 or 2, and every other signal 1. An element holding all of the article's prose is
# never a candidate.
_SHORT_BOX_LENGTH = 400
_MIN_BOILERPLATE_SIGNALS = 3
_BOILERPLATE_CANDIDATES_SQL = f"""transform(
    filter(suspects, box -> box.depth > chosen.depth AND box.first >= chosen.first AND box.stop <= chosen.stop
        AND (sure.first < box.first OR sure.last >= box.stop)),
    box -> struct(box.path, box.first, box.stop, box.own_header, box.suspicion
        + int(3 * box.link_chars > box.chars)
        + IF(box.chars < least({_SHORT_BOX_LENGTH}, sure.chars), 1 + int(box.paragraph_chars = 0), 0)
        + int(sure.chars >= {MIN_PROSE_LENGTH} AND (box.first > sure.last OR box.stop <= sure.first))
        >= {_MIN_BOILERPLATE_SIGNALS} AS furniture))"""
_WITHOUT_BOILERPLATE_SQL = """array_except(inside, flatten(transform(
    filter(on_trial, box -> coalesce(try_element_at(verdicts, box.path), box.furniture)),
    box -> filter(sequence(box.first, box.stop - 1), at -> NOT (box.own_header AND blocks[at].slot_depth < 0)))))"""
_PROSE_BLOCKS_SQL = (
    "filter(transform(numbers, at -> blocks[at]), block -> block.slot_depth >= 0)"
)

# Identical articles on a host share a key. An article with all its prose in one slot has no template text,
# so its key is null.
_ARTICLE_KEY_SQL = """IF(host IS NOT NULL AND array_min(prose.slot) <> array_max(prose.slot),
    unhex(sha2(to_json(struct(host, chosen.depth, prose)), 256)), NULL)"""
_WITHOUT_TEMPLATE_SQL = """filter(numbers,
    at -> NOT (blocks[at].slot_depth > chosen.depth AND coalesce(array_contains(template, blocks[at].slot), false)))"""

# Drop a trailing heading if everything it introduces, such as a comment section, was removed.
_LAST_BLOCK_SQL = "try_element_at(kept, -1)"
_HAS_ORPHAN_HEADING_SQL = f"size(kept) > 1 AND blocks[{_LAST_BLOCK_SQL}].slot_depth < 0 AND {_LAST_BLOCK_SQL} + 1 < chosen.stop"
_OUTPUT_BLOCKS_SQL = f"concat(array(chosen.title), slice(kept, 1, size(kept) - IF({_HAS_ORPHAN_HEADING_SQL}, 1, 0)))"
_ARTICLE_TEXT_SQL = rf"coalesce(array_join(transform({_OUTPUT_BLOCKS_SQL}, at -> blocks[at].text), '\n'), '')"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each ``page_id, url, html`` row as ``page_id, url, text, n_chars, path``.

    ``text`` holds the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed; ``path`` is the path of the source container. A page with no winning path or no host
    falls back to its best container outside boilerplate, with ties going to the first. A null page, or one
    without such text, yields an empty string. Every input row is returned, including duplicates and null ids.
    The slot with most of an article's prose is never treated as template text, however many pages repeat it.

    Each page is parsed whole, so a task needs memory for several times the page size. Extra columns are ignored,
    and an empty input returns no rows.
    """
    layouts = materialize_as_table(parse_page_layouts(pages))
    with_rules = lookup_join(
        layouts, materialize_as_table(learn_host_rules(layouts)), ["host"], "left"
    )
    with_candidates = _with_columns_in_order(
        with_rules,
        chosen=_CHOSEN_CONTAINER_SQL,
        inside=_INNER_BLOCKS_SQL,
        sure=_CONFIDENT_PROSE_SQL,
        on_trial=_BOILERPLATE_CANDIDATES_SQL,
    )
    host_decisions = materialize_as_table(_vote_on_boilerplate(with_candidates))
    with_decisions = lookup_join(
        with_candidates.drop("containers", "suspects", "votes"),
        host_decisions,
        ["host"],
        "left",
    )
    articles = _with_columns_in_order(
        with_decisions,
        numbers=_WITHOUT_BOILERPLATE_SQL,
        prose=_PROSE_BLOCKS_SQL,
        article=_ARTICLE_KEY_SQL,
    )
    projected = articles.select(
        "page_id", "url", "blocks", "chosen", "numbers", "article"
    )
    with_templates = lookup_join(
        projected,
        materialize_as_table(_find_template_slots(articles)),
        ["article"],
        "left",
    )
    extracted = _with_columns_in_order(
        with_templates, kept=_WITHOUT_TEMPLATE_SQL, text=_ARTICLE_TEXT_SQL
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "chosen.paths[0] AS path",
    )


def _with_columns_in_order(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns sequentially, so that each SQL expression can reference the earlier ones."""
    for name, expression in expressions.items():
        df = df.withColumn(name, F.expr(expression))
    return df


def parse_page_layouts(pages: DataFrame) -> DataFrame:
    """Apply ``parse_page_layout`` to each page, returning ``page_id, url, blocks, containers, suspects, host``."""
    schema = StructType.fromDDL(_LAYOUT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            layout_columns = zip(*map(parse_page_layout, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *layout_columns], schema=arrow_schema
            )

    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    host = F.nullif(
        F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1), F.lit("")
    )
    return (
        repartition_if_few_files(html_df, "page_id")
        .mapInArrow(parse_batches, schema)
        .withColumn("host", host)
    )


def learn_host_rules(layouts: DataFrame) -> DataFrame:
    """Return ``host, votes``, where ``votes`` maps each of the host's winning paths to its vote count."""
    scored_pages = layouts.where(
        "host IS NOT NULL AND array_max(containers.score) > 0"
    ).withColumn("best", F.expr(_BEST_CONTAINER_SQL))
    page_paths = scored_pages.selectExpr(
        "host", "best", "explode(array_distinct(flatten(containers.paths))) AS path"
    )
    path_counts = materialize_as_table(
        page_paths.groupBy("host", "path").agg(
            F.expr("count_if(array_contains(best.paths, path)) AS pages"),
            F.expr("count(*) AS seen"),
            F.expr("count_if(path = best.paths[0]) AS voters"),
            F.expr(
                "every(best.fenced OR NOT array_contains(best.paths, path)) AS fenced"
            ),
        )
    )
    host_totals = path_counts.groupBy("host").agg(F.expr("sum(voters) AS voters"))
    majority_paths = lookup_join(
        path_counts.where("2 * pages > seen").select("host", "path", "pages", "fenced"),
        host_totals,
        ["host"],
    )
    rules = majority_paths.where(
        f"pages >= voters * IF(fenced, {_MIN_BOILERPLATE_SUPPORT}, {_MIN_SUPPORT})"
    )
    return rules.groupBy("host").agg(
        F.expr("map_from_entries(collect_list(struct(path, pages))) AS votes")
    )


def _vote_on_boilerplate(pages: DataFrame) -> DataFrame:
    """Return ``host, verdicts``, mapping each candidate path with a majority decision to whether it is boilerplate."""
    candidates = pages.where("host IS NOT NULL AND size(suspects) > 0").selectExpr(
        "host", "inline_outer(on_trial)"
    )
    path_counts = materialize_as_table(
        candidates.where("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.expr("count_if(furniture) AS ayes"), F.expr("count(*) AS seen"))
    )
    with_totals = lookup_join(
        path_counts,
        path_counts.groupBy("host").agg(F.expr("sum(seen) AS ballots")),
        ["host"],
    )
    majority_paths = with_totals.where(
        f"2 * ayes <> seen AND seen * {_MAX_VERDICTS} >= ballots"
    )
    decision_map = F.expr(
        "map_from_entries(collect_list(struct(path, 2 * ayes > seen))) AS verdicts"
    )
    return majority_paths.groupBy("host").agg(decision_map)


def _find_template_slots(articles: DataFrame) -> DataFrame:
    """Return ``article, template``, listing the slots of each article that hold its host's template text."""
    slot_contents = materialize_as_table(_side_slot_contents(articles).distinct())
    slot_counts = slot_contents.groupBy("host", "slot").agg(
        F.expr("count(*) AS articles"), F.expr("count(DISTINCT content) AS texts")
    )
    low_cardinality_slots = slot_counts.where(
        f"texts * {_ARTICLES_PER_TEMPLATE_TEXT} <= articles"
    ).select("host", "slot")
    unrelated = lookup_join(
        slot_contents, materialize_as_table(low_cardinality_slots), ["host", "slot"]
    )

    # For each text, every pass removes one article that contains it, along with that article's near-duplicates.
    for _ in range(_ARTICLES_PER_TEMPLATE_TEXT - 1):
        representatives = materialize_as_table(
            unrelated.groupBy("content").agg(F.min("sketch").alias("taken"))
        )
        unrelated = (
            lookup_join(unrelated, representatives, ["content"])
            .where(_IS_UNRELATED_SQL)
            .drop("taken")
        )
    template_contents = lookup_join(
        slot_contents,
        materialize_as_table(unrelated.select("content").distinct()),
        ["content"],
    )
    return template_contents.groupBy("article").agg(
        F.collect_list("slot").alias("template")
    )


def _side_slot_contents(articles: DataFrame) -> DataFrame:
    """Return one row per secondary slot of an article, with a hash of its blocks and a sketch of the main prose."""
    schema = StructType.fromDDL(_SLOT_CONTENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                slot_row
                for row in batch.to_struct_array()
                for slot_row in _hash_side_slots(**row.as_py())
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # A plain filter on the key would be pushed down, re-evaluating the chosen container for every reference to it.
    row_array = F.array(F.struct("article", "host", "chosen.depth", "prose"))
    return articles.select(
        F.inline(F.filter(row_array, lambda row: row["article"].isNotNull()))
    ).mapInArrow(hash_batches, schema)


def _hash_side_slots(
    article: bytes, host: str, depth: int, prose: list[dict]
) -> Iterator[dict]:
    texts_by_slot = defaultdict(list)
    for block in prose:
        texts_by_slot[block["slot"]].append(block["text"])
    main_slot = max(texts_by_slot, key=lambda slot: sum(map(len, texts_by_slot[slot])))
    words = " ".join(texts_by_slot[main_slot]).encode().split()
    trigrams = (
        b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    )
    sketch = nsmallest(_SKETCH_SIZE, set(map(xxh32_intdigest, trigrams)))
    for slot in sorted(
        {block["slot"] for block in prose if block["slot_depth"] > depth} - {main_slot}
    ):
        content_hash = xxh3_128_digest(
            "\n".join([host, slot, *texts_by_slot[slot]]).encode()
        )
        yield {
            "article": article,
            "host": host,
            "slot": slot,
            "content": content_hash,
            "sketch": sketch,
        }
