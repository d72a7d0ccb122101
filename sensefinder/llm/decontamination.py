"""Detect benchmark contamination in training documents with spaced seeds, using only built-in Spark functions.

A *mask* such as ``111010111`` hashes the words at its ones and ignores those at its zeros (Ma, Tromp and Li, 2002).
The masks are chosen so that at least one of them avoids the substituted words of a window, wherever they are.
Joining on the seed hashes therefore yields a candidate for every overlap, and each candidate is then verified
word by word.

If the benchmark's seeds are measured to be small enough, they are broadcast and documents are probed during the scan.
Otherwise a shuffle join is used, and adaptive query execution handles skewed keys.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensefinder.llm.frames import phases, sanitize_text, select_with_outputs
from sensefinder.operators.distribution import (
    broadcast_if_small,
    repartition_if_few_files,
)
from sensefinder.sources.workspace import materialize_as_table

log = logging.getLogger(__name__)

# A word is a run of letters, marks and digits. Kana and Han are written without spaces, so each character is a word.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^぀-鿿]]+|[぀-鿿]"

_DOCUMENT_KEYS = ["doc_id", "variant"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. Texts overlap if ``window`` aligned words have at most ``substitutions`` mismatches.

    Raises ``ValueError`` if the ``masks`` could miss such an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self) -> None:
        if not any("0" not in mask for mask in self.masks) or any(
            mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError(
                "masks must begin and end with a 1, and one of them must have no 0"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in placements):
                raise ValueError(
                    f"the masks miss a window whose words {mismatches} are replaced"
                )

    @property
    def shortest_item(self) -> int:
        """Minimum word count of a detectable item, which is the length of the shortest mask without zeros."""
        return min(len(mask) for mask in self.masks if "0" not in mask)

    def down_to(self, min_words: int) -> SpacedSeeds:
        """Return seeds that also detect whole items as short as ``min_words``, at the cost of more candidates."""
        return (
            replace(self, masks=(*self.masks, "1" * min_words))
            if 0 < min_words < self.shortest_item
            else self
        )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Annotate each ``doc_id, text`` row with its overlaps with the benchmark's ``item_id, text`` rows.

    Adds or replaces ``contaminated``, the sorted ``item_ids``, and ``matched_words``, the maximum number of matching
    words in any one alignment with an item. Case and punctuation are ignored. An item too short for a window must
    match in full. Items with fewer than ``seeds.shortest_item`` words never match; their count is logged, and
    :func:`find_uncheckable_items` returns them. Items with identical words are deduplicated to the smallest id.

    Null text is treated as empty, and text is never truncated. Each row is evaluated on its own text, even if its id
    is null or duplicated. An empty benchmark flags nothing, and empty ``documents`` gives an empty result.
    """
    with phases(documents.sparkSession) as materialize:
        overlaps = materialize(_find_overlaps(documents, benchmark, seeds))
    return select_with_outputs(
        _join_documents(documents, overlaps, "left"),
        documents,
        contaminated=overlaps["matched_words"].isNotNull(),
        item_ids=F.coalesce(
            overlaps["item_ids"], F.array().cast(overlaps.schema["item_ids"].dataType)
        ),
        matched_words=F.coalesce(overlaps["matched_words"], F.lit(0)),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, preserving the input schema."""
    with phases(documents.sparkSession) as materialize:
        overlaps = materialize(_find_overlaps(documents, benchmark, seeds))
    return _join_documents(documents, overlaps, "left_anti")


def find_uncheckable_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the benchmark rows that are too short to detect. Use :meth:`SpacedSeeds.down_to` to lower the limit."""
    return benchmark.filter(F.size(_words()) < seeds.shortest_item)


def _join_documents(documents: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    condition = documents["doc_id"].eqNullSafe(matches["doc_id"]) & (
        F.xxhash64(documents["text"]) == matches["variant"]
    )
    return documents.join(broadcast_if_small(matches), condition, how)


def _words(text_col: str = "text") -> Column:
    """Tokenize a text column into an array of hashes of its lowercased words."""
    return F.transform(
        F.regexp_extract_all(F.lower(sanitize_text(text_col)), F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _seed_hashes(
    texts: DataFrame, key_cols: list[str], masks: tuple[str, ...]
) -> DataFrame:
    """Return the key columns plus ``place, seed`` for each mask at each position where it fits within ``words``."""

    def build_seed_sql(mask_idx: int, mask: str) -> str:
        words_sql = ", ".join(
            f"words[place + {offset}]" for offset in _mask_offsets(mask)
        )
        return f"IF(place + {len(mask)} <= size(words), xxhash64({mask_idx}, {words_sql}), NULL)"

    # posexplode_outer stops the optimizer from adding an empty-array filter that would tokenize each text again.
    positions = texts.selectExpr(
        *key_cols, "words", "posexplode_outer(words) AS (place, word)"
    )
    seeds_sql = ", ".join(
        build_seed_sql(mask_idx, mask) for mask_idx, mask in enumerate(masks)
    )
    return positions.selectExpr(
        *key_cols, "place", f"explode(array({seeds_sql})) AS seed"
    ).filter("seed IS NOT NULL")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return ``doc_id, variant, item_ids, matched_words`` per contaminated document. ``variant`` is the text hash."""
    distinct_items = benchmark.groupBy(_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize_as_table(
        distinct_items.withColumn("item", F.monotonically_increasing_id())
    )
    if num_uncheckable := find_uncheckable_items(benchmark, seeds).count():
        log.warning(
            "%d benchmark items have under %d words and are not looked for",
            num_uncheckable,
            seeds.shortest_item,
        )
    item_seeds = materialize_as_table(
        _seed_hashes(items, ["item"], seeds.masks).toDF("item", "item_place", "seed")
    )

    texts = repartition_if_few_files(documents.select("doc_id", "text"), "doc_id")
    tokenized = texts.select(
        "doc_id", F.xxhash64("text").alias("variant"), _words().alias("words")
    )
    hits = _seed_hashes(tokenized, _DOCUMENT_KEYS, seeds.masks).join(
        broadcast_if_small(item_seeds), "seed"
    )

    # All hits of an alignment share the same shift. Group by document so it is tokenized once for all its alignments.
    shifts = hits.groupBy(*_DOCUMENT_KEYS, "item").agg(
        F.expr("collect_set(place - item_place) AS shifts")
    )
    candidates = materialize_as_table(
        shifts.join(broadcast_if_small(items), "item")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.expr(
                "collect_list(struct(item_id, words AS item_words, shifts)) AS proposals"
            )
        )
    )
    candidate_docs = _join_documents(
        documents.select("doc_id", "text"), candidates, "inner"
    )
    alignments = (
        candidate_docs.select(
            candidates["doc_id"], "variant", "proposals", _words().alias("words")
        )
        .selectExpr(*_DOCUMENT_KEYS, "words", "inline(proposals)")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "words",
            "item_id",
            "item_words",
            "explode(shifts) AS shift",
        )
    )
    return _verify_alignments(alignments, seeds)


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep the alignments with enough matching words within one window, and aggregate them per document."""
    word_matches = alignments.selectExpr(
        *_DOCUMENT_KEYS,
        "item_id",
        f"least(size(item_words), {seeds.window - seeds.substitutions}) AS needed",
        "filter(sequence(0, size(item_words) - 1), place -> get(words, shift + place) = item_words[place]) AS equal",
    )
    overlap_sql = f"size(filter(equal, (place, rank) -> get(equal, rank + needed - 1) - place < {seeds.window})) > 0"
    return (
        word_matches.groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.expr(
                f"sort_array(collect_set(IF({overlap_sql}, item_id, NULL))) AS item_ids"
            ),
            F.expr(f"max(IF({overlap_sql}, size(equal), NULL)) AS matched_words"),
        )
        .filter("matched_words IS NOT NULL")
    )
