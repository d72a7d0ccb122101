"""Synthetic documents and brute-force reference implementations shared by the tests."""

import random
from collections.abc import Callable
from itertools import combinations, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = [
    "".join(letters)
    for letters in product("bdgkmpstß", "aeiouéü", "lnrx", ["", "a", "en", "ö"])
]

# Names that collide with the operators' internal columns, including one in a different case and one that needs quoting.
CONFLICTING_COLUMNS = [
    "variant",
    "spans",
    "id",
    "digest",
    "row",
    "words",
    "label",
    "start",
    "Score",
    "odd.`name",
]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def sentences(rng: random.Random, count: int) -> list[str]:
    return [f"{prose(rng, rng.randint(6, 10)).capitalize()}." for _ in range(count)]


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write ``documents`` and ``labels`` tables with nulls, irregular whitespace, and duplicate rows and texts."""
    rng = random.Random(7)
    tokens = [
        *WORDS[:6],
        "Bal",
        "BAL",
        "É",
        "é",
        "a#b",
        "<p>",
        "\U0001f33f",
        "\u00a0",
        "\x1c",
        "\x00",
    ]
    separators = [
        *" " * 20,
        "  ",
        "\t",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x0c",
        ". ",
        ",",
        "!?",
        "\n \n",
    ]
    texts = [
        "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randint(1, 150))
        )
        for _ in range(100)
    ]
    texts += [
        None,
        "",
        " \n\n",
        "one",
        "a b\na b\n a b\na b\r\n",
        "x x x x",
        *[prose(rng, 120)] * 50,
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "en", "", "und", None]), rng.choice("ab"))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        *rows[:3],
        (None, texts[0], "en", None),
        (None, prose(rng, 60), "rare", None),
    ]
    labels = [
        (rng.choice([None, *range(150)]), *rng.choices([0, 1, None], k=2))
        for _ in range(150)
    ]
    tables = {
        "documents": (rows, "doc_id text lang source"),
        "labels": (labels, "doc_id quality toxic"),
    }
    for name, (records, columns) in tables.items():
        pq.write_table(
            pa.table(list(map(list, zip(*records))), columns.split()),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def brute_force_clusters(
    keys, is_match: Callable[[int, int], bool]
) -> dict[int, tuple[int, int, bool]]:
    """Compare all pairs and return each key's cluster ID, degree and whether it is the cluster's representative."""
    clusters = {key: {key} for key in keys}
    degrees = dict.fromkeys(keys, 0)
    for left, right in combinations(clusters, 2):
        if is_match(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return {
        key: (min(cluster), degrees[key], key == min(cluster))
        for key, cluster in clusters.items()
    }
