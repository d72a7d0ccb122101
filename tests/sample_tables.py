"""Small input tables covering edge cases. All data is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sensefinder.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
START = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)

STOP_WORDS = ["a", "the", "of", "for", "see", "don't"]
WORDS = "small tool used cutting wood dog cat large water plant kind sharp blade metal red bird song night".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "\u00a0",
    "123 !!!",
    "of the",
    "x y z",
    "\u0130stanbul \u212aelvin",
    "\u0130",
    "\u0441\u043b\u043e\u0432\u043e",
    "small\u00a0dog\u2003cat",
    " small  dog ",
    'well-known, "quoted" \\ tool',
    "dog\r\ncat\rbird\x0bsong\x1cnight",
    "dog dog dog dog",
    "\U0001f33f plant",
    "\u200b",
    "small dog\r",
]
EDGE_CASE_WORDS = [
    None,
    "",
    " ",
    "null",
    "NA",
    " Dog ",
    "DOG",
    "\u00c9clair",
    "\u00e9clair",
    "a%b",
    "a_b",
    "a\\b",
    "a\U0001f33fb",
]
PATTERNS = [
    None,
    "",
    "%",
    "_",
    "do",
    "DOG",
    "d_g",
    "a_b",
    "a\\b",
    "\\",
    "\u00c9",
    "\U0001f33f",
    "s%l",
    "a.b",
    "[a-z]",
    "do",
    "'",
]
CROSS_REFERENCES = [
    ("one", "See two."),
    ("two", "See  Three ."),
    ("two", "See nowhere."),
    ("three", "See dog."),
    ("ping", "See pong."),
    ("pong", "See ping."),
    ("tail", "See ping."),
    ("self", "See self."),
    ("lost", "See nowhere."),
    ("far", "See lost."),
    (None, "See one."),
    ("blank", "See  ."),
    ("plain", "See ."),
    ("near", "See plain."),
    ("broken", "See a\nb."),
]

QUERIES = [
    *(
        (query_id, text, None, None, None)
        for query_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (100, "small dog", 3, "noun", None),
    (101, "small dog", 2**31 - 1, None, "o"),
    (102, "small dog", 0, None, None),
    (103, "a sharp metal tool for cutting wood", -1, None, None),
    (104, "a sharp metal tool for cutting wood", 40, "verb", "a_"),
    (105, "xqzv wkkp", 5, "interjection", None),
    (106, "RED BIRD  night song", 1, None, ""),
    (107, "water plant", 7, "Noun", "\\"),
]

CSV_FILES = [
    'word,pos,definition\nok,n,"a, ""small"" dog"\nlong,n,x,extra\nlonger,n,x,\nshort,n\none\n\n \n'
    'multi,n,"red\nbird, a, song"\n'
    'null,a,void\nna,n,NA\nempty,n,""\n#N/A,n,tool\ndigits,n,123\nsame,n,small dog\nsame,n,small dog\n,n,small dog',
    "word,pos,definition\r\n spaced , n , water plant \r\n\r\nshort,n\r\n"
    'break,n,"wood\r\ntool"\r\nend,n,"metal\r"\r\nback\\,n,"cat\\"\r\n',
    "word,pos,definition",
]


def random_sentence(rng: random.Random, max_words: int = 6) -> str:
    return " ".join(rng.choices(WORDS + STOP_WORDS, k=rng.randint(1, max_words)))


def _make_entry(rng: random.Random, definition: str | None) -> tuple:
    pos = rng.choice(["noun", "noun", "verb", "Noun", None])
    word = rng.choice(WORDS[:8] + EDGE_CASE_WORDS)
    return (
        word,
        pos,
        definition,
        rng.choice(["botany", "music", None]),
        rng.choice(["big", "big", "Big", "other", "", None]),
    )


def awkward() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table. A third of the definitions are duplicates of a single text."""
    rng = random.Random(5)

    def random_timestamp() -> datetime:
        return START + timedelta(minutes=15 * rng.randrange(20))

    def random_text() -> str | None:
        return (
            rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.25 else random_sentence(rng)
        )

    definitions = (
        EDGE_CASE_TEXTS
        + [random_sentence(rng) for _ in range(50)]
        + ["A kind of small tool."] * 40
    )
    rows = [
        _make_entry(rng, definition)
        for definition in rng.sample(definitions, len(definitions))
    ]
    rows += [
        (word, None, definition, None, "other") for word, definition in CROSS_REFERENCES
    ]
    ids = [-7, *range(3, 3 * len(rows) - 3, 3), 2**40]
    actions = ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
    edits = [
        (
            edit_id,
            rng.choice(ids[:12] + [1, 2]),
            rng.choice(actions),
            *_make_entry(rng, random_text()),
            random_timestamp(),
            random_timestamp(),
        )
        for edit_id in range(50)
    ]
    requests = [
        (
            request_id,
            rng.choice([1, 1, 2, 3, 4, 5, None]),
            rng.choice(
                [
                    random_text(),
                    random_text(),
                    "small dog",
                    "smal dgo blaade",
                    "incomprehensibilities istambul",
                ]
            ),
            rng.choice([None, None, 1, 4, 200, 0]),
            rng.choice([None, "hashed", "vocab", "vocab", "VOCAB"]),
            random_timestamp(),
            random_timestamp(),
        )
        for request_id in range(50)
    ]
    labels = [
        (
            n,
            rng.choice(QUERIES)[0],
            rng.choice(ids[:40] + [1]),
            rng.choice([None, -1, 0, 1, 2]),
        )
        for n in range(400)
    ]
    return {
        "dictionary_entries": [
            (entry_id, *row) for entry_id, row in zip(ids, rows, strict=True)
        ],
        "dictionary_files": [
            (2**33 * i - 1, "same name.csv", content)
            for i, content in enumerate(CSV_FILES)
        ],
        "dictionary_edits": edits + edits[:10],
        "search_queries": QUERIES,
        "search_log": requests + requests[:10],
        "relevance_labels": labels,
        "word_patterns": list(enumerate(PATTERNS)),
        "stop_words": [
            (word, profile)
            for word in [*STOP_WORDS, "the"]
            for profile in ("vocab", "hashed")
        ],
        "documents": list(
            enumerate(EDGE_CASE_TEXTS + [random_sentence(rng, 200) for _ in range(10)])
        ),
        "benchmark": list(
            enumerate([None, " ", "small dog", random_sentence(rng, 50)])
        ),
    }


def append(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write tables to ``data_dir`` as job input and return the directory path."""
    for table_name, rows in tables.items():
        append(data_dir, table_name, rows)
    return str(data_dir)
