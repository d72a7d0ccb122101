"""Brute-force reference implementation of TF-IDF search in pure Python."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product


def terms(text: str, stop_words=()) -> Counter:
    normalized = re.sub(r"[^a-z\s]", "", text.lower())
    tokens = [
        token
        for token in normalized.split()
        if len(token) > 1 and token not in stop_words
    ]
    return Counter(tokens + [" ".join(bigram) for bigram in pairwise(tokens)])


class Corpus:
    """TF-IDF vectors by document ID, following the vocabulary profile with no stop words or vocabulary limit."""

    def __init__(self, texts: dict[int, str | None]):
        term_counts = {
            doc_id: terms(text)
            for doc_id, text in texts.items()
            if re.search("[a-z]", (text or "").lower())
        }
        doc_freqs = Counter(
            term for doc_terms in term_counts.values() for term in doc_terms
        )
        self.idf = {
            term: math.log((len(term_counts) + 1) / (df + 1)) + 1
            for term, df in doc_freqs.items()
        }
        self.vectors = {doc_id: self.vector(texts[doc_id]) for doc_id in term_counts}

    def vector(self, text: str) -> dict[str, float]:
        weights = {
            term: count * self.idf[term]
            for term, count in terms(text).items()
            if term in self.idf
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def ranking(self, vector: dict[str, float]) -> list[tuple[int, float]]:
        """Return ``(doc_id, similarity)`` for every document, in descending order of similarity."""
        scores = {
            doc_id: sum(vector[t] * other[t] for t in vector.keys() & other.keys())
            for doc_id, other in self.vectors.items()
        }
        return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))

    def neighbours(self, doc_id: int) -> list[tuple[int, float]]:
        """Return the other documents with a positive similarity, in descending order of similarity."""
        return [
            (other, score)
            for other, score in self.ranking(self.vectors[doc_id])
            if other != doc_id and score > 0
        ]


def make_skewed_texts(seed: int, size: int = 300) -> dict[int, str | None]:
    """Generate texts with Zipf-distributed words, many duplicates, a boilerplate phrase and some very long outliers."""
    rng = random.Random(seed)
    words = ["".join(letters) for letters in product("bdgkmpst", "aeiou", "lnrx")]

    def make_text(length: int) -> str:
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, len(words) + 1)], k=length
            )
        )

    duplicate = make_text(5)
    boilerplate = make_text(12)
    long = make_text(150)
    medium = make_text(20)
    texts = [
        None,
        "123",
        "x",
        long,
        long,
        f"{long} {make_text(5)}",
        f"{make_text(9)} {long}",
        make_text(200),
        medium,
    ]
    texts += [
        medium.replace(rng.choice(medium.split()), make_text(1)) for _ in range(5)
    ]
    texts += [duplicate] * (size // 3) + [
        f"{boilerplate} {make_text(2)}" for _ in range(size // 6)
    ]
    texts += [make_text(rng.randint(1, 9)) for _ in range(size - len(texts))]
    return dict(zip(rng.sample(range(10 * size), size), texts))


def make_near_tie_texts() -> dict[int, str]:
    """Generate texts whose scores for ``cat`` tie to nine decimal places. Among them, the lowest ID scores lowest."""
    prefix = "cat " * 80_000
    texts = (
        {1: f"{prefix}aaa"}
        | dict.fromkeys(range(2, 22), f"{prefix}bbb")
        | {22: f"{prefix}ddd"}
    )
    return texts | dict.fromkeys(range(23, 201), "dog")
