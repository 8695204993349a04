"""In-memory reference implementations of corpus tokenization, TF-IDF and keyword extraction."""

import math
import re
from collections import Counter
from functools import cached_property

from tests.plain import text
from tests.support.tables import Tables


def document_frequencies(documents: dict) -> Counter:
    return Counter(term for terms in documents.values() for term in set(terms))


def idf(doc_freq: int, n_documents: int) -> float:
    return math.log((1 + n_documents) / (1 + doc_freq)) + 1


def compute_tfidf_vectors(documents: dict) -> dict:
    """Return each document's L2-normalized TF-IDF weights, keyed by term."""
    doc_freqs = document_frequencies(documents)
    vectors = {}
    for key, terms in documents.items():
        raw_weights = {
            term: count * idf(doc_freqs[term], len(documents))
            for term, count in Counter(terms).items()
        }
        vectors[key] = {
            term: weight / math.hypot(*raw_weights.values())
            for term, weight in raw_weights.items()
        }
    return vectors


def top_keywords(documents: dict) -> dict:
    vectors = compute_tfidf_vectors(documents)
    return {
        key: sorted(sorted(weights), key=weights.get, reverse=True)[:3]
        for key, weights in vectors.items()
    }


class Corpora:
    """The four corpora built from a recipe export, each mapping row IDs to tokens."""

    def __init__(self, tables: Tables):
        self.splitter = text.ReferenceSegmenter(tables.rows("word_lists"))
        self.export = {row["row_id"]: row for row in tables.rows("recipes_csv")}
        self.complete = {
            key: row for key, row in self.export.items() if None not in row.values()
        }
        self.described = {
            key: row
            for key, row in self.export.items()
            if None not in (row["recipe_name"], row["description"])
        }

    @cached_property
    def keywords(self) -> dict:
        return {
            key: self.splitter.terms(row["description"])
            for key, row in self.described.items()
        }

    @cached_property
    def ingredients(self) -> dict:
        names = {
            key: text.decode_dictionary(row["ingredients"]) or {}
            for key, row in self.complete.items()
        }
        return {
            key: list(filter(None, map(text.clean_name, raw_names)))
            for key, raw_names in names.items()
        }

    @cached_property
    def steps(self) -> dict:
        def tokenize_steps(steps: list[str]) -> list[str]:
            return [
                word
                for step in steps
                for word in self._words(
                    re.sub(r"\A[0-9]+\. ", "", text.half_width(step))
                )
            ]

        return {
            key: tokenize_steps(text.decode_list(row["steps"]) or [])
            for key, row in self.complete.items()
        }

    @cached_property
    def descriptions(self) -> dict:
        return {
            key: self._words(text.half_width(row["description"]))
            for key, row in self.complete.items()
        }

    def _words(self, input_text: str) -> list[str]:
        return self.splitter.tokens(text.spell_numbers(text.unbracketed(input_text)))
