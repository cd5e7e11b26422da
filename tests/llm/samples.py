"""Shared sample data and helpers for the corpus tests. All texts are synthetic."""

import random
import re
from collections.abc import Callable

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.bpe import SPLIT_PATTERN, ByteBpe

TEXT_SCHEMA = "doc_id long, text string"
# Names of the operators' temporary columns, plus one name that needs quoting.
COLLIDING_COLUMNS = (
    "id hash salt salts size length content digest rank component count row share stripe offset"
    " documents part place cells vector body good is_target log_weight copies target a.b".split()
)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must not read or modify, each set to its own name."""
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return the set of lowercased word shingles in a text."""
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def build_tiktoken_encoder(tokenizer: ByteBpe) -> Callable[[str], list[int]]:
    """Return a reference tiktoken encoder that uses the tokenizer's vocabulary."""
    tokens = tokenizer.vocabulary.tokens.to_pylist()
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    enc = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return enc.encode_ordinary


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random lowercase words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=length)
    return [
        "w" + "".join(chr(ord("a") + int(digit)) for digit in str(n)) for n in word_ids
    ]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def uses_python_worker(plan: str) -> bool:
    """Return whether a physical plan has an operator that runs in a Python worker."""
    return bool(re.search("Python|Pandas|InArrow", plan))
