"""Byte-level BPE encoding and decoding of a corpus with a given vocabulary."""

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from blotter.errors import ConfigurationError
from blotter.llm.frames import with_kernel_columns
from blotter.llm.kernels.merges import Vocabulary, decode, encode
from blotter.llm.kernels.pieces import SPLIT_PATTERN


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer whose ids match tiktoken's ordinary encoding, without special tokens.

    Within a task, the distinct pre-tokens of each batch slice are bucketed by length into padded
    matrices, and merges are vectorised across each matrix. No shuffle is needed. Each input row
    produces one output row, including duplicates. Existing columns with the same name as an output
    column are replaced, and all others pass through.
    """

    vocabulary: Vocabulary
    pattern: str = SPLIT_PATTERN

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Build a tokenizer from a token-to-rank mapping. A token's rank is also its id."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "a byte-level vocabulary needs a token for every byte"
            )
        if min(ranks.values()) < 0 or len(set(ranks.values())) < len(ranks):
            raise ConfigurationError("ranks must be distinct and not negative")
        if regex.compile(pattern).groups:
            raise ConfigurationError("the split pattern must not have capturing groups")
        return cls(Vocabulary.of(ranks), pattern)

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a `.tiktoken` file from `folder`, which defaults to `$TOKENIZER_DIR`.

        The file only needs to exist on the driver.
        """
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ConfigurationError(
                "name the folder of vocabularies, or set TOKENIZER_DIR"
            )
        fields = Path(folder, name).read_bytes().split()
        tokens = map(base64.b64decode, fields[::2])
        ranks = map(int, fields[1::2])
        return cls.of(dict(zip(tokens, ranks, strict=True)), pattern)

    def encode(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Replace `text` with `token_ids`, without truncation. Null or empty text has no tokens."""
        vocabulary = self.vocabulary
        pattern = self.pattern
        return with_kernel_columns(
            documents,
            text,
            lambda texts: [encode(texts, pattern, vocabulary)],
            "token_ids array<int>",
        )

    def decode(self, df: DataFrame, token_ids: str = "token_ids") -> DataFrame:
        """Replace `token_ids` with `decoded` bytes; null if the array is null or any id invalid."""
        vocabulary = self.vocabulary
        return with_kernel_columns(
            df, token_ids, lambda ids: [decode(ids, vocabulary)], "decoded binary"
        )

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Encode and decode in one pass, replacing `text` with `token_ids` and `decoded`."""
        vocabulary = self.vocabulary
        pattern = self.pattern

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts, pattern, vocabulary)
            return [ids, decode(ids, vocabulary)]

        output_ddl = "token_ids array<int>, decoded binary"
        return with_kernel_columns(documents, text, encode_and_decode, output_ddl)
