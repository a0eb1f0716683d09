"""Token counts without tokenising most of a text.

Nearly every word of a text is a vocabulary entry of its own. Which entries the tokenizer really leaves whole is
proven once, before any text is read, by merging each of them alone. Words so proven count as one token by a
lookup; only the other words go through the tokenizer's merges.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from panelcast.llm.byte_bpe import ASTRAL, SPACE
from panelcast.llm.frames import with_computed

#: Merged words that a task remembers, and the characters up to which a word is worth remembering.
WORDS_KEPT = 200_000
WORD_CHARS = 64
ID_BYTES = 4


def byte_signs() -> dict[str, int]:
    """The sign that a byte-level vocabulary writes for each byte: printable ones as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def class_ranges(library: Tokenizer) -> dict[str, list[tuple[int, int]]]:
    """Code points that the library takes for letters and for numbers, as ranges.

    Unicode adds letters every year, so the classes come from the library's own build: it cuts one string of all
    code points where the class changes, and one sample of each run tells the class.
    """
    cut = library.pre_tokenizer.pre_tokenize_str
    points = [*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)]
    ranges = {"letters": [(ord("A"), ord("Z")), (ord("a"), ord("z"))], "numbers": [(ord("0"), ord("9"))]}
    for _, (start, end) in cut("".join(map(chr, points))):
        for kind, sample in (("letters", "a"), ("numbers", "1")):
            if len(cut(sample + chr(points[start]))) == 1:
                ranges[kind].append((points[start], points[end - 1]))
    return ranges


def word_pattern(ranges: dict[str, list[tuple[int, int]]], last: int) -> re.Pattern[str]:
    """The split pattern of byte-level vocabularies for texts without characters beyond ``last``."""
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{min(b, last):08x}" for a, b in ranges[kind] if a <= last) for kind in ("letters", "numbers"))
    return re.compile(
        f" ?[{letters}]+| ?[{numbers}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{SPACE}{letters}{numbers}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class WordTokens(dict[str, bytes]):
    """Token ids of words, as the split pattern cuts them: vocabulary entries from the start, merged words when first met.

    Ids are packed as 32-bit numbers, so that those of a text are joined without touching each.
    """

    def __init__(self, definition: str):
        library = Tokenizer.from_str(definition)
        content = json.loads(definition)
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if not byte_level.items() <= (content["pre_tokenizer"] or {}).items() or content["normalizer"]:
            raise ValueError("only byte-level vocabularies without normalisation can be read word by word")
        self.merge = library.model.tokenize
        signs = byte_signs()
        self.signs = {byte: sign for sign, byte in signs.items()}
        self.token_bytes = {number: bytes(map(signs.__getitem__, entry)) for entry, number in content["model"]["vocab"].items()}
        ranges = class_ranges(library)
        self.pattern, self.short_pattern = word_pattern(ranges, sys.maxunicode), word_pattern(ranges, 0xFFFF)
        super().__init__(self.proven_whole(content["model"]["vocab"]))
        self.room = len(self) + WORDS_KEPT

    def proven_whole(self, vocabulary: dict[str, int]) -> dict[str, bytes]:
        """The entries that merging leaves as one token and that are text of their own, by that text."""
        whole = {}
        for entry, number in vocabulary.items():
            if [t.id for t in self.merge(entry)] == [number]:
                try:
                    whole[self.token_bytes[number].decode()] = packed([number])
                except UnicodeDecodeError:  # a part of a character
                    continue
        return whole

    def __missing__(self, word: str) -> bytes:
        ids = packed([t.id for t in self.merge(word.encode().decode("latin-1").translate(self.signs))])
        if len(word) <= WORD_CHARS and len(self) < self.room:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Token ids of a text; special tokens' strings are plain text."""
        pattern = self.pattern if ASTRAL.search(text) else self.short_pattern
        return b"".join(map(self.__getitem__, pattern.findall(text)))


class TokenCounter:
    """Counts tokens by word. Special tokens' strings in a text are one token each, as the library has it by default."""

    def __init__(self, definition: str):
        self.words = WordTokens(definition)
        special = json.loads(definition)["added_tokens"]
        if any(t[option] for t in special for option in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("special tokens that take in their surroundings are not supported")
        longest_first = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, text: str | None) -> int:
        parts = self.special.split(text or "")
        return len(parts) - 1 + sum(len(self.words.of(part)) // ID_BYTES for part in parts)


@lru_cache(2)
def counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer's definition, by default the English byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def shared_definition(spark: SparkSession, path: str | None):
    """The definition as a broadcast: its size is the vocabulary's, not the corpus's."""
    return spark.sparkContext.broadcast(read_definition(path))


def count_tokens(df: DataFrame, text: str = "text", tokenizer_path: str | None = None, counted: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, without begin or end tokens.

    A null or empty text has none. Rows are counted one by one, so repeated rows and keys stay; an input column
    named like the result is replaced, all others stay.
    """
    shared = shared_definition(df.sparkSession, tokenizer_path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        count = counter(shared.value).count
        return [pa.array([count(t.as_py()) for t in texts], pa.int64())]

    return with_computed(df, text, compute, f"`{counted}` long")
