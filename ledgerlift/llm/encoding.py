"""Exact BPE ids of whole texts, with each distinct word encoded once per batch.

The tokenizers library spends most of its time on words it has seen before. Both kinds of
tokenizer handled here never merge across a space, so a text's ids are those of its words in
order: texts are split on spaces, the distinct words are encoded, and the ids are gathered
back by position with numpy. Tokenizers of any other kind encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Letters, numbers and white space of Latin-1; words with other characters go to the library.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
WHITE = SPACE + "  -     　"
# How byte-level BPE cuts a text into pieces.
BYTE_LEVEL_PIECES = (rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                     rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A word with the space before it, or white space that belongs to no word.
SPACED_WORDS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
SLICE_BYTES = 2 << 20
LONGEST_REMEMBERED = 64
WORDS_AT_ONCE = 1 << 14


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer(name: str) -> str:
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: printable ones for themselves, then from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    It keeps the ids of up to ``remember`` words from one batch to the next, each with a hundred or two bytes.
    """

    def __init__(self, source: str, remember: int = 100_000):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.remember, self.known = remember, {}
        self.bytes = byte_characters()
        config = json.loads(source)
        self.spaced, self.pieces = None, None
        before, normal = config.get("pre_tokenizer") or {}, config.get("normalizer") or {}
        steps = before.get("pretokenizers", [])
        added = [t["content"] for t in config.get("added_tokens", [])]
        if any(" " in t or not t for t in added) or config.get("post_processor"):
            return
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not normal:
            self.spaced, self.pieces = True, re.compile(BYTE_LEVEL_PIECES)
        elif ([s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed"
              and steps[0]["invert"] and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]
              and [n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]):
            pattern = steps[0]["pattern"]["Regex"]
            for name, members in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
                pattern = pattern.replace(name, members)
            self.spaced, self.pieces = False, re.compile(pattern)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        firsts = "".join({re.escape(t[0]) for t in added})
        self.simple = re.compile(rf" ?(?:(?![{firsts}])[\t-\r!-~¡-ÿ])*" if firsts else r" ?[\t-\r!-~¡-ÿ]*")
        # Found in every word without a space that isn't simple.
        self.foreign = r"[^\t-\r!-~¡-ÿ]" + (f"|[{firsts}]" if firsts else "")

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece as unsigned 32-bit integers."""
        ids = self.known.get(piece)
        if ids is None:
            if piece.isascii() and piece.isprintable() and " " not in piece[1:]:
                characters = "Ġ" + piece[1:] if piece[0] == " " else piece
            else:
                characters = piece.encode().decode("latin-1").translate(self.bytes)
            ids = array("I", [token.id for token in self.model.tokenize(characters)]).tobytes()
            if len(self.known) < self.remember and len(piece) <= LONGEST_REMEMBERED:
                self.known[piece] = ids
        return ids

    def word(self, word: str) -> bytes:
        """The ids of one word, with or without a space before it."""
        ids = self.known.get(word)
        if ids is not None:
            return ids
        if not self.simple.fullmatch(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        pieces = self.pieces.findall(word if self.spaced else word.lower())
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self._piece, pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one more entry for the end)."""
        if self.spaced is None:
            each = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return (np.fromiter((i for ids in each for i in ids), np.uint32),
                    np.concatenate([[0], np.cumsum([len(ids) for ids in each], dtype=np.int64)]))
        split = pc.split_pattern(texts, " ")
        at = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        foreign = np.flatnonzero(self._holding(distinct, self.foreign))
        if self.spaced:
            codes, words = self._spaced(texts, at, codes, distinct, words, foreign)
        else:
            for i in foreign:
                words[i] = self.word(words[i])
        data, size = self._ids(words)
        begin = np.cumsum(size) - size
        del words
        # Positions take half the memory unless a text is so long that they need 64 bits.
        most = max(len(data), int(size @ np.bincount(codes, minlength=len(size))))
        place = np.int32 if most < 1 << 31 else np.int64
        size, begin = size.astype(place), begin.astype(place)
        each = size[codes]
        ends = np.cumsum(each, dtype=place)
        shift = begin[codes]
        shift -= ends
        shift += each
        index = np.repeat(shift, each)
        del shift, each
        index += np.arange(len(index), dtype=place)
        return data[index], np.concatenate([np.zeros(1, np.int64), ends])[at]

    @staticmethod
    def _holding(words: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False).astype(bool)

    def _ids(self, words: list[str | bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has. Bytes are ids already."""
        parts, sizes = [], [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_AT_ONCE):
            pieces, at = [], [0]
            for word in words[start:start + WORDS_AT_ONCE]:
                if type(word) is bytes:
                    pieces.append(word)
                else:
                    pieces += self.pieces.findall(word if self.spaced else word.lower())
                at.append(len(pieces))
            ids = list(map(self.known.get, pieces))
            for i, known in enumerate(ids):
                if known is None:
                    ids[i] = pieces[i] if type(pieces[i]) is bytes else self._piece(pieces[i])
            ends = np.cumsum(np.fromiter(chain([0], map(len, ids)), np.int64))
            parts.append(b"".join(ids))
            sizes.append(np.diff(ends[at]) // 4)
        return np.frombuffer(b"".join(parts), np.uint32), np.concatenate(sizes)

    def _spaced(self, texts: pa.Array, at: np.ndarray, codes: np.ndarray, distinct: pa.Array, words: list[str],
                foreign: np.ndarray) -> tuple[np.ndarray, list[str | bytes]]:
        """Words keep the space before them; only a text's first word has none.

        Where a text has white space that isn't a single space before a word, all of its ids
        stand in place of its first word, and nothing in place of the others. So they do where it has an added
        token: the library cuts texts there before it looks for words.
        """
        codes, first = codes.copy(), codes[at[:-1]]
        odd = self._holding(distinct, rf"^(?:[{WHITE}]|$)")[codes]
        odd[at[:-1]] = False
        marked = self._holding(distinct, self.added.pattern)[codes] if self.added else np.zeros(len(codes), bool)
        odd_texts, marked_texts = (np.add.reduceat(found, at[:-1]) > 0 if len(texts) else np.zeros(0, bool) for found in (odd | marked, marked))
        firsts: list[str | bytes] = [words[c] for c in first]
        for i in np.flatnonzero(np.isin(first, foreign) & ~odd_texts):
            firsts[i] = self.word(firsts[i])
        for i in np.flatnonzero(odd_texts):
            text = texts[i].as_py()
            firsts[i] = (array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() if marked_texts[i]
                         else b"".join(map(self.word, SPACED_WORDS.findall(text))))
            codes[at[i]:at[i + 1]] = len(words) + len(texts)
        codes[at[:-1]] = len(words) + np.arange(len(texts))
        used = np.bincount(codes, minlength=len(words)) > 0
        spaced: list[str | bytes] = [" " + w if u else b"" for w, u in zip(words, used)]
        for i in foreign[used[foreign]]:
            spaced[i] = self.word(spaced[i])
        return codes, [*spaced, *firsts, b""]


@lru_cache(maxsize=1)
def encoder(source: str, remember: int = 100_000) -> WordEncoder:
    """The encoder of a worker process. Such processes outlive their tasks, so only the last tokenizer stays."""
    return WordEncoder(source, remember)


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batch in slices of about ``most`` bytes of text, null texts as empty ones."""
    texts = pc.fill_null(batch.column(column), b"" if pa.types.is_binary(batch.schema.field(column).type) else "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop
    # Worker processes live on; what Arrow keeps in reserve would be missing elsewhere on the machine.
    pa.default_memory_pool().release_unused()
