"""Subword ids for whole texts, equal to what the ``tokenizers`` library returns for the same file.

Most text is made of Latin letters, digits and ASCII signs. For such text the word boundaries are
found here and each distinct word of a group of texts is encoded once, by tiktoken with the file's ranks: in a
trained vocabulary every piece has one way to arise, so merging by rank gives the library's ids.
Every other text (other scripts, control characters, special-token strings) goes through the library.
Ids are little-endian unsigned 32-bit integers in one ``bytes`` value per text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
DIGIT = "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Characters for which the word patterns below agree with the tokenizer files' own patterns.
#: U+0130 is left out: its lower-case form has a combining mark.
UNUSUAL_RE2 = r"[^\t-\r -~\x{a0}-\x{12f}\x{131}-\x{24f}]"
UNUSUAL = re.compile(re.sub(r"\\x{(\w+)}", lambda m: chr(int(m[1], 16)), UNUSUAL_RE2))
RUN_RE2 = f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^\\s{LETTER}{DIGIT}]+"
#: Texts are taken in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 8_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, without one, in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of rows of a text column with about ``size`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size)))
        yield start, end
        start = end
    pa.default_memory_pool().release_unused()  # an executor's workers share its memory with the JVM


def binary_rows(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Neighbouring runs of ``ids``, with these lengths, as a column of little-endian 32-bit integers."""
    ends = np.concatenate(([0], lengths.cumsum() * 4)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for.

    Printable bytes are written as themselves, the others as the signs from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encoder for a lower-casing BPE file with ids in merge order whose words end in ``</w>``.

    ``known`` may hold words that were encoded before, with their ids in binary.
    """

    def __init__(self, path: str, known: pa.Table | None = None):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        vocab = self.library.get_vocab(with_added_tokens=True)
        self.pieces = [""] * (max(vocab.values()) + 1)
        byte, ranks = byte_of_sign(), {}
        for piece, i in vocab.items():
            self.pieces[i] = piece
            if piece not in self.specials:  # a zero byte, which no word has, stands for the word's end
                core = piece.removesuffix("</w>") or piece
                ranks[bytes(map(byte.__getitem__, core)) + b"\0" * (core != piece)] = i
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.word_end = np.array([piece.endswith("</w>") for piece in self.pieces])
        self.known = pa.array([], pa.string()) if known is None else known.column(0).combine_chunks()
        self.known_ids, self.known_size = self.encode_words(self.known[:0])
        if known is not None:
            self.known_ids = np.frombuffer(b"".join(known.column(1).to_pylist()), "<u4")
            self.known_size = pc.binary_length(known.column(1)).to_numpy() // 4

    def split(self, column: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The words of each text, cut at white space, and which texts must go through the library as a whole."""
        own = pc.match_substring_regex(column, UNUSUAL_RE2)
        for special in self.specials:
            own = pc.or_(own, pc.match_substring(column, special))
        return pc.utf8_split_whitespace(pc.utf8_lower(pc.if_else(own, "", column))), own.to_numpy(zero_copy_only=False)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and the number of ids of each.

        A word may hold several runs of letters, digits or signs; each is encoded by itself.
        """
        runs = pc.replace_substring_regex(words, pattern=f"({RUN_RE2})", replacement="\\1\0")
        line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(runs)], pa.int32()), runs), "")[0].as_py()
        ids = np.array(self.fast.encode_ordinary(line), dtype="<u4")
        run_ends = np.concatenate(([0], np.flatnonzero(self.word_end[ids]) + 1))
        n_runs = pc.count_substring(runs, "\0").to_numpy(zero_copy_only=False)
        return ids, np.diff(run_ends[np.concatenate(([0], n_runs.cumsum()))])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, one after the other, and the number of ids of each text.

        The words are put into a table of distinct ones; their ids go back by position. Null is empty.
        """
        lists, own = self.split(pc.fill_null(column, ""))
        words = lists.flatten().dictionary_encode()
        at = pc.index_in(words.dictionary, self.known)  # null for words that were not encoded before
        new_ids, new_size = self.encode_words(words.dictionary.filter(at.is_null()))
        row = pc.fill_null(at, -1).to_numpy()
        row = np.where(row < 0, len(self.known) + (row < 0).cumsum() - 1, row)[words.indices.to_numpy()]
        size = np.concatenate((self.known_size, new_size))
        n = size[row]
        ends = np.concatenate(([0], n.cumsum()))
        place = np.repeat((size.cumsum() - size)[row] - ends[:-1], n)
        place += np.arange(len(place))
        ids = np.concatenate((self.known_ids, new_ids))[place]
        bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        if own.any():
            parts = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            for i in np.flatnonzero(own):
                parts[i] = np.array(self.library.encode(column[i].as_py(), add_special_tokens=False).ids, "<u4")
            ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, np.diff(bounds)

    def decode(self, ids: bytes) -> str:
        """The pieces of the ids with a space between, as the library decodes a file without decoder."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class ByteEncoder:
    """Encoder for a byte-level BPE file whose ids are in merge order."""

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    #: Runs without white space beyond this length go through the library.
    LONG_RUN = re.compile(r"\S{5000}")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        byte, vocab = byte_of_sign(), self.library.get_vocab()
        ranks = {bytes(map(byte.__getitem__, p)): i for p, i in vocab.items() if p not in self.specials}
        self.fast = tiktoken.Encoding("corpus", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        if UNUSUAL.search(text) or self.LONG_RUN.search(text) or any(special in text for special in self.specials):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of each text as an array; an empty text has none."""
        return [np.array(self._ids(t), dtype="<u4") for t in texts]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a file; it serves all tasks of the worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteEncoder(path)
