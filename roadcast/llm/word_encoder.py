"""Token ids of whole texts.

``tiktoken`` merges bytes by the ranks of a tokenizer file and gives the ids of the
``tokenizers`` library sooner.  Where it can't, a text is taken word by word: both tokenizers here
decide every token within a stretch of text that a blank can end, so the ids of a text are
those of its stretches in a row.  Words repeat, so a worker keeps the ids of those it has seen
(up to ``MEMO_BYTES``, then only those of the latest texts) and the library encodes the others.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Memory for remembered words, and what each takes besides its own bytes and ids.
MEMO_BYTES, ENTRY_BYTES = 32_000_000, 190

#: How the public byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pieces without backtracking.
FAST_SPLIT_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: How vocabularies with word ends normalise a text and split it before merging.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
#: Characters that plain texts don't hold, and the beginning of a special string.  Plain are Latin, Greek
#: and Cyrillic ones and general punctuation.
NOT_PLAIN = re.compile(r"[^\t-\r -~\xa1-\u052f\u2010-\u2027\u2030-\u205e]|<\|")
#: The pieces of ``WORD_PATTERN`` in a plain text; Python counts some numbers among the letters.
PLAIN_PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")

#: White space by Unicode; Python's own split also takes four control characters for it.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
ODD_CONTROLS = re.compile(r"[\x1c-\x1f]")
LOOSE_BLANK = re.compile(r" (?:\s|\Z)")
BLANK_BEFORE_WORD = re.compile(r"(?= \S)")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file, once per worker; Spark gives each task one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def white_space_words(text: str) -> list[str]:
    """Words between white space, for tokenizers that drop white space."""
    if ODD_CONTROLS.search(text):
        return [w for w in WHITE_SPACE.split(text) if w]
    return text.split()


def blank_led_words(text: str) -> list[str]:
    """Stretches that begin at a blank before a word, for byte-level tokenizers.

    Such a blank always begins a token of its own or with its word, so no token spans two
    stretches.  Joined, the stretches are the text.
    """
    if "\0" in text or LOOSE_BLANK.search(text):
        return BLANK_BEFORE_WORD.split(text)
    return text.replace(" ", "\0 ").split("\0")


class WordEncoder:
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers."""

    def __init__(self, encode_words, split, memo_bytes: int = MEMO_BYTES):
        self.encode_words, self.split, self.memo_bytes = encode_words, split, memo_bytes
        self.memo, self.size = {}, 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        split_texts = [self.split(t) for t in texts]
        used = set().union(*split_texts)
        if self.size > self.memo_bytes:
            self.memo = {w: self.memo[w] for w in used if w in self.memo}
            self.size = self._bytes(self.memo, self.memo.values())
        memo = self.memo
        new = [w for w in used if w not in memo]
        for at in range(0, len(new), 20_000):
            words = new[at : at + 20_000]
            ids = self.encode_words(words)
            memo.update(zip(words, ids, strict=True))
            self.size += self._bytes(words, ids)
        return [b"".join(map(memo.__getitem__, words)) for words in split_texts]

    @staticmethod
    def _bytes(words, ids) -> int:
        return sum(map(len, words)) + sum(map(len, ids)) + ENTRY_BYTES * len(words)


def pack_ids(ids) -> bytes:
    return array("I", ids).tobytes()


def _read_settings(path: str) -> tuple[dict, dict[str, int]]:
    """A tokenizer file's settings, and the byte that each character of its tokens stands for."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    # Such files write each byte as one character: printable ones as they are, the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return settings, {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_level_texts(path: str):
    """Encode texts by a byte-level tokenizer file."""
    import tiktoken

    settings, byte_of = _read_settings(path)
    special = {t["content"]: t["id"] for t in settings["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(path, pat_str=FAST_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    marks = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def encode(texts):
        return [pack_ids(encoding.encode(t, allowed_special="all") if marks.search(t) else encoding.encode_ordinary(t)) for t in texts]

    return encode


def _word_end_texts(path: str):
    """Encode texts by a file whose tokens mark word ends.

    The end mark becomes a zero byte, which plain texts never hold.  The words of other texts
    that aren't plain go to the ``tokenizers`` library, and so do all words if the file
    prepares texts in another way.
    """
    import tiktoken

    tokenizer = load_tokenizer(path)
    settings, byte_of = _read_settings(path)
    mark = settings["model"]["end_of_word_suffix"]
    ranks = {}
    for token, i in settings["model"]["vocab"].items():
        body = token.removesuffix(mark)
        ranks[bytes(byte_of[c] for c in body) + b"\0" * (body != token)] = i
    encoding = tiktoken.Encoding(path, pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    normalizers = [n["type"] for n in settings["normalizer"]["normalizers"]]
    known = normalizers == WORD_NORMALIZERS and settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] == WORD_PATTERN

    def is_plain(text):
        return known and not NOT_PLAIN.search(text)

    def encode_plain(text):
        # Python writes a capital sigma at the end of a word in another way than elsewhere.
        pieces = PLAIN_PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return pack_ids(encoding.encode_ordinary("\0".join([*pieces, ""])))

    def encode_words(words):
        others = [w for w in words if not is_plain(w)]
        of = dict(zip(others, (pack_ids(e.ids) for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
        return [of[w] if w in of else encode_plain(w) for w in words]

    by_word = WordEncoder(encode_words, white_space_words)

    def encode(texts):
        plain = [is_plain(t) for t in texts]
        others = iter(by_word([t for t, p in zip(texts, plain, strict=True) if not p]))
        return [encode_plain(t) if p else next(others) for t, p in zip(texts, plain, strict=True)]

    return encode


@lru_cache(maxsize=4)
def library_encoder(path: str, byte_level: bool):
    """A function from texts to their packed ids in the ``tokenizers`` library, kept for the worker's later tasks.

    Special strings inside a text get their special id, as the library does by default;
    no tokens are added around a text.
    """
    return _byte_level_texts(path) if byte_level else _word_end_texts(path)


def text_groups(batch, chars: int = 1_000_000):
    """Ids and texts of an Arrow batch in groups of about ``chars`` characters; null is empty.

    Only one group at a time is held as Python strings, so a worker's memory stays small.
    """
    ids, texts = batch.column(0), batch.column(1)
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = done = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(sizes, done + chars, "right")))
        yield ids[begin:stop].to_pylist(), [t or "" for t in texts[begin:stop].to_pylist()]
        begin, done = stop, int(sizes[stop - 1])
    pa.default_memory_pool().release_unused()  # workers are kept for later tasks
