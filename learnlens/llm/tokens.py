"""Token ids of texts, by the tokenizer in a file of the ``tokenizers`` library.

Byte-level tokenizers never join text across the place where white space begins, so a
text's ids are those of its chunks, white space and what follows it, one after another.
Each task keeps the ids of the chunks that it has met, and leaves new ones to ``tiktoken``,
which gives the same ids in a fraction of the time. Other kinds of tokenizers, and those
whose merges do not follow their ids, encode whole texts with ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: The characters that Unicode calls white space.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _Chunks(dict):
    """Ids of chunks as bytes. It starts anew when it is full, so that it stays small."""

    def __init__(self, encode, most: int = 500_000, longest: int = 40):
        super().__init__()
        self.encode, self.most, self.longest = encode, most, longest

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(chunk) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = ids
        return ids


def _byte_ranks(settings: dict) -> dict[bytes, int] | None:
    """The ids of a byte-level vocabulary by the bytes that they stand for, if merges follow the ids."""
    splits, model = settings.get("pre_tokenizer") or {}, settings["model"]
    if settings.get("normalizer") or splits.get("type") != "ByteLevel" or splits.get("add_prefix_space") or not splits.get("use_regex", True):
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if model.get("type", "BPE") != "BPE" or any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    # Such files write a printable byte as its own character, and the others, in order, from U+0100 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in settings.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


@lru_cache(maxsize=2)
def encoder(path: str):
    """A function from a text to its token ids as native unsigned 32-bit numbers in a row.
    Strings of special tokens in a text are ordinary text."""
    with open(path, encoding="utf-8") as f:
        ranks = _byte_ranks(json.load(f))
    if ranks is None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
    known = _Chunks(tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary)
    return lambda text: b"".join(map(known.__getitem__, CHUNK.findall(text)))
