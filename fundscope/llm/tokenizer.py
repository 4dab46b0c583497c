"""A byte-level BPE tokenizer file, read once per process.

``path`` names a tokenizer file of the ``tokenizers`` library whose token ids
follow the order of its merges.  Ids agree with that library's own.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Encodes whole texts fast, single words by exact merging, and turns ids back into bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = byte_characters()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        merged = [spec["model"]["vocab"]["".join(pair)] for pair in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids do not follow the order of the merges")
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.path = path
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.specials)
        size = max([*ranks.values(), *self.specials.values()]) + 1
        tokens = [b""] * size
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in self.specials.items())]:
            tokens[i] = piece
        self.size = size
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.cumsum([0, *map(len, tokens)])

    @functools.cached_property
    def exact(self) -> Tokenizer:
        """The library's own encoder, for texts whose runs of white space overflow the fast one."""
        own = Tokenizer.from_file(self.path)
        own.no_truncation()
        own.no_padding()
        return own

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; names of special tokens in it become those tokens."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode_plain(self, text: str) -> np.ndarray:
        """Ids of a whole text in which names of special tokens are ordinary characters."""
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            self.exact.encode_special_tokens = True
            ids = self.exact.encode(text, add_special_tokens=False).ids
            self.exact.encode_special_tokens = False
            return np.array(ids, dtype=np.uint32)

    def merge(self, word: str) -> list[int]:
        """Ids of one word with no special tokens in it, by merging its bytes."""
        try:
            return self.fast.encode_ordinary(word)
        except ValueError:
            return self.encode_plain(word).tolist()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a run of ids."""
        return self.token_bytes[ranges(self.token_starts[ids], self.token_starts[ids + np.int64(1)])].tobytes()


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from each start up to its end, one range after the other."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


@functools.lru_cache(maxsize=4)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return ByteTokenizer(path)
