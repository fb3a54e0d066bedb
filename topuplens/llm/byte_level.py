"""Encoding with byte-level vocabularies of the tokenizers library, a few times as fast as by that library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from topuplens.llm.bpe import BYTE_LEVEL_WORDS, byte_alphabet


class ByteLevelEncoder:
    """Token ids of whole texts, equal to the library's without added special tokens.

    ``spec`` is the content of a tokenizer file. With ``plain`` set, strings of special tokens
    in a text are ordinary text; otherwise they become those tokens, as the library has it.
    """

    def __init__(self, spec: str, plain: bool = False):
        file = json.loads(spec)
        model, splitter = file["model"], file.get("pre_tokenizer") or {}
        special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or file.get("normalizer") or ids != sorted(ids):
            raise ValueError("not a byte-level vocabulary whose ids follow the order of its merges")
        byte = {sign: b for b, sign in enumerate(byte_alphabet())}
        self.token_bytes = {i: bytes(byte[c] for c in t) for t, i in model["vocab"].items() if t not in special}
        ranks = {b: i for i, b in self.token_bytes.items()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={} if plain else special)
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = plain

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # a run of white space too long for its pattern
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def byte_level_encoder(spec: str, plain: bool = False) -> ByteLevelEncoder:
    """The encoder of a tokenizer file's content, built once per Python worker."""
    return ByteLevelEncoder(spec, plain)
