"""Fast token ids for the ``word_bpe_49k.json`` tokenizer.

The ids are those of the ``tokenizers`` library. Its tokenizer works on each
run of text between white space alone, so the ids of such a run are looked up
once and remembered; running text repeats most of them. New runs of Latin-1
letters and signs go through the same merges in ``tiktoken``'s faster merge
loop; all others, and possible special tokens, through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
from hashlib import sha1

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from quarry.llm.common import worker_cache

END_OF_WORD = "</w>"
# Stands for the end of a word; no UTF-8 text contains this byte.
END_BYTE = b"\xff"
# Runs whose ids are remembered per Python process, about 200 bytes each.
REMEMBERED = 400_000


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordIds(dict):
    """Maps a run of UTF-8 bytes without white space to its ids, packed as little-endian uint32."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        settings = json.loads(tokenizer_json)
        byte_of = _byte_of_character()
        special = {t["content"] for t in settings["added_tokens"]}
        ranks = {}
        for token, number in settings["model"]["vocab"].items():
            if token not in special:
                core = token.removesuffix(END_OF_WORD)
                ranks[bytes(byte_of[c] for c in core) + END_BYTE * (core != token)] = number
        self.merge = tiktoken.Encoding("word-bpe", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.full = Tokenizer.from_str(tokenizer_json)
        self.pieces = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.plain = regex.compile(r"[!-~¡-ÿ]+").fullmatch

    def __missing__(self, run: bytes) -> bytes:
        text = run.decode()
        if self.plain(text) and "<|" not in text:
            ids = [i for piece in self.pieces(text.lower()) for i in self.merge(piece.encode() + END_BYTE)]
        else:
            ids = self.full.encode(text, add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def word_ids(tokenizer_json: str) -> WordIds:
    """The process's ``WordIds`` for a tokenizer file's content, built at first use."""
    cache = worker_cache()
    key = "word-ids-" + sha1(tokenizer_json.encode()).hexdigest()
    if key not in cache:
        cache[key] = WordIds(tokenizer_json)
    return cache[key]
