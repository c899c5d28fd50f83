"""Token ids of whole texts with a byte-pair vocabulary that marks the ends of words.

Lines of plain Latin text take a short way: they are split into words here, and the
vocabulary's merges, with the end of a word written as one space, are run by the byte-pair
engine of ``tiktoken``. Any other line goes through ``tokenizers``. Both give the same ids,
and as such a vocabulary never joins text across white space, lines can be encoded apart.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

WORD_END = b" "
#: Characters that both ways split and lower-case alike.
PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ¡¿«»©–—‘’“”…€]*")
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], _byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        suffix = model["end_of_word_suffix"]

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token.removesuffix(suffix)) + WORD_END * token.endswith(suffix)

        vocab = {raw(t): i for t, i in model["vocab"].items() if t not in self.special}
        merged = [raw("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        order = [bytes([b]) + WORD_END for b in range(256)] + merged + [bytes([b]) for b in range(256)]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(order))}
        self.engine = Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.id_of_rank = np.array([vocab.get(token, 0) for token in ranks], "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a null text has none."""
        if not text:
            return np.empty(0, "<u4")
        if PLAIN.fullmatch(text) and not any(token in text for token in self.special):
            words = " ".join(WORDS.findall(text.lower())) + " "
            return self.id_of_rank[self.engine.encode_ordinary(words)] if words != " " else np.empty(0, "<u4")
        if "\n" in text:
            return np.concatenate([self.encode(line) for line in text.split("\n")])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary file."""
    return WordEncoder(path)
