"""Tokenizers as functions from text to ids, with the bytes that each id stands for.

A vocabulary file is read once by the driver program and travels to the tasks as
bytes, so workers need no copy of it. Strings of special tokens inside texts are
plain text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np

from pitwall.llm.token_counts import PATTERN

#: Words whose ids a process remembers.
KNOWN_WORDS = 1 << 17
#: A word with the spaces before it; the last one also has those after it.
_WORD = re.compile(r" *[^ ]+(?: +\Z)?| +")


class Vocabulary(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    sizes: np.ndarray


class VocabularyFile(NamedTuple):
    """The content of a byte-level JSON file or a sentencepiece model."""

    name: str
    content: bytes


def vocabulary_file(path: str) -> VocabularyFile:
    return VocabularyFile(Path(path).name, Path(path).read_bytes())


def _byte_letters() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as they are, the others as the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _byte_level(content: bytes) -> Vocabulary:
    """A byte-level vocabulary whose ids are in the order of their merges.

    tiktoken gives the same ids as the file's own library in a quarter of the time.
    """
    import tiktoken

    parsed, letters = json.loads(content), _byte_letters()
    special = {t["content"] for t in parsed.get("added_tokens", [])}
    ids = {t: i for t, i in parsed["model"]["vocab"].items() if t not in special}
    tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
    encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
    return _vocabulary(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens)


def _word_by_word(encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], list[list[int]]]:
    """``encode`` for models in which no token goes on after a space: words are encoded apart, and frequent ones once."""
    known: dict[str, list[int]] = {}

    def run(texts: list[str]) -> list[list[int]]:
        texts = [_WORD.findall(f" {t}") for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list({w for words in texts for w in words if w not in known})
        known.update(zip(new, encode([w[1:] for w in new])))  # the model adds a space
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in texts]

    return run


def _pieces(content: bytes) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    encode = lambda texts: model.encode(texts, num_threads=1)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if not any("▁" in p.lstrip("▁") for p in pieces):
        encode = _word_by_word(encode)
    return _vocabulary(encode, {i: bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)})


def _vocabulary(encode: Callable, tokens: dict[int, bytes]) -> Vocabulary:
    listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return Vocabulary(encode, listed, np.array([len(t) for t in listed], np.int64))


_loaded: dict[VocabularyFile, Vocabulary] = {}


def vocabulary(file: VocabularyFile) -> Vocabulary:
    """The vocabulary of a file, built once in each process; texts are encoded with a space before them."""
    if file not in _loaded:
        _loaded[file] = (_byte_level if file.name.endswith(".json") else _pieces)(file.content)
    return _loaded[file]
