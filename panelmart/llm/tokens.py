"""Whole-text tokenization that encodes each distinct word once per worker."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import regex
import tiktoken

#: Stands before every space while a text is cut into words; texts that hold it take the pattern below.
_CUT = "\x01"
#: A single space between two other characters always starts a token, so a text can be cut there.
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
_SPACE_RUN = re.compile(r"\s\s")
#: White space to Python's split(), but not to tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Words left to the library: control characters, scripts beyond Latin, possible special tokens, nothing at all.
_UNUSUAL = re.compile("[\x00-\x1f\u0250-\U0010ffff]|<\\||^$")
_STOPS = frozenset(".,;:!?")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    Read on Spark's driver and sent with the task, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_of_character() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(model: dict, suffix_byte: bytes = b"") -> dict[bytes, int] | None:
    """The vocabulary as bytes with ids for ranks, or None where ids don't follow the order of merges."""
    vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    order = [vocab["".join(p)] for p in pairs]
    if order != sorted(order):
        return None
    to_byte = _byte_of_character()
    ranks = {}
    for token, i in vocab.items():
        ended = bool(end) and token.endswith(end)
        body = token[:-len(end)] if ended else token
        if all(c in to_byte for c in body):
            ranks.setdefault(bytes(to_byte[c] for c in body) + (suffix_byte if ended else b""), i)
    return ranks


class TokenCounter:
    """Counts the tokens of whole texts exactly as ``tokenizers`` does for the same file.

    A byte-level vocabulary without a normalizer is counted by ``tiktoken`` from the same
    ranks, four times as fast; any other file by ``tokenizers`` itself.
    """

    #: How byte-level vocabularies split a text before merging.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, spec: str):
        config = json.loads(spec)
        before, model = config.get("pre_tokenizer") or {}, config["model"]
        plain = (before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
                 and not config.get("normalizer") and model.get("type") == "BPE" and not model.get("end_of_word_suffix"))
        self.special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        ranks = _ranks(model) if plain else None
        if ranks:
            ranks = {k: i for k, i in ranks.items() if i not in self.special.values()}
            self.fast = tiktoken.Encoding("counter", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        else:
            self.fast = None
        self.exact = _library_tokenizer(spec)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        if self.fast is None:
            return [len(x.ids) for x in self.exact.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
        return [0 if not t else len(self.exact.encode(t, add_special_tokens=False).ids)
                if any(s in t for s in self.special) else len(self.fast.encode_ordinary(t)) for t in texts]


def _library_tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCachedTokenizer:
    """Encodes texts exactly as ``tokenizers`` does, keeping the ids of up to ``max_words`` words.

    Holds for tokenizers that split a text at white space before merging, as byte-level
    and word-end vocabularies do: no token then reaches across a single space. The cache
    is emptied when full, which bounds its memory and changes no result.
    """

    #: Ends a piece and ends a word while words are encoded together.
    PIECE, WORD = "\x01", "\x02"

    def __init__(self, spec: str, max_words: int = 400_000):
        self.tokenizer = _library_tokenizer(spec)
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        one = self._encode_by_library(["a  b", "a", "b"])
        self.ignores_space = one[0] == one[1] + one[2]
        self.fast = self._word_end_encoding(json.loads(spec))

    def _word_end_encoding(self, config: dict):
        """An encoding of joined words for lower-casing vocabularies with word ends, else None."""
        steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        normal = [n["type"] for n in (config.get("normalizer") or {}).get("normalizers", [])]
        if (not config["model"].get("end_of_word_suffix") or normal != ["NFC", "Replace", "Lowercase"]
                or [p["type"] for p in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"]):
            return None
        ranks = _ranks(config["model"], self.PIECE.encode())
        if not ranks:
            return None
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        self.word_mark = ranks[self.WORD.encode()]
        special = {t["id"] for t in config.get("added_tokens", [])}
        ranks = {k: i for k, i in ranks.items() if i not in special}
        return tiktoken.Encoding("words", pat_str=r"\x02|[^\x01\x02]+\x01", mergeable_ranks=ranks, special_tokens={})

    def _encode_by_library(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.asarray(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        if self.fast is None:
            return dict(zip(words, self._encode_by_library(words)))
        # Latin letters lower-case alike everywhere; other scripts, control characters and
        # possible special tokens are left to the library.
        plain, rest = [], []
        for w in words:
            (rest if _UNUSUAL.search(w) else plain).append(w)
        out = dict(zip(rest, self._encode_by_library(rest))) if rest else {}
        if plain:
            lower = unicodedata.normalize("NFC", self.WORD.join(plain)).lower().split(self.WORD)
            joined = self.WORD.join([self._ended_pieces(w) for w in lower])
            ids = np.asarray(self.fast.encode_ordinary(joined), dtype="<u4")
            ends = np.flatnonzero(ids == self.word_mark) * 4
            data, start = ids.tobytes(), 0
            for w, end in zip(plain, [*ends.tolist(), len(data)]):
                out[w] = data[start:end]
                start = end + 4
        return out

    def _ended_pieces(self, word: str) -> str:
        """The word's pieces, each with its end mark; letters alone, or before one stop, need no pattern."""
        if word.isalpha():
            return word + self.PIECE
        if word[-1:] in _STOPS and word[:-1].isalpha():
            return f"{word[:-1]}{self.PIECE}{word[-1]}{self.PIECE}"
        return self.PIECE.join([*self.pieces.findall(word), ""])

    def words(self, text: str) -> list[str]:
        """The text cut before single spaces, or at white space where the tokenizer ignores it."""
        if self.ignores_space:
            return text.split(" ") if _SEPARATORS.search(text) else text.split()
        if _CUT in text or _SPACE_RUN.search(text):
            return _SAFE_CUT.split(text)
        return text.replace(" ", _CUT + " ").split(_CUT)

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers; none for a null text."""
        cut = [self.words(t) if t else [] for t in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        if len(self.known) + len(new) > self.max_words:
            self.known = {}
            new = list(set(chain.from_iterable(cut)))
        for i in range(0, len(new), 10_000):
            self.known.update(self._encode(new[i:i + 10_000]))
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in cut]


def chunks_of(text: str) -> list[str]:
    """The text cut before single spaces between two other characters."""
    if _CUT in text or text.endswith(" ") or _SPACE_RUN.search(text):
        return _SAFE_CUT.split(text)
    first, rest = text[:1], text[1:]
    return (first + rest.replace(" ", _CUT + " ")).split(_CUT)


def slices(texts: list[str | None], most_chars: int = 2_000_000):
    """Runs of consecutive texts of about ``most_chars`` characters, each text whole."""
    start = chars = 0
    for i, t in enumerate(texts):
        chars += len(t) if t else 0
        if chars >= most_chars:
            yield texts[start:i + 1]
            start, chars = i + 1, 0
    if start < len(texts):
        yield texts[start:]
