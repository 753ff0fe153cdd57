"""Token ids of whole texts as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_SPACE_RUN = re.compile(r"\s\s|\A\s|\s\Z")
_PLAIN_CHARACTERS = "\n" + "".join(map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x100)]))
_PLAIN = re.compile("[!-~\u00C0-\u00FF]+(?:\n[!-~\u00C0-\u00FF]+)*").fullmatch
# The split pattern of byte-level tokenizers that name none.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _split_pattern(splitter: dict | None) -> str | None:
    """The pattern whose matches are the pieces that a byte-level tokenizer encodes, or None for other tokenizers."""
    match splitter:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return _BYTE_LEVEL_SPLIT
        case {"type": "Sequence", "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False}]}:
            return pattern
    return None


class TokenEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, running its model once for each distinct piece.

    The split patterns of such tokenizers always begin a piece at a single space between two other
    characters, so the ids of a text are those of its words, each with the space before it.  Words of
    plain and accented Latin letters, digits and signs are split here by the tokenizer's own pattern, and
    only pieces not met before go through its model; other words, and texts with runs of white space, go
    through the whole tokenizer.  Strings of special tokens inside a text are ordinary text.  ``most``
    bounds the remembered words and pieces; beyond it they are forgotten and encoded anew.
    """

    def __init__(self, path: str, end_id: int, most: int = 700_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.end = np.array([end_id], "<u4").tobytes()
        self.most = most
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        split = _split_pattern(json.loads(self.tokenizer.to_str())["pre_tokenizer"])
        self.split = split and regex.compile(split).findall
        # Normalisers change these characters one by one, if at all.
        normal, as_bytes = self.tokenizer.normalizer, ByteLevel(add_prefix_space=False, use_regex=False)
        self.normal = normal and {ord(c): normal.normalize_str(c) for c in _PLAIN_CHARACTERS}
        self.as_bytes = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in " " + _PLAIN_CHARACTERS}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of the words not yet known, each with the space before it.

        Words that are empty or make a run of white space with the spaces around them stay unknown.
        """
        if len(self.known) + len(words) > self.most:
            self.known.clear()
        if len(self.pieces) > self.most:
            self.pieces.clear()
        known, pieces, normal, split, others = self.known, self.pieces, self.normal, self.split, []
        for word in words:
            if word in known:
                continue
            if not split or not _PLAIN(word):
                others.append(word)
                continue
            cut = split(" " + (word.translate(normal) if normal else word))
            try:
                known[word] = b"".join([pieces[piece] for piece in cut])
            except KeyError:
                for piece in cut:
                    if piece not in pieces:
                        found = self.model.tokenize(piece.translate(self.as_bytes))
                        pieces[piece] = np.array([t.id for t in found], "<u4").tobytes()
                known[word] = b"".join([pieces[piece] for piece in cut])
        others = [word for word in others if word and not _SPACE_RUN.search(word)]
        if others:
            self._learn_whole(others)

    def _learn_whole(self, words: list[str]) -> None:
        """Encode words as one text and cut its ids at the words' spaces."""
        text = self.tokenizer.encode(" " + " ".join(words), add_special_tokens=False)
        begins = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
        cuts = np.searchsorted(np.array(text.offsets).reshape(-1, 2)[:, 0], begins) * 4
        ids = np.array(text.ids, "<u4").tobytes()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts, [*cuts[1:], len(ids)]))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None], at_once: int = 200) -> Iterator[bytes]:
        """The ids of each text and the end id; a null text has the end id alone."""
        for k in range(0, len(texts), at_once):
            split = [(t or "").split(" ") for t in texts[k:k + at_once]]
            self._learn({word for words in split for word in words[1:]})
            for words in split:
                first, *rest = words
                try:
                    if rest and (not first or _SPACE_RUN.search(first)):
                        raise KeyError(first)
                    yield self._whole(first) + b"".join([self.known[word] for word in rest]) + self.end
                except KeyError:  # a run of white space
                    yield self._whole(" ".join(words)) + self.end


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> TokenEncoder:
    """The encoder that all tasks of this process share."""
    return TokenEncoder(path, end_id)
