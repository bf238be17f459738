"""What the operators need from a ``tokenizers`` JSON file: text splitting and tables."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import regex
from tokenizers import Tokenizer

#: How byte-level pre-tokenizers split text unless the file gives its own pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, which callers broadcast (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(others)}


#: Letters and signs on which all Unicode versions agree. Other characters may be
#: unassigned in the version that one library knows and a letter in the other's.
SETTLED = r"\x00-\u02FF\u0370-\u0377\u037A-\u037F\u0384-\u03FF\u0400-\u052F\u2010-\u2027\u2030-\u205E\u20A0-\u20BF\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3"


class Splitter:
    """Cuts texts into special tokens and pre-tokens the way a tokenizer file says."""

    def __init__(self, source: str):
        data = parse(source)
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        steps = _steps(data.get("pre_tokenizer"), "pretokenizers")
        own = [step["pattern"]["Regex"] for step in steps if step["type"] == "Split"]
        self._find: Callable[[str], list[str]] = regex.compile(own[0] if own else BYTE_LEVEL_PATTERN).findall
        self._normal = {step["type"] for step in _steps(data.get("normalizer"), "normalizers")}
        self._unsettled = regex.compile(f"[^{SETTLED}]").search
        self._source = source
        self._library: Tokenizer | None = None

    def split(self, text: str) -> Iterator[tuple[int | None, list[str]]]:
        """(id, []) for each special token in the text and (None, pre-tokens) of the text between them."""
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                yield self.special[part], []
            elif part:
                yield None, self.words(part)

    def words(self, text: str) -> list[str]:
        """The pre-tokens of a text without special tokens."""
        if not text.isascii() and self._unsettled(text):
            return self._split_by_library(text)
        if "NFC" in self._normal:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self._normal:
            text = text.replace("Σ", "σ").lower()  # a capital sigma folds alike at a word's end
        return self._find(text)

    def _split_by_library(self, text: str) -> list[str]:
        if self._library is None:
            self._library = Tokenizer.from_str(self._source)
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)]


def _steps(part: dict | None, name: str) -> list[dict]:
    if part is None:
        return []
    return part[name] if part["type"] == "Sequence" else [part]


def parse(text: str) -> dict:
    return json.loads(text)
