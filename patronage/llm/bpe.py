"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Instead of replaying merges, the encoder uses a property of byte-pair
vocabularies: the encoding of every prefix of a word has exactly one last token.
An automaton over the vocabulary yields the tokens that end at each place; the one
whose predecessor (the last token of the prefix before it) it can stand next to is
stored. Following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

from array import array

import ahocorasick
from pyspark.sql import DataFrame

from patronage.llm.texts import map_texts
from patronage.llm.tokenizer_files import Splitter, byte_alphabet, parse, read_tokenizer

#: Words and token pairs a task remembers; beyond that it starts afresh.
CACHE_ENTRIES = 300_000
#: Longer words are encoded each time instead of being kept.
CACHED_LENGTH = 64
#: Added to the last character of a word where the vocabulary marks word ends.
_END = 256
_NEVER = 1 << 60


class PairCodec:
    """Encoder and decoder for a byte-pair ``tokenizers`` file with a byte-level alphabet."""

    def __init__(self, source: str):
        data = parse(source)
        model = data["model"]
        self.splitter = Splitter(source)
        self._suffix = model["end_of_word_suffix"] or ""
        self._byte_decoder = (data.get("decoder") or {}).get("type") == "ByteLevel"
        self._bytes = {char: byte for byte, char in byte_alphabet().items()}
        self.tokens = {number: token for token, number in model["vocab"].items()}
        self.tokens |= {number: token for token, number in self.splitter.special.items()}
        vocabulary = model["vocab"]
        self._merge: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        made_at: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self._merge[pair] = rank
            whole = vocabulary[(left.removesuffix(self._suffix) if self._suffix else left) + right]
            if whole not in made_at:
                parts[whole], made_at[whole] = pair, rank
        self._left, self._right = {}, {}
        for token in vocabulary.values():
            self._left[token] = _edge(token, parts, made_at, 0)
            self._right[token] = _edge(token, parts, made_at, 1)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, array] = {}
        self._matches = ahocorasick.Automaton()
        whole = set()
        for token in sorted(vocabulary.values(), key=lambda x: made_at.get(x, -1)):
            # A token that its own parts cannot form never occurs in an encoding.
            if token not in parts or (whole.issuperset(parts[token]) and self._forms(*parts[token], made_at[token])):
                whole.add(token)
                symbols = self._symbols(self.tokens[token])
                if symbols:
                    self._matches.add_word(symbols, (token, len(symbols)))
        self._matches.make_automaton()

    def _symbols(self, token: str) -> str | None:
        ends = bool(self._suffix) and token.endswith(self._suffix)
        chars = token.removesuffix(self._suffix) if ends else token
        if not chars or any(char not in self._bytes for char in chars):
            return None
        codes = [self._bytes[char] for char in chars]
        codes[-1] += _END * ends
        return "".join(map(chr, codes))

    def forget(self) -> None:
        """Free the remembered words and pairs, which may take more memory than the vocabulary."""
        self._words.clear()
        self._pairs.clear()

    def _forms(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge before rank ``limit`` breaks the border between two tokens.

        Before a token is complete, shorter and shorter pieces of it touch the
        border. A merge of two such pieces breaks it if it ranks before the merges
        that absorb either piece; of equal merges the leftmost happens first.
        """
        for piece, absorbed in self._right[left]:
            for other, taken in self._left[right]:
                rank = self._merge.get((piece, other))
                if rank is not None and rank < min(absorbed, limit) and rank <= taken:
                    return False
        return True

    def _compatible(self, left: int, right: int) -> bool:
        known = self._pairs.get((left, right))
        if known is None:
            known = self._pairs[left, right] = self._forms(left, right, _NEVER)
        return known

    def encode_word(self, word: str) -> array:
        """The ids of one pre-token."""
        symbols = word.encode().decode("latin-1")
        if self._suffix:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + _END)
        last: list[tuple[int, int] | None] = [None] * (len(symbols) + 1)
        for end, (token, size) in self._matches.iter(symbols):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                if end + 1 == size or (before is not None and self._compatible(before[0], token)):
                    last[end + 1] = token, size
        ids, at = array("I"), len(symbols)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        ids.reverse()
        return ids

    def encode(self, text: str) -> array:
        """The ids of a text; strings of special tokens become these tokens."""
        ids = array("I")
        words = self._words
        for special, pieces in self.splitter.split(text):
            if special is not None:
                ids.append(special)
                continue
            for word in pieces:
                known = words.get(word)
                if known is None:
                    known = self.encode_word(word)
                    if len(word) <= CACHED_LENGTH:
                        words[word] = known
                ids += known
        if len(words) > CACHE_ENTRIES:
            words.clear()
        if len(self._pairs) > CACHE_ENTRIES:
            self._pairs.clear()
        return ids

    def decode(self, ids: array) -> str:
        """The text of ids: joined bytes if the file has a byte-level decoder, else tokens with blanks between."""
        tokens = map(self.tokens.__getitem__, ids)
        if not self._byte_decoder:
            return " ".join(tokens)
        return b"".join(bytes(self._bytes[char] for char in token) if all(char in self._bytes for char in token)
                        else token.encode() for token in tokens).decode("utf-8", "replace")


def _edge(token: int, parts: dict, made_at: dict, side: int) -> list[tuple[int, int]]:
    """The pieces of a token that touch one border, with the rank of the merge that absorbs each."""
    pieces, absorbed = [(token, _NEVER)], token
    while absorbed in parts:
        rank, absorbed = made_at[absorbed], parts[absorbed][side]
        pieces.append((absorbed, rank))
    return pieces


_codecs: dict[int, PairCodec] = {}


def worker_codec(source: str) -> PairCodec:
    """The codec of this Python process for a tokenizer file's text."""
    key = hash(source)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PairCodec(source)
    return _codecs[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = True) -> DataFrame:
    """``ids`` (unsigned 32-bit integers, little-endian, in a binary) and, if asked for, ``decoded`` text.

    Equal to the ``tokenizers`` library without added begin or end tokens, and to
    its decoding with special tokens kept. NULL and empty texts have no ids and
    decode to an empty text.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def make():
        codec = worker_codec(source.value)

        def run(texts: list[str | None]) -> dict[str, list]:
            ids = [codec.encode(text or "") for text in texts]
            columns = {"ids": [x.tobytes() for x in ids]}
            return columns | ({"decoded": [codec.decode(x) for x in ids]} if decode else {})

        return run

    return map_texts(docs, make, "ids binary" + ", decoded string" * decode, id_col, text_col,
                     finish=lambda: worker_codec(source.value).forget())
