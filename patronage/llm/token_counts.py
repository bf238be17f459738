"""Token counts of documents under a given tokenizer, without encoding whole texts.

A text is split into pre-tokens, which a byte-pair tokenizer encodes one by one,
so its token count is the sum of their lengths. Lengths come from two tiers: a
table of the frequent pre-tokens, built once from the tokenizer's vocabulary (the
strings frequent enough to have earned an entry) and broadcast; and a cache in
each Python worker for the rest, filled by the tokenizer itself. Nothing is
shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.llm.texts import map_texts
from patronage.llm.tokenizer_files import Splitter, byte_alphabet, parse, read_tokenizer

#: Pre-tokens a worker remembers; beyond that it starts afresh.
CACHE_ENTRIES = 1_000_000
#: Longer pre-tokens are encoded each time instead of being kept.
CACHED_LENGTH = 64

_workers: dict[int, tuple[Tokenizer, Splitter, dict[str, int]]] = {}


def _lengths(tokenizer: Tokenizer, pieces: list[str]) -> list[int]:
    return [len(encoding.ids) for encoding in tokenizer.encode_batch(pieces, add_special_tokens=False)]


def frequent_lengths(source: str) -> dict[str, int]:
    """Token counts of the vocabulary entries that are whole pre-tokens.

    The size is that of the vocabulary, whatever the corpus.
    """
    data = parse(source)
    back = {char: byte for byte, char in byte_alphabet().items()}
    splitter = Splitter(source)
    texts = (bytes(back[char] for char in token).decode("utf-8", "replace")
             for token in data["model"]["vocab"] if all(char in back for char in token))
    whole = [text for text in texts if "�" not in text and splitter.words(text) == [text]]
    return dict(zip(whole, _lengths(Tokenizer.from_str(source), whole), strict=True))


def _worker(key: int, source: str) -> tuple[Tokenizer, Splitter, dict[str, int]]:
    if key not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _workers.clear()
        _workers[key] = Tokenizer.from_str(source), Splitter(source), {}
    return _workers[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per document.

    Counts equal those of the ``tokenizers`` library for the file, without added
    begin or end tokens; strings of special tokens inside a text count as one
    token, as by its default. NULL and empty texts have none.
    """
    context = docs.sparkSession.sparkContext
    text = read_tokenizer(tokenizer_file)
    source, table = context.broadcast(text), context.broadcast(frequent_lengths(text))

    def make():
        tokenizer, splitter, cache = _worker(hash(source.value), source.value)
        frequent = table.value

        def count(texts: list[str | None]) -> dict[str, list[int]]:
            if len(cache) > CACHE_ENTRIES:
                cache.clear()
            totals = []
            for text in texts:
                total = 0
                for special, found in splitter.split(text or ""):
                    if special is not None:
                        total += 1
                        continue
                    known = [frequent.get(piece) or cache.get(piece) for piece in found]
                    if None in known:
                        missing = list({piece for piece, size in zip(found, known, strict=True) if size is None})
                        sizes = dict(zip(missing, _lengths(tokenizer, missing), strict=True))
                        cache.update((piece, size) for piece, size in sizes.items() if len(piece) <= CACHED_LENGTH)
                        known = [size or sizes[piece] for piece, size in zip(found, known, strict=True)]
                    total += sum(known)
                totals.append(total)
            return {"n_bytes": [len((text or "").encode()) for text in texts], "n_tokens": totals}

        return count

    return (map_texts(docs, make, "n_bytes long, n_tokens long", id_col, text_col)
            .withColumn("over_limit", F.col("n_tokens") > limit))
