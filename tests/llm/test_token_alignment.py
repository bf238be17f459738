"""Token alignment against a plain walk over both token lists, on texts made up for the tests."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from patronage.llm import token_alignment
from patronage.llm.tokenizer_files import byte_alphabet, tokenizer_path

# Nothing, blanks, special strings, new and folded characters, repeats, a long text.
TEXTS = [None, "", " ", "a  b", "<|endoftext|> </s> plain text", "Ünïcödé 漢字 😀 ͸ x", "ﬁne １２ ▁ \x00",
         "the same words again, the same words again", "the same words again", "x" * 5000, "one two three " * 900]


def plain_alignment(texts):
    """Expected figures of each text, token by token."""
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    back = {char: byte for byte, char in byte_alphabet().items()}
    found = []
    for text in texts:
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(back[char] for char in library.id_to_token(k)) for k in a]
        bytes_b = [bytes([int(pieces.id_to_piece(k)[3:-1], 16)]) if pieces.is_byte(k)
                   else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or b"".join(bytes_b) != f" {text}".encode():
            found.append(([], [], [], ""))
            continue
        owner_a, owner_b = ([k for k, token in enumerate(side) for _ in token] for side in (bytes_a, bytes_b))
        links = list(dict.fromkeys(zip(owner_a, owner_b, strict=True)))
        groups, left, right = [], [], []
        for k in range(len(owner_a)):
            left.append(owner_a[k])
            right.append(owner_b[k])
            if k + 1 == len(owner_a) or (owner_a[k + 1] != owner_a[k] and owner_b[k + 1] != owner_b[k]):
                groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(side))
                                       for ids, side in ((a, left), (b, right))))
                left, right = [], []
        found.append((a, b, [(a[i], b[j]) for i, j in links], ";".join(groups)))
    return found


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 40)  # counts must add up over slices
    expected = plain_alignment(TEXTS)
    counts = Counter(link for *_, links, _ in expected for link in links)
    highest = {}
    for (_, piece), count in counts.items():
        highest[piece] = max(count, highest.get(piece, 0))
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    got = {row.doc_id: row for row in token_alignment.align_tokens(docs.repartition(3), *files).collect()}
    assert len(got) == len(TEXTS)
    for k, (a, b, links, groups) in enumerate(expected):
        row = got[k]
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(links)), TEXTS[k]
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_groups_break_where_both_sides_end():
    starts, ends = np.array([0, 3, 5, 0, 2, 5]), np.array([3, 5, 9, 2, 5, 9])
    assert token_alignment.coalesce(starts, ends).tolist() == [0, 0, 1, 0, 0, 1]
    own, other = token_alignment.overlaps(starts[:3], ends[:3], starts[3:], ends[3:])
    assert list(zip(own.tolist(), other.tolist(), strict=True)) == [(0, 0), (0, 1), (1, 1), (2, 2)]
