"""Encoding, decoding and packing against the tokenizers library itself."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from sparkfold.llm import bpe, packing

HARD = ["It's  a tést’s ΣΑΣ 日本語 😀😀 x²³ <|endoftext|> end", "a\x1fb", "a \n b", "a\n\n b", "a   ", "  a", "a \x85 \x85b",
        "İstanbul DON'T we'll!! !!'s --'d \t tab", "qzxjq" * 200, "é ́x", "x  's", " ", "a\xa0b"]


def test_codec_equals_the_library(spark, docs, no_docs, rows):
    path = bpe.tokenizer_file(bpe.WORD_BPE_FILE)
    library = Tokenizer.from_file(path)
    codec = bpe.codec(path)
    for text in [*HARD, *(t for _, t in rows)]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed, decoded = codec.encode_decode(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs, path).count() == len(rows)
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_fragments_join_to_the_word():
    codec = bpe.codec(bpe.tokenizer_file(bpe.WORD_BPE_FILE))
    assert "".join(codec.fragments("qzxjqвüß日a")) == "qzxjqвüß日a"


def test_byte_encoder_equals_the_library(rows):
    path = packing.tokenizer_file(packing.BYTE_BPE_FILE)
    library, encoder = Tokenizer.from_file(path), packing.byte_encoder(path)
    for text in [*HARD, *(t or "" for _, t in rows)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_packing_places_every_token_once(docs, no_docs, rows):
    path = packing.tokenizer_file(packing.BYTE_BPE_FILE)
    library = Tokenizer.from_file(path)
    ids = {d: library.encode(t or "", add_special_tokens=False).ids + [1] for d, t in rows}
    for length, windows in ((2048, 16), (64, 2)):
        pieces = packing.pack_documents(docs, path, length, windows).collect()
        placed, sequences = defaultdict(int), defaultdict(list)
        for p in pieces:
            own = ids[p.doc_id][p.start:p.start + p.length]
            assert (len(own), len(ids[p.doc_id])) == (p.length, p.doc_tokens)
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
            placed[p.doc_id] += p.length
            sequences[p.sequence_id].append((p.offset, p.length))
        for doc, text in set(rows):
            assert placed[doc] == len(ids[doc]) * rows.count((doc, text))
        short = 0
        for held in sequences.values():
            end = 0
            for offset, size in sorted(held):
                assert offset == end
                end += size
            assert end == length or end & (end - 1) == 0
            short += end < length
        assert short < length.bit_length()
    assert packing.pack_documents(no_docs, path).count() == 0
