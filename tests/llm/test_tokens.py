import base64
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadcast.llm import byte_bpe, packing, token_counts, token_files, word_encoder
from roadcast.llm.word_encoder import library_encoder

from .conftest import ODD_TEXTS, vocabulary

WORD, BYTE, RANKS = (vocabulary(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"))


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sabÉΣ1½.<|>\x1c　́"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_word_by_word_ids_equal_the_library(text):
    for path, byte_level in ((WORD, False), (BYTE, True)):
        assert library_encoder(path, byte_level)([text]) == [packed(library_ids(path, [text])[0])]
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours = byte_bpe.load_vocabulary(RANKS)
    assert ours.encode_texts([text]) == [packed(library.encode_ordinary(text))]
    assert ours.decode(ours.encode_texts([text])[0]) == text.encode()


def test_memory_for_words_is_bounded():
    encode = word_encoder.WordEncoder(lambda words: [w.encode() for w in words], str.split, memo_bytes=5_000)
    for at in range(50):
        words = [f"w{i}" for i in range(at, at + 20)]
        assert encode([" ".join(words)]) == ["".join(words).encode()]
        assert len(encode.memo) < 50


def test_perfect_hash_has_one_slot_a_key():
    keys = [str(i).encode() for i in range(1000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(1000))
    assert table.slot(b"absent") == -1 == byte_bpe.PerfectHash([]).slot(b"")


def test_counts(odd_docs, no_docs):
    want = sorted((i, len((t or "").encode()), len(ids)) for (i, t), ids in zip(ODD_TEXTS, library_ids(WORD, [t for _, t in ODD_TEXTS])))
    for block_chars, buckets in ((100, 64), (10**6, 64), (100, 3)):  # 3: fewer buckets than shuffle partitions
        got = token_counts.count_tokens(odd_docs, WORD, buckets, block_chars)
        assert sorted(map(tuple, got.collect())) == want
    assert token_counts.count_tokens(no_docs, WORD).count() == 0


def test_byte_level_round_trip(odd_docs, no_docs):
    encoded = byte_bpe.encode_documents(odd_docs, RANKS)
    rows = encoded.select("doc_id", "decoded").collect()
    assert sorted((i, bytes(b)) for i, b in rows) == sorted((i, (t or "").encode()) for i, t in ODD_TEXTS)
    assert byte_bpe.encode_documents(no_docs, RANKS).count() == 0


def test_blocks_restore_any_ids():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(1), np.arange(5000), rng.integers(0, 2**32, 999), np.where(rng.random(4000) < 0.02, 2**31, 7)):
        ids = ids.astype(np.uint32)
        assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_token_files(odd_docs, no_docs, scratch):
    manifest = token_files.write_token_files(odd_docs, WORD, 1, scratch + "/ids", files=3)
    got = [tuple(r) for r in token_files.read_token_files(manifest).orderBy("start").collect()]
    want, start = [], 0
    for (i, _), ids in zip(ODD_TEXTS, library_ids(WORD, [t for _, t in ODD_TEXTS])):
        want.append((i, start, len(ids) + 1, zlib.crc32(packed([*ids, 1]))))
        start += len(ids) + 1
    assert got == want
    assert token_files.read_token_files(token_files.write_token_files(no_docs, WORD, 1, scratch + "/none")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=30))
def test_plan_places_every_piece_once(counts):
    runs = packing.plan_sequences(dict(counts), 64)
    placed, sequences = {length: [] for length in counts}, {}
    for length, first, n, sequence, offset in runs:
        placed[length] += range(first, first + n)
        for s in range(sequence, sequence + n):
            sequences.setdefault(s, []).append((offset, length))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in counts.items()}
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 64
    total = sum(k * n for k, n in counts.items())
    assert len(sequences) <= 1.7 * total / 64 + sum(n for k, n in counts.items() if k > 32) + 1


def test_packing(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, BYTE, 2, 1024, keep_ids=True).collect()
    assert packing.pack_documents(no_docs, BYTE, 2, 1024).count() == 0
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    for (i, _), ids in zip(ODD_TEXTS[:9], library_ids(BYTE, [t for _, t in ODD_TEXTS[:9]])):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == packed([*ids, 2])
        assert all(r.length == 1024 for r in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 1024


def test_every_plain_character_encodes_as_the_library_does():
    characters = map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x530), *range(0x2010, 0x205F)])
    texts = [text for c in characters for text in (c, f"a{c}B", f"Σ{c}'LL1")]
    texts += ["<|endoftext|>", "a<|endoftext|>b", "<|ENDOFTEXT|>", "a<", "<<|", "a\0b", "语言"]
    assert library_encoder(WORD, False)(texts) == [packed(ids) for ids in library_ids(WORD, texts)]


def test_plain_texts_are_encoded_whole(monkeypatch):
    by_word, encode = [], word_encoder.WordEncoder.__call__
    monkeypatch.setattr(word_encoder.WordEncoder, "__call__", lambda self, texts: by_word.extend(texts) or encode(self, texts))
    texts = ["Plain words, “quoted” – and\nÉtÉ ΣΑΣ 12", "语言 and words", "", "a <|endoftext|> b"]
    for path, byte_level, odd in ((WORD, False, [texts[1], texts[3]]), (BYTE, True, [])):
        by_word.clear()
        assert library_encoder(path, byte_level)(texts) == [packed(ids) for ids in library_ids(path, texts)]
        assert by_word == odd
