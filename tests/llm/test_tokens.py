"""Token files, alignment and rearranged texts against direct encoding, brute force and round trips, on made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crashcast.llm import alignment, fill_middle, packed_ids, pieces, word_cache

SCHEMA = "doc_id long, text string, n long, `__found` string, ids string, a int, pair int"
ALPHABET = ["a", "b", "é", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "'s", "1", "漢", "한", "😀", "!", "”", "▁", "\0", "don't ", "<P>", "<s>"]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: words, mixtures of odd characters, copies, and extremes."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("etaoinsh") for _ in range(rng.randint(1, 9)))
    prose = [" ".join(word() for _ in range(rng.randint(1, 60))) + "." for _ in range(60)]
    odd = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 20))) for _ in range(200)]
    return [*prose, *odd, prose[0], prose[0], None, "", " ", "   ", "<|endoftext|>", "x" * 20_000, " " * 20_000, " ".join(prose) * 9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i - 50, t, 1, "x", None, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(random.Random(2).sample(rows, len(rows)), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packed_ids.VOCABULARY))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=pieces.read_model())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_parts_give_the_ids_of_the_whole(texts, tokenizer, processor, monkeypatch):
    tokenizer.encode_special_tokens = True
    monkeypatch.setattr(word_cache, "REMEMBERED", 300)
    spaced = [" " + t for t in texts if t]
    raw = [t.encode() for t in spaced]
    byte_level = word_cache.ByteLevelEncoder(packed_ids.read_vocabulary(), plain_specials=True)
    for encoder, direct in (
        (byte_level, lambda t: tokenizer.encode(t, add_special_tokens=False).ids),
        (word_cache.PieceEncoder(pieces.read_model()), lambda t: processor.encode(t[1:])),
    ):
        for some in (slice(0, 50), slice(0, None)):
            ids, size = encoder.encode(raw[some])
            assert [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])] == [direct(t) for t in spaced[some]]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_blocks_unpack(n):
    rng = np.random.default_rng(n)
    for ids in (np.zeros(n), rng.integers(0, 50257, n), rng.integers(0, 2**32, n), np.where(rng.random(n) < 0.05, 2**32 - 1, 9)):
        start, packed = packed_ids.pack(ids.astype(np.uint32))
        assert len(start) == -(-n // 256) + 1 and start[-1] == len(packed)
        assert (packed_ids.unpack(start, packed, n) == ids).all()
        if n == 5000:  # any block can be read by itself
            assert (packed_ids.unpack(start[7:9], packed, 256) == ids[7 * 256 : 8 * 256]).all()


def test_token_files(spark, docs, texts, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(packed_ids, "SEGMENT_IDS", 3000)
    tokenizer.encode_special_tokens = False
    packed_ids.write_ids(docs, packed_ids.read_vocabulary(), f"{scratch}/ids")
    found = {r.doc_id: r for r in packed_ids.list_documents(spark, f"{scratch}/ids").collect()}
    ids = {r.doc_id: r.ids for r in packed_ids.read_ids(spark, f"{scratch}/ids").collect()}
    assert len(found) == len(ids) == len(texts)
    start = 0
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = found[3 * i - 50]
        assert ids[3 * i - 50] == expected
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)


def test_token_files_of_odd_tables(spark, scratch):
    write = lambda rows, name: packed_ids.write_ids(spark.createDataFrame(rows, SCHEMA), packed_ids.read_vocabulary(), f"{scratch}/{name}")
    write([], "none")
    assert packed_ids.list_documents(spark, f"{scratch}/none").count() == 0
    write([(i, "a b", 1, None, None, None, None) for i in (None, 5, 5)], "odd")
    assert sorted((r.doc_id is not None, r.start, r.n_tokens) for r in packed_ids.list_documents(spark, f"{scratch}/odd").collect()) == [
        (False, 0, 3), (True, 3, 3), (True, 6, 3)
    ]


def brute_alignment(texts, tokenizer, processor):
    """Token pairs by comparing all byte ranges, group by group."""
    tokenizer.encode_special_tokens = True
    spell = {c: b for b, c in enumerate(word_cache.byte_letters())}
    names = {i: bytes(spell[c] for c in t) for t, i in tokenizer.get_vocab().items()}
    rows, counts = [], Counter()
    for text in texts:
        a = [(i, names[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, processor.id_to_piece(i)) for i in processor.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not (b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + (text or "")).encode()):
            a = b = []
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(e - len(t), e, i) for e, (i, t) in zip(ends, side)])
        linked = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]] if len(a) < 3000 else None
        common, groups, start = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}), [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for s, e, i in side if start < e <= end) for side in spans))
            start = end
        counts.update(set(linked))
        rows.append((len(a), len(b), len(groups), linked, sha256(";".join(groups)) if groups else ""))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (n_a, n_b, g, len(linked), sum(counts[p] == best[p[0]] for p in linked), sum(counts[p] for p in linked), digest)
        for n_a, n_b, g, linked, digest in rows
    ]


@pytest.mark.parametrize("frequent", [500_000, 40])
def test_alignment(spark, docs, texts, tokenizer, processor, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "HELD_PAIRS", 100)
    few = docs.where("length(text) < 3000 OR text IS NULL")
    found = alignment.summarise_alignment(few, packed_ids.read_vocabulary(), pieces.read_model()).collect()
    kept = {3 * i - 50: t for i, t in enumerate(texts) if t is None or len(t) < 3000}
    expected = dict(zip(kept, brute_alignment(kept.values(), tokenizer, processor), strict=True))
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_alignment_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.summarise_alignment(empty, packed_ids.read_vocabulary(), pieces.read_model()).count() == 0


def test_rearranged_texts(docs, texts):
    arranged = fill_middle.fill_in_middle(docs)
    assert set(docs.columns) <= set(arranged.columns)
    forms = Counter()
    for r in fill_middle.restore_texts(arranged).collect():
        text = texts[(r.doc_id + 50) // 3] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *expected)
        assert (r.output_sha256, r.restored, r.restored_sha256) == (sha256(r.output), text, sha256(text))
        forms[r.form] += 1
    assert min(forms[f] for f in ("plain", "spm", "psm")) > 5


def test_rearranging_odd_tables(spark):
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = spark.createDataFrame([(i, "one two three", None, None, None, None, None) for i in (None, None, 2**62 + 1)], SCHEMA)
    found = fill_middle.restore_texts(fill_middle.fill_in_middle(rows)).collect()
    assert len({r.output for r in found if r.doc_id is None}) == 1 and {r.restored for r in found} == {"one two three"}
