"""Every text-corpus operator against brute force, a round trip or held-out accuracy, on small made-up rows."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crashcast.llm import digest_index, forest, hilbert, jaccard, language, mixing, pieces, repeats
from crashcast.llm import token_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def make_texts():
    """Invented texts: random words, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(60), prose(120).split()
    texts = [prose(rng.randint(1, 80)) for _ in range(40)] + [f"{prose(20)} {passage} {prose(20)}" for _ in range(5)]
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(1, 6)):
            near[rng.randrange(len(near))] = word()
        texts.append(" ".join(near))
    return [*texts, texts[0], texts[0], passage * 3, None, "", " \n\t", "...", "a", "A", "ü▁ é\n\nß", "x" * 3000, prose(9000)]


@pytest.fixture(scope="module")
def rows():
    out = [(i, t, ["en", "de", None][i % 3], ["a", "b", None, "a"][i % 4], i % 7 or None, "s", "t", 1) for i, t in enumerate(make_texts())]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_exact_copies(docs, empty, rows):
    groups = {}
    for row in [*rows, rows[3]]:
        groups.setdefault(row[1] or "", []).append(row[0])
    for r in digest_index.duplicate_report(docs).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = digest_index.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert digest_index.duplicate_report(empty).count() == 0


def test_curve_visits_neighbours(spark):
    cells = spark.createDataFrame(list(itertools.product(range(8), repeat=3)), "x int, y int, z int")
    cells = cells.selectExpr("*", "x AS a", "y AS b", "z AS c")
    path = [(r.x, r.y, r.z) for r in hilbert.hilbert_index(cells, ["a", "b", "c"], 3, "at").orderBy("at").collect()]
    assert len(path) == 512 and all(sum(abs(i - j) for i, j in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_gapless(docs, empty):
    found = hilbert.hilbert_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert hilbert.hilbert_shards(empty).count() == 0


def test_mixture_reads_everything_within_the_limit(docs, empty):
    mixed = mixing.mix_sources(docs, repetition_limit=3.0)
    readings = Counter((r.doc_id, r.reading) for r in mixed.collect())
    assert {i for i, k in readings if k == 0} == {r.doc_id for r in docs.collect()}
    assert max(k for _, k in readings) <= 2
    assert mixing.mix_sources(empty).count() == 0


def test_every_block_holds_the_sources_by_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 1200)
    docs = spark.range(120_000).selectExpr("id AS doc_id", "'a b c' AS text", "if(id % 3 = 0, 'small', 'large') AS source")
    mixed = mixing.mix_sources(docs).groupBy("mix_block", "source").agg({"weight": "max", "*": "count"}).collect()
    sizes = Counter()
    for r in mixed:
        sizes[r.mix_block] += r["count(1)"]
    assert len(sizes) > mixing.SOURCE_BLOCKS and set(sizes) == set(range(len(sizes))) and len(mixed) == 2 * len(sizes)
    assert all(abs(r["count(1)"] / sizes[r.mix_block] - r["max(weight)"]) < 0.17 for r in mixed)
    assert max(sizes.values()) < 1.5 * 300


def test_temperature_meets_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    found = mixing.temperature(spark.createDataFrame([(s,) for s in shares], "share double"), 1e9, 1.0)
    p = np.array(shares) ** found / (np.array(shares) ** found).sum()
    assert abs(-(p * np.log(p)).sum() - 1.0) < 1e-6


def test_phrases_match_greedy_parsing():
    sample, text = "the cat sat on the mat", "the mat sat on a dog the cat"
    parser = language.Parser((("en", sample),))
    i = n = 0
    while i < len(text):
        size = 1
        while i + size < len(text) and text[i : i + size + 1] in sample:
            size += 1
        i, n = i + size, n + 1
    assert parser.phrases([text])[0][0, 0] == n


def test_language_of_held_out_documents(spark, data_root, docs, empty):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.identify_languages(stored).where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(r.lang_pred == "und" for r in odd.values() if not any(c.isalpha() for c in r.text or ""))
    assert language.identify_languages(empty).count() == 0


def test_section_tokens(docs, empty):
    ranks = token_spans.read_ranks()
    encoder = token_spans.Encoder(ranks)
    for r in token_spans.count_section_tokens(docs, ranks).collect():
        if r.text is None:
            assert r.n_tokens is None
            continue
        ends, at = encoder.ends(r.text).tolist(), 0
        lines = r.text.encode().splitlines(keepends=True) if "\n" in r.text else [r.text.encode()]
        owner = [i for i, line in enumerate(lines) for _ in line]
        want = [0] * len(lines)
        for end in ends:
            part = Counter(owner[at:end])
            want[min(part, key=lambda k: (-part[k], k))] += 1
            at = end
        assert (r.n_tokens, r.section_tokens) == (len(ends), want)
    assert token_spans.count_section_tokens(empty, ranks).count() == 0


def test_pieces_round_trip_and_rank(docs, empty):
    model = pieces.read_model()
    encoded = pieces.encode_pieces(docs, model)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded.drop("text"), model).collect()} == {
        r.doc_id: r.text for r in docs.collect()
    }
    toy = pieces.Segmenter({" ": (0, -2.0), " a": (1, -1.5), "a": (2, -1.0), "ab": (3, -1.2), "b": (4, -1.1), "ba": (5, -2.5)}, list(range(10, 266)), 4)
    score = {i: s for i, s in toy.pieces.values()}
    for text in ("abab", "ba ab", "aba", ""):
        def ways(t):
            yield from ([] for _ in range(not t))
            for p, (i, _) in toy.pieces.items():
                if t and t.startswith(p.decode()):
                    yield from ([i, *rest] for rest in ways(t[len(p) :]))
        want = sorted((sum(score[i] for i in w) for w in ways(" " + text)), reverse=True)[:4]
        best, ids, others = next(toy.encode([text]))
        assert np.allclose([best, *(o["score"] for o in others)], want)
        assert all(toy.decode(pieces.apply_edits(ids.tolist(), o["edits"])) == text for o in others)
    assert pieces.encode_pieces(empty, model).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.25).tolist() for i in range(400)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    found = {r.vec_id: r for r in forest.link_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}
    x = np.array(vectors[:402], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(402)])
    assert (got <= linked).all() and got.sum() >= 0.9 * linked.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(402, 408))


def test_large_group_of_near_copies_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF", 200)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 64))
    x[:3000] = x[0] + rng.normal(size=(3000, 64)) * 0.31
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9).sum(1) - 1
    assert linked.max() > 5 * forest.LEAF
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = np.array([r.n_links for r in forest.link_embeddings(vectors).orderBy("vec_id").collect()])
    assert (got <= linked).all() and got.sum() >= 0.98 * linked.sum()


def test_repeated_strings(docs, empty, rows):
    every = [*rows, rows[3]]
    seen = Counter(raw[i : i + 200] for r in every for raw in [(r[1] or "").encode()] for i in range(len(raw) - 199))
    for r in repeats.remove_repeats(docs).collect():
        raw = (rows[r.doc_id][1] or "").encode()
        cut = np.zeros(len(raw), bool)
        for i in range(len(raw) - 199):
            if seen[raw[i : i + 200]] > 1:
                cut[i : i + 200] = True
        left = bytes(b for b, c in zip(raw, cut) if not c)
        runs = sum(cut[i] and not (i and cut[i - 1]) for i in range(len(cut)))
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(raw), cut.sum(), runs, left)
    assert repeats.remove_repeats(empty).count() == 0


def test_similar_documents(docs, empty, rows):
    sets = {}
    for r in rows:
        w = words(r[1])
        sets[r[0]] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard.link_documents(docs).collect()
    assert len(found) == len(rows) + 1
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in found)
    assert jaccard.link_documents(empty).count() == 0
