"""Texts without any place to cut them, and runs of white space, at lengths up to a million; all made up."""

import random

import pytest

from crashcast.llm import jaccard, language, pieces, token_spans


@pytest.fixture(scope="module")
def segmenter():
    return pieces.Segmenter.from_model(pieces.read_model())


@pytest.fixture(scope="module")
def encoder():
    return token_spans.Encoder(token_spans.read_ranks())


@pytest.mark.parametrize("unit", ["x", "-", " ", "\n", "acgt", "é"])
@pytest.mark.parametrize("n", [1, 63, 64, 65, 999, 10_000, 30_000, 200_000])
def test_long_runs(segmenter, encoder, unit, n):
    rng = random.Random(n)
    text = "".join(rng.choice(unit) for _ in range(n))
    _, ids, others = next(segmenter.encode([text]))
    assert segmenter.decode(ids) == text
    assert all(segmenter.decode(pieces.apply_edits(ids.tolist(), o["edits"])) == text for o in others)
    assert encoder.ends(f"a{text}b")[-1] == len(text.encode()) + 2


@pytest.mark.parametrize("text", [" " * 20_000, "a" + "\n" * 10_001 + "b c", "\n" * 9_998 + " \n b", "x" + " " * 10_000])
def test_long_white_space_gives_the_same_tokens(encoder, text):
    assert encoder.encode(text) == encoder.encoding.encode_ordinary(text)


def test_a_million_characters_without_a_cut(segmenter, encoder):
    for text in ("x" * 1_000_000, " " * 1_000_000):
        assert segmenter.decode(next(segmenter.encode([text]))[1]) == text and encoder.ends(text)[-1] == len(text)


def test_spaces_are_pieces(segmenter):
    _, ids, _ = next(segmenter.encode(["a   b"]))
    assert len(ids) == 3


def test_packed_shingles_keep_their_order():
    sets = next(iter(jaccard.shingle_sets(["one two three four five six seven eight nine ten"])))
    assert (jaccard._numbers(jaccard._packed(sets)) == sets >> 16).all()


def test_language_is_learnt_from_anywhere_in_a_text(spark):
    rows = [(i, "the same licence line " * 40 + "ein zwei drei vier " * 400, "de") for i in range(40)]
    samples = dict(language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert samples["de"].count("drei") > samples["de"].count("licence")


def test_similar_documents_within_a_crowd(spark):
    # Invented texts: thirty share a passage, some of them almost all of their text, at several sizes.
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = prose(80)
    texts = [prose(rng.randint(0, 60)) + passage[: rng.randint(60, 80)] + prose(rng.randint(0, 12)) for _ in range(60)]
    texts += [passage + prose(k) for k in (1, 3, 20, 25, 26)] + [texts[3][:-2]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20 and max(map(group.count, group)) > 3
    assert {r.doc_id: r.component_id for r in jaccard.link_documents(docs).collect()} == dict(enumerate(group))
