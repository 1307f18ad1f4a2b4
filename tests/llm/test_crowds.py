"""Large families of near copies: links stay exact, and documents are not paired once per shared shingle."""

import random

from crashcast.llm import jaccard


def test_documents_meet_once_in_the_crowds_they_share(spark):
    # Made up for the test: two documents of different groups whose heads share 20 crowded shingles in a row.
    member = [(s, key, 80, s, key, True, 20, 20, 20 - s, 60) for key in (1, 2) for s in range(20)]
    names = "shingle long, key long, n int, place int, group long, crowded boolean"
    member = spark.createDataFrame(member, names + ", crossing int, in_crowds int, crowds_left int, rest int")
    for other, pairs in ((0, 1), (-1, 0)):  # equal outlines, then outlines that rule similarity out
        outlines = [(1, [0] * jaccard.OUTLINE), (2, [other] * jaccard.OUTLINE)]
        keys = spark.createDataFrame(outlines, "key long, outline array<long>")
        assert jaccard._pairs_across(member, keys, 75).count() == pairs


def test_family_of_near_copies_is_linked_exactly(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(120):  # made-up variants of one made-up text, on both sides of the limit
        words = list(base)
        for i in rng.sample(range(150), rng.randint(1, 7)):
            words[i] = f"x{rng.randint(0, 3)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.link_documents(docs).collect()}
    assert found == dict(enumerate(group))
