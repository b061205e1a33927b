import random

from geoassign.llm.toxicity import fit_toxicity


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(9)
    plain = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for n in range(600):
        words = draw.choices(plain, k=40)
        toxic = int(n % 4 == 0)
        for _ in range(3 * toxic):      # a made-up insult that only labels can teach
            words.insert(draw.randrange(40), draw.choice(["Zorgface!", "zorgface", "snorkbrain%%"]))
        rows.append((n, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (900, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(n, t if n % 20 else 1 - t) for n, _, t in rows if n < 400]
                                   + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = [(r.doc_id, r.score) for r in model.score(docs).collect()]
    assert len(scores) == len(rows) + 2 and all(0 <= s <= 1 for _, s in scores)
    assert all((s >= 0.5) == (n is not None and n < 600 and n % 4 == 0) for n, s in scores)
    assert fit_toxicity(docs, labels.where("false")).score(docs).count() == len(rows) + 2
