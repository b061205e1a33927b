import numpy as np

from geoassign.llm import vector_search


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(5)
    rows = np.floor(draw.normal(size=(400, 6)) * draw.lognormal(3, 1, size=(400, 1)))
    rows[100:160] = rows[0]                       # one vector many times: ties
    data = [(n, r.tolist()) for n, r in enumerate(rows)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (None, [1.0]), (3, data[3][1])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 10 = 0")
    found = {}
    for r in vector_search.top_products(table, queries).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {q: sorted(((n, float(rows[n] @ rows[q])) for n in range(400) if n != q),
                      key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 400, 10)}
    assert found == want
    assert vector_search.top_products(table.where("false"), queries).count() == 0


def test_queries_travel_and_vectors_are_sent_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    sent, search = [], vector_search._search
    monkeypatch.setattr(vector_search, "_search", lambda rows, k: sent.append(rows) or search(rows, k))
    table = spark.range(400).selectExpr("id AS vec_id", "array(double(id % 20), double(id % 7)) AS embedding")
    assert vector_search.top_products(table, table.where("vec_id % 4 = 0")).count() == 500
    vectors = [r.id for rows in sent for r in rows.where("NOT asked").select("id").collect()]
    assert sorted(vectors) == list(range(400))
