"""URL rules and model, and nearest vectors against brute force, on rows that the tests make up."""

import numpy as np

from clicklens.llm import neighbours, url_filter

#: Site names made up for the tests; the last two of each kind are held out of training.
BLOCKED = "casino-royal win-casino casino-night cheap-pills pills-shop buy-pills old-casino pills-today".split()
ALLOWED = "museum-news river-museum city-museum old-library library-days town-library new-museum library-hall".split()


def test_url_rules_and_held_out_sites(spark):
    def table(blocked, allowed):
        rows = [(f"http://{name}.example.org/{page}", flag) for flag, names in ((1, blocked), (0, allowed)) for name in names for page in ("en/1", "de/22")]
        return spark.createDataFrame(rows, "url string, blocked int")

    held_out = [(row.url, "block" if row.blocked else "allow") for row in table(BLOCKED[-2:], ALLOWED[-2:]).collect()]
    # url -> host, path, rule, verdict (None: left to the model)
    ruled = {
        "https://EXAMPLE.com/en/a?x=/b": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/x#y": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://site.net/fr/1": ("site.net", "/fr/1", "net/fr/", "block"),
        "http://site.com": ("site.com", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = [*ruled, *(url for url, _ in held_out)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS score")
    got = {urls[row.page_id]: row for row in url_filter.judge_urls(pages, table(BLOCKED[:-2], ALLOWED[:-2])).collect()}
    assert len(got) == len(urls)
    for url, (host, path, rule, verdict) in ruled.items():
        assert (got[url].host, got[url].path, got[url].rule) == (host, path, rule)
        assert got[url].verdict == verdict if verdict else got[url].verdict in ("allow", "block")
    assert [got[url].verdict for url, _ in held_out] == [verdict for _, verdict in held_out]


def nearest_share(spark, vectors, odd=()):
    """Share of the true 10 nearest that the search finds for every twentieth vector."""
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + list(odd)
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    queries = table.where("id % 20 = 0").selectExpr("id AS query")
    found = {}
    for row in neighbours.nearest(table, queries, 10).collect():
        found.setdefault(row.query, {})[row.rank] = row.other
    exact = vectors.astype("float32").astype("float64")
    hits = 0
    for query in range(0, len(vectors), 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:10]
        assert sorted(found[query]) == list(range(1, 11))
        hits += len(set(best) & set(found[query].values()))
    assert set(found) == set(range(0, len(vectors), 20))
    return hits / (10 * len(found))


def test_few_vectors_are_compared_in_full(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 8))
    vectors[7] = vectors[3]
    odd = [
        (1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [9.0] * 7),
        (1080, [9.0] * 3), (1100, [float("inf")] * 8), (None, None),
    ]
    assert nearest_share(spark, vectors, odd) == 1.0
    assert neighbours.usable(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id", "embedding").isEmpty()


def test_graph_search_finds_most_neighbours(spark, monkeypatch):
    # small cells, so that the graph and not the first comparison has to find the neighbours
    monkeypatch.setattr(neighbours, "CELL", 128)
    monkeypatch.setattr(neighbours, "DIVISIONS", 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert nearest_share(spark, vectors) >= 0.9


def test_graph_is_refined_until_it_settles(spark, monkeypatch):
    # two divisions into tiny cells find so little that a few rounds are not enough
    for name, value in {"CELL": 16, "DIVISIONS": 2, "NEIGHBOURS": 8, "REVERSE": 4}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(9).normal(size=(3000, 16))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype("float32")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<float>")
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :8]
    hits = sum(row.other in nearest[row.node] for row in neighbours.build_graph(table).collect())
    assert hits >= 0.6 * nearest.size
