"""Title keys, identity groups and the rating model against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict

from reelhouse import jobs
from reelhouse.functions.titles import normalise_title
from reelhouse.plans import recommend, titles
from reelhouse.sources.landing import read_landing
from tests.conftest import landing_folder


def test_normalise_title_laws():
    composed, decomposed = "Café Nocturne", "Café Nocturne"
    assert normalise_title(composed) == normalise_title(decomposed) == "café nocturne"
    assert normalise_title("  Harbor\tLights  [DVD]") == "harbor lights"
    assert normalise_title("Golden Rain (Widescreen Edition)") == "golden rain"
    assert normalise_title("STRASSE") == normalise_title("straße")
    assert normalise_title("A [x] [y]") == "a [x]"
    assert normalise_title(None) is None


def test_title_overlap_matches_brute_force(spark):
    folder = landing_folder("odd")
    movies = jobs._star(spark, folder).movies.collect()
    keys = defaultdict(lambda: {"AMAZON": set(), "NETFLIX": set()})
    for m in movies:
        key = normalise_title(m.name)
        if key is not None:
            keys[key][m.hosted_at].add(m.id)
    want = sorted((k, len(v["AMAZON"]), len(v["NETFLIX"])) for k, v in keys.items() if v["AMAZON"] and v["NETFLIX"])
    got = sorted(tuple(r) for r in titles.normalized_title_overlap(jobs._star(spark, folder).movies).collect())
    assert got == want
    exact = {m.name for m in movies if m.hosted_at == "AMAZON"} & {m.name for m in movies if m.hosted_at == "NETFLIX"}
    matched = {r[0] for r in got}
    assert {normalise_title(n) for n in exact if n is not None} <= matched


def test_identity_groups_match_union_find(spark):
    folder = landing_folder("odd")
    star = jobs._star(spark, folder)
    movies = star.movies.collect()
    reviews = read_landing(spark, folder, "video_reviews").select("product_id", "product_parent").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = {f"{m.hosted_at}:{m.id}" for m in movies}
    by_key, by_parent = defaultdict(list), defaultdict(list)
    for m in movies:
        node = f"{m.hosted_at}:{m.id}"
        find(node)
        key = normalise_title(m.name)
        if key is not None:
            by_key[key].append(node)
    amazon_ids = {m.id for m in movies if m.hosted_at == "AMAZON"}
    for r in reviews:
        if r.product_id in amazon_ids:
            by_parent[r.product_parent].append(f"AMAZON:{r.product_id}")
    for group in list(by_key.values()) + list(by_parent.values()):
        for other in group[1:]:
            union(group[0], other)
    sizes = defaultdict(int)
    for n in nodes:
        sizes[find(n)] += 1
    want = sorted((n.split(":", 1)[0], n.split(":", 1)[1], find(n), sizes[find(n)]) for n in nodes)
    got = sorted(tuple(r) for r in titles.title_identity_groups(star.movies, read_landing(spark, folder, "video_reviews")).collect())
    assert got == want


def test_model_beats_movie_means(spark, tmp_out):
    ratings = jobs._star(spark, landing_folder("sf0.01")).ratings
    predictions = recommend.rating_predictions(spark, ratings, tmp_out + "/model")
    baseline = recommend.movie_mean_predictions(ratings)
    assert predictions.count() == baseline.count() > 0
    assert recommend.rmse(predictions).first().rmse <= recommend.rmse(baseline).first().rmse
    reloaded = recommend.EffectsModel.load(spark, tmp_out + "/model")
    assert reloaded.movies.count() > 0


def test_recommendations_match_brute_force(spark, tmp_out):
    star = jobs._star(spark, landing_folder("odd"))
    got = defaultdict(list)
    for r in recommend.client_recommendations(spark, star.ratings, star.movies, tmp_out + "/m", k=10).collect():
        got[r.client_id].append((r.recommendation_rank, r.title))
    model = recommend.EffectsModel.load(spark, tmp_out + "/m")
    order = [m.movie_id for m in sorted(model.movies.collect(), key=lambda m: (-m.movie_effect, m.movie_id))]
    names = defaultdict(set)
    for m in star.movies.where("name IS NOT NULL").collect():
        names[m.id].add(m.name)
    rated = defaultdict(set)
    for r in star.ratings.select("client_id", "movie_id").distinct().collect():
        rated[r.client_id] |= names[r.movie_id]
    assert {c[:3] for c in rated} == {"AMA", "NET"}
    for client, seen in rated.items():
        assert [t for _, t in sorted(got[client])] == [t for t in order if t not in seen][:10], client
