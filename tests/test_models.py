"""The learned models: accuracy on held-out orders, sound output on odd rows, and storage."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.jobs.splits import last_product_holdout
from orderloom.kernels import network
from orderloom.models.end_to_end import orders_to_ranked_candidates
from orderloom.models.factors import FactorModel, factor_model_recommendations
from orderloom.models.importance import label_importance_ranking
from orderloom.models.neural import (
    NeuralScorer,
    NeuralSettings,
    neural_candidate_ranking,
)
from orderloom.models.product_vectors import product_vectors_learn
from orderloom.models.propensity import PropensityModel, label_propensity_scores
from orderloom.models.segments import user_segments
from orderloom.operators.history import distinct_pairs
from orderloom.plans.scratch import materialize
from orderloom.plans.sizing import HOT_KEY_ROWS_SETTING
from orderloom.registry import get_reference_sql
from orderloom.sources.datasets import TRAIN_ROWS, VECTOR_LINES
from orderloom.sources.vectors import usable_vectors
from tests.brute_force import (
    area_under_roc,
    baskets,
    rank_by_score,
    unit_vector,
    read_order_pairs,
    product_popularity,
    validated_rankings,
    select,
)
from tests.odd_rows import make_label_line
from tests.support import (
    run_checks_concurrently,
    make_df,
    add_line_ids,
    run_duckdb_query,
    report,
    collect_rows,
    settings,
    write_tables,
)


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data, medium_data):
    """The odd rows are random, so there is nothing to learn from them."""
    return data == medium_data


def n_hits(shortlists: dict, wanted: dict[str, set[str]]) -> int:
    return sum(
        not wanted[user].isdisjoint(list(shortlists[user])[:10]) for user in wanted
    )


def test_factor_model(spark, data, has_signal, tmp_path):
    result = factor_model_recommendations(spark, data, tmp_path)
    lists = validated_rankings(result.collect())
    pairs = read_order_pairs(data, "train_rows")
    owned = baskets(pairs)
    best_sellers = rank_by_score(product_popularity(pairs))
    unseen = {
        user: [p for p in best_sellers if p not in basket]
        for user, basket in owned.items()
    }
    for user, products in unseen.items():
        assert len(lists[user]) == len(products[:10]) and set(lists[user]) <= set(
            products
        )

    wanted = baskets(
        pair for pair in read_order_pairs(data, "test_rows") if pair[0] in owned
    )
    figures = report(tmp_path)
    assert (
        figures["model"]["n_judged"] == figures["baseline"]["n_judged"] == len(wanted)
    )
    assert figures["model"]["n_hits"] == n_hits(lists, wanted)
    assert figures["baseline"]["n_hits"] == n_hits(unseen, wanted)
    assert FactorModel.load(spark, str(tmp_path / "model")).users.count() == len(owned)
    if has_signal:
        assert n_hits(lists, wanted) >= 1.1 * n_hits(unseen, wanted)


def test_a_dominant_best_seller_is_offered_to_the_users_who_lack_it(spark):
    # Made-up users: half order only the best seller, the others two products of one family.
    rng = random.Random(0)
    pairs = [(f"fan{n}", "best seller") for n in range(500)]
    pairs += [
        (f"u{n}", f"{n % 5}-{p}") for n in range(500) for p in rng.sample(range(20), 2)
    ]
    stored = materialize(make_df(spark, pairs, "user_no string, product_code string"))

    lists = validated_rankings(
        FactorModel.fit(stored).recommend(stored, k=10).collect()
    )
    assert all("best seller" in lists[f"u{n}"] for n in range(500))


def test_splitting_a_best_seller_changes_neither_the_factors_nor_the_hits(
    spark, medium_data
):
    # A made-up best seller that holds a third of all pairs: most users have it, and many only it.
    pairs = set(read_order_pairs(medium_data, "train_rows"))
    fans = [user for n, user in enumerate(sorted(baskets(pairs))) if n % 4]
    fans += [f"fan{n}" for n in range(len(pairs) // 2 - len(fans))]
    pairs = sorted(pairs) + [(fan, "best seller") for fan in fans]
    stored = materialize(make_df(spark, pairs, "user_no string, product_code string"))
    whole = FactorModel.fit(stored)
    with settings(spark, {HOT_KEY_ROWS_SETTING: 100}):
        split = FactorModel.fit(stored)
    vectors = (
        [row.vector for row in sorted(model.products.collect())]
        for model in (whole, split)
    )
    assert np.allclose(*vectors, atol=1e-7)

    owned = baskets(pairs)
    best_sellers = rank_by_score(product_popularity(pairs))
    wanted = baskets(
        pair for pair in read_order_pairs(medium_data, "test_rows") if pair[0] in owned
    )
    unseen = {
        user: [p for p in best_sellers if p not in owned[user]] for user in wanted
    }
    lists = validated_rankings(split.recommend(stored, k=10).collect())
    assert n_hits(lists, wanted) >= 1.1 * n_hits(unseen, wanted)


def test_neural_ranking(spark, data, has_signal, tmp_path):
    result = neural_candidate_ranking(spark, data, tmp_path)
    lists = validated_rankings(result.collect())
    pairs = read_order_pairs(data, "train_rows")
    owned = baskets(pairs)
    n_users = product_popularity(pairs)
    offered = select(data, "SELECT user_no, product_code FROM candidate_slots")
    known = baskets(
        (user, code) for user, code in offered if user in owned and code in n_users
    )
    assert {user: set(scores) for user, scores in lists.items()} == known
    for scores in lists.values():
        assert list(scores) == rank_by_score(scores) and all(
            0 <= score <= 1 for score in scores.values()
        )

    wanted = baskets(
        (u, p) for u, p in read_order_pairs(data, "test_rows") if p in known.get(u, ())
    )
    baseline = {
        user: rank_by_score({code: n_users[code] for code in known[user]})
        for user in wanted
    }
    assert report(tmp_path)["model"]["n_hits"] == n_hits(lists, wanted)
    assert report(tmp_path)["baseline"]["n_hits"] == n_hits(baseline, wanted)
    if has_signal:
        assert n_hits(lists, wanted) > n_hits(baseline, wanted)

    stored = NeuralScorer.load(spark, str(tmp_path / "model"))
    firsts = result.filter("rank = 1").select("user_no", "product_code")
    again = stored.score(firsts, distinct_pairs(TRAIN_ROWS.read(spark, data))).collect()
    best = {user: max(scores.values()) for user, scores in lists.items()}
    assert {row.user_no: row.score for row in again} == pytest.approx(best, abs=1e-5)


def test_every_product_of_a_large_catalogue_gets_an_embedding_that_beats_popularity(
    spark,
):
    # Made-up users, who each order four of the five products of one of 4,000 families.
    rng = random.Random(0)
    schema = "user_no string, product_code string"
    families = {
        f"u{n}": [f"{n // 5}-{(n + i) % 5}" for i in range(5)] for n in range(20_000)
    }
    pairs = [(user, code) for user, codes in families.items() for code in codes[1:]]
    stored = materialize(make_df(spark, pairs, schema))
    n_users = product_popularity(pairs)
    scorer = NeuralScorer.fit(stored)
    assert scorer.vectors.select("vector").distinct().count() == len(n_users) == 20_000

    wanted = {user: {families[user][0]} for user in list(families)[::40]}
    codes = list(n_users)
    offered = {user: own | set(rng.sample(codes, 99)) for user, own in wanted.items()}
    offers = make_df(
        spark, [(user, code) for user in offered for code in offered[user]], schema
    )
    scores = defaultdict(dict)
    for row in scorer.score(offers, stored).collect():
        scores[row.user_no][row.product_code] = row.score
    baseline = {
        user: rank_by_score({code: n_users[code] for code in offered[user]})
        for user in wanted
    }
    lists = {user: rank_by_score(scores[user]) for user in wanted}
    assert n_hits(lists, wanted) > 2 * n_hits(baseline, wanted)


def test_a_network_trained_in_shards_serves_users_it_has_not_seen(spark):
    # Made-up users, who each order both products of one of five families.
    pairs = spark.range(8000).selectExpr(
        "string(id DIV 2) user_no", "string(id % 10) product_code"
    )
    scorer = NeuralScorer.fit(pairs, NeuralSettings(pairs_per_shard=2000))

    schema = "user_no string, product_code string"
    newcomers = make_df(spark, [(f"new{n}", str(2 * n)) for n in range(5)], schema)
    offers = make_df(
        spark, [(f"new{n}", code) for n in range(5) for code in "13579"], schema
    )
    best = (
        scorer.score(offers, newcomers)
        .groupBy("user_no")
        .agg(F.max_by("product_code", "score"))
    )
    assert dict(collect_rows(best)) == {f"new{n}": str(2 * n + 1) for n in range(5)}


def test_from_orders_to_a_ranking(spark, data, has_signal, tmp_path):
    rows = orders_to_ranked_candidates(spark, data, tmp_path).collect()
    split = collect_rows(
        run_duckdb_query(data, get_reference_sql(last_product_holdout))
    )
    train = [row[:2] for row in split if row[-1] == "train"]
    wanted = baskets(row[:2] for row in split if row[-1] == "test")
    lists = validated_rankings(rows)
    owned = baskets(train)
    n_users = product_popularity(train)
    assert (
        baskets((row.user_no, row.product_code) for row in rows if row.is_test)
        == wanted
    )
    for user, scores in lists.items():
        eligible = n_users.keys() - owned[user] - wanted[user]
        assert (
            len(scores) == min(100, len(eligible) + 1)
            and set(scores) <= eligible | wanted[user]
        )
        assert list(scores) == rank_by_score(scores)

    baseline = {
        user: rank_by_score({code: n_users.get(code, 0) for code in lists[user]})
        for user in lists
    }
    assert report(tmp_path)["model"]["n_hits"] == n_hits(lists, wanted)
    assert report(tmp_path)["baseline"]["n_hits"] == n_hits(baseline, wanted)
    n_unknown = sum(not products <= n_users.keys() for products in wanted.values())
    assert report(tmp_path / "candidates")["n_set_aside"] == n_unknown
    if has_signal:
        assert n_hits(lists, wanted) >= n_hits(baseline, wanted)


def test_network_gradients_match_finite_differences():
    layers = {
        name: np.float64(v) for name, v in network.init_layers(3, 4, seed=1).items()
    }
    weights = network.build_network(
        layers, np.random.default_rng(1).normal(0, 0.3, (6, 4))
    )
    batch = (
        np.array([0, 1, 2, 3, 0, 4]),
        np.array([3, 1, 2]),
        np.arange(12).reshape(6, 2) % 6,
    )
    gradients = network.compute_loss_and_gradients(weights, *batch)[1]
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            nudge = np.zeros_like(values)
            nudge[index] = 1e-6
            above, below = (
                network.compute_loss_and_gradients(
                    {**weights, name: values + step}, *batch
                )[0]
                for step in (nudge, -nudge)
            )
            assert gradients[name][index] == pytest.approx(
                (above - below) / 2e-6, abs=1e-6
            )


def test_product_vectors(spark, data, has_signal, tmp_path):
    rows = collect_rows(product_vectors_learn(spark, data, tmp_path))
    pairs = read_order_pairs(data, "train_rows")
    assert sorted(row[:2] for row in rows) == sorted(product_popularity(pairs).items())
    matrix = np.array([unit_vector(vector) for _, _, vector in rows])
    assert matrix.shape[1] == 16 and np.isfinite(matrix).all()
    assert (
        report(tmp_path)["n_products"] == len(rows)
        and report(tmp_path)["n_arbitrary"] == 0
    )
    if not has_signal:
        return

    lines = VECTOR_LINES.read(spark, {"vector_lines": tmp_path / "vector_lines"})
    assert dict(collect_rows(usable_vectors(lines))) == {
        code: vector for code, _, vector in rows
    }
    place = {row[0]: i for i, row in enumerate(rows)}
    owned = baskets(pairs)
    shares = []
    for user, product in set(read_order_pairs(data, "test_rows")) - set(pairs):
        if user in owned and product in place:
            closeness = matrix @ matrix[[place[code] for code in owned[user]]].mean(
                axis=0
            )
            shares.append(np.mean(closeness < closeness[place[product]]))
    assert np.mean(shares) >= 0.65


def test_propensity(spark, data, has_signal, tmp_path):
    rows = collect_rows(label_propensity_scores(spark, data, tmp_path))
    pairs = set(read_order_pairs(data, "order_records"))
    target = rank_by_score(product_popularity(pairs))[0]
    users = select(
        data,
        "SELECT user_no, features FROM current_labels JOIN test_users ON device_no = user_no",
    )
    expected = [(user, target, (user, target) in pairs) for user, _ in users]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    area = area_under_roc((score, has_ordered) for _, _, has_ordered, score in rows)
    assert report(tmp_path)["area_under_roc"] == pytest.approx(area, abs=0.005)
    if has_signal:
        assert area >= 0.7

    stored = PropensityModel.load(spark, str(tmp_path / "model"))
    again = stored.score(
        make_df(spark, users, "user_no string, features array<string>")
    )
    assert dict(collect_rows(again.drop("features"))) == {
        row[0]: row[3] for row in rows
    }


def test_segments(spark, data, has_signal, tmp_path):
    rows = user_segments(spark, data, tmp_path).collect()
    profiles = {
        user: (n, vector) for user, n, vector in select(data, "FROM user_profiles")
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (u, n) for u, (n, _) in profiles.items()
    )
    members = defaultdict(list)
    for row in rows:
        members[row.segment].append(profiles[row.user_no][1])
    assert set(members) <= set(range(12))

    means = {segment: np.mean(vectors, axis=0) for segment, vectors in members.items()}
    for row in rows:
        distance = np.square(profiles[row.user_no][1] - means[row.segment]).sum()
        assert row.sq_distance == pytest.approx(distance)
    centres = spark.read.parquet(str(tmp_path / "centres")).collect()
    assert {c.segment: c.centre for c in centres} == {
        s: pytest.approx(means[s]) for s in means
    }
    if has_signal:
        spread = np.var([vector for _, vector in profiles.values()], axis=0).sum()
        assert np.mean([row.sq_distance for row in rows]) <= spread / 2


def test_importance_finds_the_planted_labels_and_ignores_an_identifier(spark, tmp_path):
    # Made-up users: field 7 tells who orders product A, field 9 who orders much, field 11 nothing.
    labels, orders = [], []
    for n in range(400):
        products = ["A" if n % 2 else "B"] + [
            f"rare{n}-{i}" for i in range(6 * (n % 5 == 0))
        ]
        orders += [(f"u{n}", product, "", None) for product in products]
        labels.append(
            make_label_line(
                f"u{n}", {7: "xy"[n % 2], 9: str(len(products)), 11: f"id{n}"}
            )
        )
    data = write_tables(
        tmp_path, label_lines=add_line_ids(labels), order_records=orders
    )

    ranking = label_importance_ranking(spark, data)
    fields = {row.field_no: row for row in ranking.collect()}
    assert set(fields) == set(range(260)) - {0, 50}
    assert {fields[7].rank, fields[9].rank} == {1, 2}
    assert fields[7].product_gain > 0.8 and fields[9].volume_gain > 0.8
    assert fields[11].importance == pytest.approx(0, abs=1e-9)


def test_importance_finds_a_label_that_tells_only_about_the_long_tail(spark, tmp_path):
    # Made-up users, who order 20 of 70 best sellers at random, and the rare product of field 7.
    rng, labels, orders = random.Random(0), [], []
    for n in range(400):
        products = [f"rare{n % 20}", *(f"top{p}" for p in rng.sample(range(70), 20))]
        orders += [(f"u{n}", product, "", None) for product in products]
        labels.append(
            make_label_line(f"u{n}", {7: f"area {n % 20}", 9: rng.choice("abc")})
        )
    assert all(
        code.startswith("top")
        for code in rank_by_score(product_popularity(o[:2] for o in orders))[:70]
    )
    data = write_tables(
        tmp_path, label_lines=add_line_ids(labels), order_records=orders
    )

    first, second, *_ = sorted(label_importance_ranking(spark, data).collect())
    assert (
        first.field_no == 7
        and first.product_gain > 0.03
        and second.product_gain < 0.005
    )


def test_importance_ranks_every_field_of_odd_lines(spark, odd_data):
    rows = sorted(label_importance_ranking(spark, odd_data).collect())
    assert [row.rank for row in rows] == list(range(1, 261))
    assert [row.field_no for row in rows] == rank_by_score(
        {row.field_no: row.importance for row in rows}
    )


def test_models_of_no_data_give_no_rows(spark, empty_data):
    models = (
        factor_model_recommendations,
        neural_candidate_ranking,
        product_vectors_learn,
        label_propensity_scores,
        label_importance_ranking,
        user_segments,
        orders_to_ranked_candidates,
    )
    by_name = {job.__name__: job for job in models}

    def check(name: str) -> None:
        assert collect_rows(by_name[name](spark, empty_data)) == []

    assert run_checks_concurrently(spark, check, by_name) == dict.fromkeys(by_name)
