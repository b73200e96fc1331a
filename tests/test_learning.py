"""Test that trained models beat simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from searchtrail.definitions import expand_sql_template, load_sql_definition
from searchtrail.learning.classifier import fit_weights, with_probability
from searchtrail.learning.forecast import forecast_hourly_searches
from searchtrail.learning.holdout import HOLDOUT_PERIOD, get_cutoff_time
from searchtrail.learning.position_bias import click_position_bias
from searchtrail.learning.predictions import predict_search_click, predict_user_return
from searchtrail.learning.ranking import rank_documents_for_query, recommend_documents
from searchtrail.learning.segments import segment_users
from searchtrail.learning.vocabulary import keyword_topics, learn_keyword_synonyms
from searchtrail.parallel import run_in_parallel
from searchtrail.sources.raw import RawTables, open_raw
from tests.helpers import at, create_df, create_raw_tables, sql_rows, to_sorted_tuples

MODELS = (
    click_position_bias,
    forecast_hourly_searches,
    keyword_topics,
    learn_keyword_synonyms,
    predict_search_click,
    predict_user_return,
    rank_documents_for_query,
    recommend_documents,
    segment_users,
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def group_by_first_column(rows) -> dict[str, list[str]]:
    urls_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.place):
        urls_by_key[row[0]].append(row.document_url)
        assert row.place == len(set(urls_by_key[row[0]]))
    return urls_by_key


def test_empty_input_produces_empty_output(spark, empty_data):
    results = run_in_parallel(lambda model: model(spark, empty_data).collect(), MODELS)
    assert results == [[]] * len(MODELS)


def test_edge_case_input_produces_no_nulls_or_nans(spark, odd_data, as_if_huge):
    for rows in run_in_parallel(lambda model: model(spark, odd_data).collect(), MODELS):
        assert all(
            value is not None and value == value for row in rows for value in row
        )


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_click_predictions_discriminate_and_are_calibrated(spark, request, dataset):
    predictions = predict_search_click(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    assert (
        predictions.search_id.is_unique and predictions.probability.between(0, 1).all()
    )
    assert area_under_curve(predictions.clicked, predictions.probability) >= 0.75
    assert abs(predictions.probability.mean() - predictions.clicked.mean()) <= 0.04


def test_holdout_clicks_do_not_leak_into_click_model(spark, small_data):
    raw = open_raw(spark, small_data)
    before = {
        row.search_id: row.probability
        for row in predict_search_click(spark, raw).collect()
    }
    masked_raw = RawTables.of(
        searches=raw.searches.withColumn("with_clicks", lit("f")),
        clicks=raw.clicks.where(~col("search_id").isin(*before)),
    )
    predictions = predict_search_click(spark, masked_raw).collect()
    after = {row.search_id: row.probability for row in predictions}
    assert after == pytest.approx(before)


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_return_predictions_discriminate(spark, request, dataset):
    dataset = request.getfixturevalue(dataset)
    statement = """
        SELECT user_id, count(DISTINCT id) FILTER (is_past) AS past, NOT bool_and(is_past)
        FROM (
            SELECT *, datetime <= max(datetime) OVER () - INTERVAL 14 DAY AS is_past
            FROM {{valid_searches}} WHERE user_id <> ''
        )
        GROUP BY user_id HAVING past > 0
    """
    predictions = predict_user_return(spark, dataset).toPandas()
    actual = predictions.drop(columns="probability").itertuples(index=False)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        sql_rows(dataset, expand_sql_template(statement))
    )
    assert area_under_curve(predictions.returned, predictions.probability) >= 0.75


def test_holdout_searches_do_not_leak_into_return_model(spark, small_data):
    raw = open_raw(spark, small_data)
    searches_df = raw.valid("searches").where("user_id <> ''")
    is_holdout = col("datetime") > get_cutoff_time(searches_df, HOLDOUT_PERIOD)
    masked_df = searches_df.withColumn(
        "user_id", when(is_holdout, "newcomer").otherwise(col("user_id"))
    )
    before, after = (
        {
            row.user_id: row.probability
            for row in predict_user_return(spark, source).collect()
        }
        for source in (raw, RawTables.of(searches=masked_df))
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("dataset", "gain"), [("odd_data", 0.9), ("medium_data", 1.1), ("large_data", 1.7)]
)
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, request, dataset, gain
):
    dataset = request.getfixturevalue(dataset)
    statement = """
        SELECT user_id, document_url, datetime <= max(datetime) OVER () - INTERVAL 14 DAY
        FROM search_clicks WHERE user_id <> '' AND document_url IS NOT NULL AND datetime IS NOT NULL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, document, is_train in sql_rows(dataset, statement):
        (train if is_train else holdout)[user].add(document)
    user_counts = Counter(
        document for documents in train.values() for document in documents
    )
    popular = sorted(
        user_counts, key=lambda document: (-user_counts[document], document)
    )

    recommendations = group_by_first_column(
        recommend_documents(spark, dataset).collect()
    )
    hits = baseline_hits = 0
    for user, seen in train.items():
        baseline = list(
            islice((document for document in popular if document not in seen), 10)
        )
        assert len(recommendations[user]) == len(baseline) and not seen.intersection(
            recommendations[user]
        )
        hits += bool(holdout[user].intersection(recommendations[user]))
        baseline_hits += bool(holdout[user].intersection(baseline))
    assert hits >= gain * baseline_hits


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_query_rankings_beat_per_query_popularity_baseline(spark, request, dataset):
    dataset = request.getfixturevalue(dataset)
    statement = """
        WITH limits AS (SELECT max(datetime) - INTERVAL 14 DAY AS cutoff FROM searches)
        SELECT DISTINCT
            id, lower(trim(query_expression, ' ')) AS query, document_url,
            s.datetime > cutoff, s.datetime <= cutoff AND c.datetime <= cutoff
        FROM limits, searches s LEFT JOIN search_clicks c ON search_id = id
        WHERE query <> ''
    """
    query_clicks = defaultdict(Counter)
    total_clicks = Counter()
    holdout = []
    holdout_queries = set()
    for _, query, document, is_holdout, is_train in sql_rows(dataset, statement):
        if is_holdout:
            holdout_queries.add(query)
            holdout.append((query, document))
        elif is_train and document is not None:
            query_clicks[query][document] += 1
            total_clicks[document] += 1
    popular = sorted(
        total_clicks, key=lambda document: (-total_clicks[document], document)
    )[:10]

    def get_baseline_ranking(query: str) -> list[str]:
        candidates = {*query_clicks[query], *popular}
        return sorted(
            candidates,
            key=lambda url: (-query_clicks[query][url], -total_clicks[url], url),
        )[:10]

    rankings = group_by_first_column(rank_documents_for_query(spark, dataset).collect())
    assert {
        query: len(documents) for query, documents in rankings.items()
    } == dict.fromkeys(holdout_queries, 10)
    hits = sum(document in rankings[query] for query, document in holdout)
    assert hits > 1.03 * sum(
        document in get_baseline_ranking(query) for query, document in holdout
    )


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_segments_are_compact(spark, request, dataset):
    users = segment_users(spark, request.getfixturevalue(dataset)).toPandas()
    features = np.column_stack(
        [
            np.log(users.searches),
            np.log(users.active_days),
            users.click_share,
            users.zero_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_user_features_match_sql(spark, odd_data):
    statement = """
        SELECT
            user_id, count(DISTINCT id) AS n, count(DISTINCT datetime::DATE),
            count(DISTINCT id) FILTER (clicked) / n,
            count(DISTINCT id) FILTER (number_of_results = 0) / n
        FROM {{marked_searches}} WHERE user_id <> '' GROUP BY user_id
    """
    users_df = segment_users(spark, odd_data).drop("segment")
    assert to_sorted_tuples(users_df) == to_sorted_tuples(
        sql_rows(odd_data, expand_sql_template(statement))
    )


@pytest.mark.parametrize(
    ("dataset", "limit"), [("medium_data", 1.0), ("large_data", 0.65)]
)
def test_forecast_beats_historical_mean_baseline(spark, request, dataset, limit):
    dataset = request.getfixturevalue(dataset)
    volume = dict(sql_rows(dataset, load_sql_definition("hourly_volume")))
    predictions = forecast_hourly_searches(spark, dataset).collect()
    start = min(row.hour_start for row in predictions)
    baseline = np.mean([searches for hour, searches in volume.items() if hour < start])
    assert len(predictions) == 168 and all(
        row.actual == volume[row.hour_start] for row in predictions
    )
    error = sum(abs(row.forecast - row.actual) for row in predictions)
    assert error <= limit * sum(abs(baseline - row.actual) for row in predictions)


def test_forecast_without_history_is_zero_for_the_whole_week(spark):
    searches = [{"id": str(day), "datetime": at(days=day, hours=9)} for day in (5, 7)]
    predictions = forecast_hourly_searches(
        spark, create_raw_tables(spark, searches=searches)
    ).toPandas()
    assert (len(predictions), predictions.hour_start.min()) == (168, at())
    assert (predictions.actual.sum(), predictions.forecast.max()) == (1, 0)


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_topics_have_high_modularity(spark, request, dataset):
    dataset = request.getfixturevalue(dataset)
    statement = (
        "SELECT DISTINCT search_id, word FROM {{word_uses}} WHERE search_id IS NOT NULL"
    )
    occurrences = sql_rows(dataset, expand_sql_template(statement))
    words = keyword_topics(spark, dataset).collect()
    counts = Counter(word for _, word in occurrences)
    assert {row.word: row.searches for row in words} == {
        w: n for w, n in counts.items() if n >= 5
    }

    topic_by_word = {row.word: row.topic for row in words}
    topics_by_search = defaultdict(list)
    for search_id, word in occurrences:
        topics_by_search[search_id] += (
            [topic_by_word[word]] if word in topic_by_word else []
        )
    edges = [
        pair for topics in topics_by_search.values() for pair in combinations(topics, 2)
    ]
    degrees = Counter(topic for edge in edges for topic in edge)
    intra_topic_share = sum(first == second for first, second in edges) / len(edges)
    assert set(degrees) <= set(range(12))
    assert (
        intra_topic_share
        - sum((degree / degrees.total()) ** 2 for degree in degrees.values())
        >= 0.4
    )


def test_words_substituted_in_the_same_context_are_synonyms(spark):
    visits = [["laptop battery", "Notebook battery"], ["notebook dock", "laptop dock"]]
    visits += [["printer jam", "vpn login"]] * 3 + [["reset password", "reset pin"]]
    visits += [["prnter jam", "printer jam"], ["printer", "holiday"]] * 3
    visits += [["r\u00e9sum\u00e9 form", "re\u0301sume\u0301 form"]] * 3
    searches, keywords = [], []
    for visit_id, queries in enumerate(visits):
        for minute, query in enumerate(queries):
            search_id = f"{visit_id}-{minute}"
            searches.append(
                {
                    "id": search_id,
                    "visit_id": str(visit_id),
                    "datetime": at(minutes=minute),
                }
            )
            keywords += [
                {"search_id": search_id, "keyword": word} for word in query.split() * 2
            ]
    synonyms_df = learn_keyword_synonyms(
        spark, create_raw_tables(spark, searches=searches, keywords=keywords)
    )
    assert to_sorted_tuples(synonyms_df) == [
        ("laptop", 1, "notebook", 2, 0.4),
        ("notebook", 1, "laptop", 2, 0.4),
    ]


def test_synonyms_learned_without_clicks_have_similar_click_vectors(spark, large_data):
    statement = """
        SELECT word, document_url, count(DISTINCT search_id)
        FROM {{word_uses}} JOIN search_clicks USING (search_id)
        WHERE document_url <> '' GROUP BY ALL
    """
    click_counts = defaultdict(Counter)
    for word, document, count in sql_rows(large_data, expand_sql_template(statement)):
        click_counts[word][document] = count

    def cosine_similarity(first: str, second: str) -> float:
        dot_product = sum(
            count * click_counts[second][document]
            for document, count in click_counts[first].items()
        )
        norms = [
            np.linalg.norm(list(click_counts[word].values()))
            for word in (first, second)
        ]
        return dot_product and dot_product / np.prod(norms)

    synonyms = (
        learn_keyword_synonyms(spark, large_data).orderBy("word", "place").toPandas()
    )
    shuffled = synonyms.synonym.sample(frac=1, random_state=1)
    random_baseline = np.mean(list(map(cosine_similarity, synonyms.word, shuffled)))
    assert (
        np.mean(list(map(cosine_similarity, synonyms.word, synonyms.synonym)))
        >= 2 * random_baseline
    )


def test_position_bias_recovers_known_propensity_and_attractiveness(spark, warehouse):
    rng = random.Random(1)
    attractiveness = {f"document-{i}": 0.8 if i < 5 else 0.2 for i in range(10)}
    searches, clicks = [], []
    for query in range(60):
        # Attractive documents tend to rank higher, which confounds the raw click counts.
        shown = sorted(
            attractiveness,
            key=lambda document: -attractiveness[document] - 1.5 * rng.random(),
        )[:4]
        for minute in range(150):
            search_id = f"{query}-{minute}"
            timestamp = at(minutes=minute)
            searches.append(
                {
                    "id": search_id,
                    "query_expression": f"q{query}",
                    "datetime": timestamp,
                }
            )
            clicks += [
                {"search_id": search_id, "document_url": document, "click_rank": rank}
                for rank, document in enumerate(shown, start=1)
                if rng.random() < attractiveness[document] / rank
            ]
    raw = create_raw_tables(spark, searches=searches, clicks=clicks)
    documents = click_position_bias(spark, raw, warehouse).collect()
    estimated = {row.document_url: row.appeal for row in documents}
    propensities = dict(
        to_sorted_tuples(warehouse.table("learned", "rank_pull").read())
    )
    assert [propensities[rank] * rank for rank in (1, 2, 3, 4)] == pytest.approx(
        [1] * 4, rel=0.1
    )
    high_scores, low_scores = (
        [estimated[d] for d in estimated if attractiveness[d] == level]
        for level in (0.8, 0.2)
    )
    assert np.mean(high_scores) / np.mean(low_scores) == pytest.approx(4, rel=0.25)


def test_propensity_decays_through_rank_30(spark, warehouse):
    searches = [
        {"id": str(i), "query_expression": "q", "datetime": at(minutes=i)}
        for i in range(1800)
    ]
    clicks = [
        {"search_id": str(i), "document_url": f"at-{rank}", "click_rank": rank}
        for rank in range(1, 31)
        for i in range(0, 1800, 2 * rank)
    ]
    clicks.append({"search_id": "0", "document_url": "stray", "click_rank": 2**63 - 1})
    raw = create_raw_tables(spark, searches=searches, clicks=clicks)
    rows_by_url = {
        row[0]: row for row in click_position_bias(spark, raw, warehouse).collect()
    }
    propensities = dict(
        to_sorted_tuples(warehouse.table("learned", "rank_pull").read())
    )
    assert [propensities[rank] * rank for rank in (11, 20, 30)] == pytest.approx(
        [1] * 3, rel=0.1
    )
    assert rows_by_url["at-30"].corrected_clicks == pytest.approx(
        rows_by_url["at-1"].clicks, rel=0.1
    )


def test_ranking_uses_word_with_101_clicked_documents(spark):
    query_url_pairs = [("printer", f"printer-{n}") for n in range(101)]
    query_url_pairs += [("vpn", f"vpn-{n}") for n in range(10)] * 3
    searches = [
        {"id": url, "query_expression": query, "datetime": at()}
        for query, url in query_url_pairs
    ]
    searches += [{**search, "id": f"again-{search['id']}"} for search in searches[101:]]
    clicks = [
        {
            "search_id": s["id"],
            "document_url": s["id"].removeprefix("again-"),
            "datetime": at(),
        }
        for s in searches
    ]
    searches.append(
        {"id": "new", "query_expression": "printer jam", "datetime": at(days=30)}
    )
    ranked_df = rank_documents_for_query(
        spark, create_raw_tables(spark, searches=searches, clicks=clicks)
    )
    assert [row.document_url[:7] for row in ranked_df.collect()] == ["printer"] * 10


def test_recommends_cooccurring_documents_far_apart_in_click_history(spark):
    histories = {
        f"u{n}": ["first", *(f"own-{n}-{i}" for i in range(12)), "last"]
        for n in range(5)
    }
    histories |= {f"other{n}": ["popular"] for n in range(20)} | {"newcomer": ["first"]}
    clicks = [
        {"user_id": user, "document_url": url, "datetime": at(minutes=position)}
        for user, urls in histories.items()
        for position, url in enumerate(urls)
    ]
    clicks.append({"user_id": "late", "document_url": "first", "datetime": at(days=30)})
    recommendations_df = recommend_documents(
        spark, create_raw_tables(spark, clicks=clicks), top=1
    )
    assert (
        recommendations_df.where("user_id = 'newcomer'").first().document_url == "last"
    )


def test_forecast_uses_history_before_long_gap(spark):
    times = [at(hours=hour) for hour in range(4 * 168)] + [
        at(weeks=40),
        at(days=-738_000),
    ]
    searches = [
        {"id": f"{n}{suffix}", "datetime": t}
        for n, t in enumerate(times)
        for suffix in "ab"
    ]
    predictions = forecast_hourly_searches(
        spark, create_raw_tables(spark, searches=searches)
    ).collect()
    assert [row.forecast for row in predictions] == pytest.approx([2] * 168, rel=0.01)


def test_high_cardinality_feature_gets_one_weight_per_category(spark):
    rows = [(f"route-{i}", i % 2 == 0) for i in range(300)] * 3
    train_df = create_df(spark, rows, "route string, clicked boolean")
    weights_df = fit_weights(train_df, ["route"], "clicked")
    predictions = with_probability(train_df, weights_df).collect()
    assert weights_df.count() == 301
    assert sum(
        row.clicked == (row.probability > 0.5) for row in predictions
    ) >= 0.98 * len(rows)
