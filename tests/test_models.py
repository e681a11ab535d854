"""Test the models against reference implementations, holdout periods and synthetic students."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from attemptlake import schema
from attemptlake.models import (
    automation,
    difficulty,
    dropout,
    forecast,
    mastery,
    ratings,
    segments,
    submit_success,
)
from attemptlake.operators.calendar import DayRange
from attemptlake.operators.ordered import SLICE_SECONDS_CONF
from attemptlake.operators.salting import BROADCAST_ROWS_CONF
from attemptlake.queries import models
from attemptlake.queries.common import MODEL_CUTOFF
from attemptlake.session import create_isolated_session
from attemptlake.sources.tables import read_attempts
from tests.support import model
from tests.support.compare import assert_rows
from tests.support.datasets import at, make_attempt, make_df, read, stored, write

CUTOFF = at(MODEL_CUTOFF.isoformat())
BEFORE_CUTOFF = f"created_at < timestamp_ntz '{CUTOFF}'"


def load_graded_submissions(data_dir):
    rows = sorted(read(data_dir, "attempts"), key=lambda row: row["created_at"])
    submits = [row for row in rows if row["attempt_type"] == "submit"]
    return [
        row
        for row in submits
        if row["is_correct"] is not None and row["lis_result_sourcedid"]
    ]


def sides(row):
    return ("user", row["user_id"]), ("block", row["lis_result_sourcedid"])


def day_of(row):
    return row["created_at"].date()


def area_under_curve(y_true: pd.Series, y_score: pd.Series) -> float:
    n_pos = y_true.sum()
    return (
        (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(y_true) - n_pos)
    )


def log_loss(y_true, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def fit_reference_rasch(data_dir):
    pairs = model.group_by_key(load_graded_submissions(data_dir), sides)
    first = {pair: rows[0]["is_correct"] for pair, rows in pairs.items()}
    index = {
        item: i for i, item in enumerate({item for pair in first for item in pair})
    }
    design = np.zeros((len(first), len(index)))
    labels = np.array(list(first.values()), float)
    for row, (user, block) in enumerate(first):
        design[row, [index[user], index[block]]] = 1, -1
    params = np.zeros(len(index))
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design @ params))
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(index))
        params -= np.linalg.solve(hessian, design.T @ (probs - labels) + params)
    counts = abs(design).sum(axis=0)
    correct = labels @ abs(design)
    return {
        item: (counts[i], correct[i], math.exp(params[i])) for item, i in index.items()
    }


def assert_calibrated(result, data_dir):
    expected = fit_reference_rasch(data_dir)
    rows = result.collect()
    assert len(rows) == len(expected)
    for kind, item, *actual in rows:
        response_cnt, correct_cnt, strength = expected[kind, item]
        assert actual == [response_cnt, correct_cnt, pytest.approx(strength, rel=0.006)]


def test_calibration_converges_to_optimum(spark, any_data):
    assert_calibrated(models.calibrate_difficulty(spark, any_data), any_data)


def test_calibration_converges_to_optimum_without_broadcast(spark, awkward_data):
    attempts = read_attempts(
        create_isolated_session(spark, {BROADCAST_ROWS_CONF: "0"}), awkward_data
    )
    salted = difficulty.calibrate_difficulty(attempts)
    assert_calibrated(salted, awkward_data)
    assert_rows(salted, models.calibrate_difficulty(spark, awkward_data).collect())


def compute_reference_elo(data_dir):
    rating = defaultdict(lambda: 1500.0)
    day_cnt = defaultdict(int)
    for submits in model.group_by_key(
        load_graded_submissions(data_dir), day_of
    ).values():
        residuals = defaultdict(list)
        for row in submits:
            user, block = sides(row)
            residual = row["is_correct"] - 1 / (
                1 + 10 ** ((rating[block] - rating[user]) / 400)
            )
            residuals[user].append(residual)
            residuals[block].append(-residual)
        for item, values in residuals.items():
            rating[item] += 32 * mean(values)
            day_cnt[item] += 1
    return [(*item, day_cnt[item], value) for item, value in rating.items()]


def test_ratings_match_reference_elo(spark, any_data):
    assert_rows(
        models.daily_rating_updates(spark, any_data), compute_reference_elo(any_data)
    )


def test_long_history_ratings_match_reference_elo_without_broadcast(
    spark, awkward_data, tmp_path
):
    extra_rows = [
        make_attempt("ann", CUTOFF + timedelta(30 + i), verdict=i > 9)
        for i in range(20)
    ]
    data_dir = write(tmp_path, attempts=read(awkward_data, "attempts") + extra_rows)
    attempts = read_attempts(
        create_isolated_session(spark, {BROADCAST_ROWS_CONF: "0"}), data_dir
    )
    assert_rows(ratings.rate_history(attempts), compute_reference_elo(data_dir))


def test_high_volume_day_is_rated_in_single_pass(spark, monkeypatch):
    original_improved = ratings.improved
    row_counts = []

    def improved_spy(matches, estimates, joiner):
        row_counts.append(matches.count())
        return original_improved(matches, estimates, joiner)

    monkeypatch.setattr(ratings, "improved", improved_spy)
    attempts = spark.range(3 * 60_000).selectExpr(
        "string(id div 3) as user_id",
        "string(id div 3) as lis_result_sourcedid",
        "true as is_correct",
        "'submit' as attempt_type",
        "make_timestamp_ntz(2025, 9, 1 + int(id % 3), 12, 0, 0) as created_at",
    )
    result = ratings.rate_history(attempts).groupBy("kind", "day_cnt", "rating").count()
    delta = 0
    for _ in range(3):
        delta += 32 / (1 + 10 ** (2 * delta / 400))
    assert_rows(
        result, [("user", 3, 1500 + delta, 60_000), ("block", 3, 1500 - delta, 60_000)]
    )
    assert sum(row_counts) == attempts.count()


@pytest.mark.parametrize(("span_ratings", "broadcast_rows"), [(1, 2), (16, 100)])
def test_ratings_carry_forward_over_inactive_days(
    spark, tmp_path, span_ratings, broadcast_rows
):
    rng = random.Random(0)
    active_days = {
        "ann": range(6),
        "bob": [0, 5],
        "cy": [0, 1],
        "dee": [3, 4],
        "sums": [2, 5],
    }
    rows = [
        make_attempt(
            user,
            CUTOFF + timedelta(3 * day, i),
            verdict=rng.random() < 0.6,
            block=block,
        )
        for user, days in active_days.items()
        for day in days
        for i, block in enumerate(rng.choices(["sums", "loops", f"only {user}"], k=3))
    ]
    data_dir = write(tmp_path, attempts=stored(rows))
    attempts = read_attempts(
        create_isolated_session(spark, {BROADCAST_ROWS_CONF: str(broadcast_rows)}),
        data_dir,
    )
    expected = compute_reference_elo(data_dir)
    assert len(expected) > len(active_days)
    assert_rows(ratings.rate_history(attempts, span_ratings), expected)


def test_every_holdout_submit_gets_valid_probability(spark, any_data):
    result = models.predict_submit_success(spark, any_data)
    holdout = [
        row for row in load_graded_submissions(any_data) if row["created_at"] >= CUTOFF
    ]
    assert_rows(
        result.where("p_correct > 0 and p_correct < 1").drop("p_correct"), holdout
    )


def test_submit_predictions_beat_base_rate_on_holdout(spark, medium_data):
    result = models.predict_submit_success(spark, medium_data).toPandas()
    base_rate = mean(
        row["is_correct"]
        for row in load_graded_submissions(medium_data)
        if row["created_at"] < CUTOFF
    )
    assert area_under_curve(result.is_correct, result.p_correct) >= 0.68
    base_loss = log_loss(result.is_correct, base_rate)
    assert log_loss(result.is_correct, result.p_correct) <= 0.95 * base_loss


def test_submit_features_do_not_leak_current_or_future_labels(spark, awkward_data):
    attempts = read_attempts(spark, awkward_data)
    submits = load_graded_submissions(awkward_data)
    as_of = f"timestamp_ntz '{submits[len(submits) * 3 // 4]['created_at']}'"
    perturbed = attempts.where(f"created_at <= {as_of}").withColumn(
        "is_correct", expr(f"if(created_at = {as_of}, not is_correct, is_correct)")
    )
    original = submit_success.submit_features(attempts).where(f"created_at <= {as_of}")
    expected = original.drop("is_correct").collect()
    assert_rows(submit_success.submit_features(perturbed).drop("is_correct"), expected)


def test_dropout_scores_exactly_the_recently_active_users(spark, any_data):
    expected = []
    for user, rows in model.group_by_key(
        read(any_data, "attempts"), lambda row: row["user_id"]
    ).items():
        day_offsets = {(day_of(row) - MODEL_CUTOFF).days for row in rows}
        if recent := day_offsets & set(range(-14, 0)):
            dropped = day_offsets.isdisjoint(range(14))
            expected.append((user, MODEL_CUTOFF + timedelta(max(recent)), dropped))
    result = models.predict_dropout(spark, any_data)
    assert_rows(result.where("p_dropout between 0 and 1").drop("p_dropout"), expected)


def test_dropout_scores_meet_auc_and_calibration_thresholds(spark, large_data):
    result = models.predict_dropout(spark, large_data).toPandas()
    assert area_under_curve(result.dropped, result.p_dropout) >= 0.66
    assert result.p_dropout.mean() == pytest.approx(result.dropped.mean(), abs=0.1)


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (dropout.predict_dropout, "dropped"),
        (forecast.forecast_daily_activity, "actual"),
    ],
)
def test_predictions_ignore_post_cutoff_data(spark, medium_data, predict, outcome):
    attempts = read_attempts(spark, medium_data)
    expected = predict(attempts.where(BEFORE_CUTOFF), MODEL_CUTOFF).drop(outcome)
    assert_rows(predict(attempts, MODEL_CUTOFF).drop(outcome), expected.collect())


def compute_metric(rows_by_day, metric, day_offset):
    users = [
        row["user_id"]
        for row in rows_by_day.get(MODEL_CUTOFF + timedelta(day_offset), [])
    ]
    return len(set(users) if metric == "dau" else users)


def test_every_series_with_history_has_forecasts_and_actuals(spark, any_data):
    attempts = read(any_data, "attempts")
    series = {("all", None): attempts}
    for row in attempts:
        if row["oauth_consumer_key"] is not None:
            series.setdefault(("client", row["oauth_consumer_key"]), []).append(row)
    series = {key: model.group_by_key(rows, day_of) for key, rows in series.items()}
    expected = [
        (
            *key,
            metric,
            MODEL_CUTOFF + timedelta(offset),
            compute_metric(by_day, metric, offset),
        )
        for key, by_day in series.items()
        if any(day < MODEL_CUTOFF for day in by_day)
        for metric in ("dau", "attempts")
        for offset in range(14)
    ]
    result = models.forecast_daily_activity(spark, any_data)
    assert_rows(result.where("forecast between 0 and 1e9").drop("forecast"), expected)


def test_forecast_error_is_within_tolerance_and_no_worse_than_weekday_median(
    spark, large_data
):
    by_day = model.group_by_key(read(large_data, "attempts"), day_of)
    overall = (
        models.forecast_daily_activity(spark, large_data)
        .where("scope = 'all'")
        .collect()
    )
    for metric, rows in model.group_by_key(overall, lambda row: row.metric).items():
        baseline = [
            median(
                compute_metric(by_day, metric, offset % 7 - lag)
                for lag in (7, 14, 21, 28)
            )
            for offset in range(14)
        ]
        error = sum(abs(row.forecast - row.actual) for row in rows)
        assert error <= 0.1 * sum(row.actual for row in rows)
        assert error <= sum(
            abs(baseline[(row.dt - MODEL_CUTOFF).days] - row.actual) for row in rows
        )


def test_every_student_with_a_graded_submit_is_profiled(spark, any_data):
    expected = []
    for user, rows in model.group_by_key(
        read(any_data, "attempts"), lambda row: row["user_id"]
    ).items():
        submits = [row["is_correct"] for row in rows if row["attempt_type"] == "submit"]
        if grades := [grade for grade in submits if grade is not None]:
            shares = 1 - len(submits) / len(rows), sum(grades) / len(grades)
            expected.append((user, len(rows), len(set(map(day_of, rows))), *shares))
    result = models.student_segments(spark, any_data)
    assert_rows(result.where("segment between 0 and 3").drop("segment"), expected)


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_segments_converge_with_low_inertia(spark, request, data):
    result = models.student_segments(spark, request.getfixturevalue(data)).toPandas()
    log_counts = np.log(result[["attempt_cnt", "active_days"]])
    features = np.c_[log_counts, result[["run_share", "correct_share"]]]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert distances[result.index, result.segment].sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("user_cnt", [1, 6])
def test_identical_students_share_a_segment(spark, user_cnt):
    rows = stored(make_attempt(f"u{i}", CUTOFF, verdict=True) for i in range(user_cnt))
    result = segments.student_segments(
        make_df(spark, rows, schema.STORED_ATTEMPT_SCHEMA)
    )
    assert [size for _, size in result.groupBy("segment").count().collect()] == [
        user_cnt
    ]


def blocks_by_user(data_dir):
    past, future = defaultdict(set), defaultdict(set)
    for row in read(data_dir, "attempts"):
        if block := row["lis_result_sourcedid"]:
            (past if row["created_at"] < CUTOFF else future)[row["user_id"]].add(block)
    return dict(past), future


def test_recommends_up_to_five_unattempted_blocks_per_user(spark, any_data):
    past, _ = blocks_by_user(any_data)
    all_blocks = set().union(*past.values())
    result = model.group_by_key(
        models.recommend_blocks(spark, any_data).collect(), lambda row: row[0]
    )
    assert result.keys() <= past.keys()
    for user, attempted in past.items():
        rows = sorted(result.get(user, []))
        count = min(5, len(all_blocks - attempted))
        assert [row.sort_rank for row in rows] == list(range(1, count + 1))
        assert len({row.block_id for row in rows} & (all_blocks - attempted)) == count
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def get_first_attempts(rows):
    """Return each student's first attempt per block as sorted (timestamp, block) pairs."""
    pairs = model.group_by_key(
        [row for row in rows if row["lis_result_sourcedid"]], sides
    )
    paths = defaultdict(list)
    for ((_, user), (_, block)), attempts in pairs.items():
        paths[user].append((min(row["created_at"] for row in attempts), block))
    return {user: sorted(path) for user, path in paths.items()}


def test_top_five_recommendations_match_brute_force_scores(spark, any_data):
    history = [row for row in read(any_data, "attempts") if row["created_at"] < CUTOFF]
    paths = {
        user: [block for _, block in path]
        for user, path in get_first_attempts(history).items()
    }
    successors = defaultdict(Counter)
    for path in paths.values():
        successors[None].update(path)
        for pos, block in enumerate(path):
            successors[block].update(path[pos + 1 : pos + 6])
    expected = []
    for user, path in paths.items():
        weights = {None: 0.01} | {
            block: lag**-0.5 for lag, block in enumerate(path[:-4:-1], 1)
        }
        scores = defaultdict(float)
        for context, weight in weights.items():
            total = successors[context].total()
            for block in successors[context].keys() - path:
                scores[block] = max(
                    scores[block], weight * successors[context][block] / total
                )
        top_scores = sorted(scores.values(), reverse=True)[:5]
        expected += [(user, rank, score) for rank, score in enumerate(top_scores, 1)]
    assert_rows(models.recommend_blocks(spark, any_data).drop("block_id"), expected)


def test_recommendation_hit_rate_meets_threshold(spark, large_data):
    past, future = blocks_by_user(large_data)
    users_with_new_blocks = {
        user for user, attempted in past.items() if future[user] - attempted
    }
    result = models.recommend_blocks(spark, large_data).collect()
    users_with_hits = {
        row.user_id for row in result if row.block_id in future[row.user_id]
    }
    assert len(users_with_hits) >= 0.6 * len(users_with_new_blocks)


def test_skills_are_connected_components_of_nearest_neighbour_blocks(spark, any_data):
    neighbours = defaultdict(Counter)
    for path in get_first_attempts(read(any_data, "attempts")).values():
        for (src_ts, src), (dst_ts, dst) in pairwise(path):
            if dst_ts - src_ts <= timedelta(minutes=30):
                neighbours[src][dst] += 1
                neighbours[dst][src] += 1
    blocks = {row["lis_result_sourcedid"] for row in read(any_data, "attempts")} - {
        None,
        "",
    }
    components = {block: {block} for block in blocks}
    for block, counts in neighbours.items():
        _, nearest = max((count, neighbour) for neighbour, count in counts.items())
        merged = components[block] | components[nearest]
        components |= dict.fromkeys(merged, merged)
    expected = [(block, min(component)) for block, component in components.items()]
    assert_rows(models.block_skills(spark, any_data), expected)


def test_every_graded_submit_is_traced_in_order(spark, any_data):
    trace = models.knowledge_tracing(spark, any_data).collect()
    assert sorted(row.id for row in trace) == sorted(
        row["id"] for row in load_graded_submissions(any_data)
    )
    for rows in model.group_by_key(
        trace, lambda row: (row.user_id, row.skill_id)
    ).values():
        rows.sort(key=lambda row: row.created_at)
        assert [row.opportunity for row in rows] == list(range(1, len(rows) + 1))
        assert all(0 < prob < 1 for row in rows for prob in row[-3:])


def test_mastery_meets_auc_threshold_on_holdout(spark, medium_data):
    train_range = DayRange(last=MODEL_CUTOFF - timedelta(1))
    trace = mastery.trace_mastery(
        read_attempts(spark, medium_data), learn_from=train_range
    )
    holdout = trace.where(f"not {BEFORE_CUTOFF}").toPandas()
    assert area_under_curve(holdout.is_correct, holdout.p_correct) >= 0.68


def test_mastery_distinguishes_learned_from_unlearned_skills(spark):
    rng, rows = random.Random(2), []
    for user in range(120):
        for hour, skill in enumerate("ab"):
            learns_skill = (skill == "a") == (user % 2 == 0)
            for step in range(16):
                ts = CUTOFF + timedelta(hours=hour, minutes=step)
                is_correct = rng.random() < (0.9 if learns_skill and step > 3 else 0.15)
                rows.append(
                    make_attempt(
                        f"u{user}", ts, verdict=is_correct, block=f"{skill}{step % 3}"
                    )
                )
    trace = mastery.trace_mastery(
        make_df(spark, stored(rows), schema.STORED_ATTEMPT_SCHEMA)
    ).toPandas()
    assert (trace.skill_id == trace.block_id.str[0] + "0").all()
    trace["learns"] = (trace.skill_id == "a0") == (
        trace.user_id.str[1:].astype(int) % 2 == 0
    )
    final_mastery = (
        trace[trace.opportunity == 16].groupby("learns").mastery_after.mean()
    )
    assert final_mastery[False] < 0.3 < 0.7 < final_mastery[True]
    assert (trace.mastery_after > trace.mastery_before)[trace.is_correct].all()


@pytest.mark.parametrize(
    "describe", [mastery.trace_mastery, submit_success.submit_features]
)
def test_results_are_invariant_to_time_shift_and_slice_width(
    spark, awkward_data, describe
):
    expected = describe(read_attempts(spark, awkward_data)).drop("created_at").collect()
    attempts = read_attempts(
        create_isolated_session(spark, {SLICE_SECONDS_CONF: "7"}), awkward_data
    )
    shifted = attempts.withColumn(
        "created_at", expr("created_at + interval 30 minutes")
    )
    assert_rows(describe(shifted).drop("created_at"), expected)


def test_mastery_of_a_tagged_skill_carries_over_between_its_blocks(spark, tmp_path):
    edits = [
        ("b1", "old"),
        ("b1", "loops"),
        ("b2", "loops"),
        ("b2", ""),
        ("b2", None),
        (None, "x"),
    ]
    tags = [
        {"tag_id": i, "block_id": b, "skill": skill}
        for i, (b, skill) in enumerate(edits)
    ]
    rows = [
        make_attempt(
            "ann", CUTOFF + timedelta(minutes=25 * i), verdict=i % 3 > 0, block=block
        )
        for i, block in enumerate(["b1", "b2"] * 4 + ["b3"])
    ]
    data_dir = write(tmp_path, attempts=stored(rows), skill_tags=tags)
    *tagged, untagged = sorted(models.tagged_skill_mastery(spark, data_dir).collect())
    assert ({row.skill_id for row in tagged}, untagged.skill_id) == ({"loops"}, "b3")
    assert all(
        prev.mastery_after == curr.mastery_before for prev, curr in pairwise(tagged)
    )


def test_flags_scripted_and_shared_accounts_in_synthetic_data(spark):
    rng = random.Random(4)

    def simulate(
        user, hours_per_day, delay_fn, block_fn, client_fn, types=("run", "submit")
    ):
        for day in range(4):
            for hour in rng.sample(range(24), hours_per_day):
                ts = CUTOFF + timedelta(days=day, hours=hour)
                for step in range(rng.randint(6, 14)):
                    ts += timedelta(seconds=delay_fn())
                    fields = {
                        "block": f"b{block_fn(step)}",
                        "oauth_consumer_key": client_fn(),
                    }
                    yield make_attempt(user, ts, rng.choice(types), **fields)

    def sample_delay():
        return rng.lognormvariate(4, 1)

    def get_block_index(step):
        return step // 4

    rows = [make_attempt("once", CUTOFF)]
    for i in range(60):
        rows += simulate(
            f"u{i}", rng.randint(1, 3), sample_delay, get_block_index, lambda: "school"
        )
    rows += simulate(
        "script", 2, lambda: 2, get_block_index, lambda: "school", types=["submit"]
    )
    rows += simulate(
        "class",
        20,
        sample_delay,
        lambda _: rng.randrange(30),
        lambda: rng.choice("abc"),
    )
    attempts = make_df(spark, stored(rows), schema.STORED_ATTEMPT_SCHEMA)
    scored = automation.score_accounts(attempts)
    flagged = scored.where("verdict != 'personal'").select("user_id", "verdict")
    assert_rows(flagged, [("script", "scripted"), ("class", "shared")])
    days = automation.personal_activity(attempts, scored).orderBy("dt").collect()
    assert [day.dau for day in days] == [61, 60, 60, 60]


def test_scores_all_accounts_and_excludes_only_flagged_from_activity(spark, any_data):
    attempts = read(any_data, "attempts")
    scored = models.detect_automated_accounts(spark, any_data).collect()
    assert sorted(row.user_id for row in scored) == sorted(
        {row["user_id"] for row in attempts}
    )
    assert all(
        0 <= row.shared_score <= 1 and 0 <= row.scripted_score <= 1 for row in scored
    )
    personal_ids = {row.user_id for row in scored if row.verdict == "personal"}
    by_day = model.group_by_key(
        [row for row in attempts if row["user_id"] in personal_ids], day_of
    )
    users_by_day = {
        day: [row["user_id"] for row in rows] for day, rows in by_day.items()
    }
    expected = [(day, len(set(ids)), len(ids)) for day, ids in users_by_day.items()]
    assert_rows(models.personal_activity(spark, any_data), expected)


def test_demo_account_is_flagged_as_shared_and_flag_rate_is_low(spark, large_data):
    scored = models.detect_automated_accounts(spark, large_data).toPandas()
    assert scored.verdict[scored.attempt_cnt.idxmax()] == "shared"
    assert (scored.verdict != "personal").mean() < 0.03
