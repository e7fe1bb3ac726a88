"""Machine-learning jobs: quality laws, exact metrics and feature equivalence."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from eventide.plans import ml, online_clicks, recommend
from eventide.plans.inputs import load
from eventide.sources.sinks import staged
from tests.conftest import sf_dir


def _auc(y, p):
    d = pd.DataFrame({"y": y, "p": p})
    r = d.p.rank()
    pos, neg = (d.y == 1).sum(), (d.y == 0).sum()
    return (r[d.y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_kmeans_laws(spark):
    base = sf_dir("0.01")
    got = ml.impression_kmeans(spark, base).toPandas()
    imp = pd.read_parquet(f"{base}/ad_impressions.parquet").dropna(subset=["c14", "c17", "c19", "c21"])
    m = imp.merge(got, on="impression_id")
    x = m[["c14", "c17", "c19", "c21"]].to_numpy(float)
    centres = {c: x[m.cluster.to_numpy() == c].mean(axis=0) for c in sorted(m.cluster.unique())}
    own = np.array([np.linalg.norm(row - centres[c]) for row, c in zip(x, m.cluster)])
    assert np.allclose(own, m.distance, rtol=1e-6)
    for c in centres.values():
        assert (own <= np.linalg.norm(x - c, axis=1) * (1 + 1e-6) + 1e-9).all()
    assert (own**2).sum() <= ((x - x.mean(axis=0)) ** 2).sum()


def test_als_beats_mean(spark):
    base = sf_dir("0.01")
    got = ml.als_rating_prediction(spark, base).toPandas()
    split = recommend.rating_split(load(spark, base, "ratings").where("score IS NOT NULL")).toPandas()
    mean = split[split.split == "train"].score.mean()
    assert np.isfinite(got.prediction).all()
    rmse = np.sqrt(((got.prediction - got.score) ** 2).mean())
    base_rmse = np.sqrt(((mean - got.score) ** 2).mean())
    assert rmse <= base_rmse


def test_split_is_stable_and_near_one_fifth(spark):
    base = sf_dir("0.1")
    a = recommend.rating_train_test_split(spark, base)
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.2) <= 0.01
    b = recommend.rating_train_test_split(spark, base)
    assert a.exceptAll(b).count() == 0


def test_click_models_rank_clicks(spark):
    base = sf_dir("0.1")
    for job in (ml.gbdt_click_classifier, ml.click_logistic_regression):
        got = job(spark, base).toPandas()
        assert got.probability.between(0, 1).all()
        assert (got.prediction == (got.probability >= 0.5).astype(int)).all()
        assert _auc(got.click, got.probability) >= 0.62


def test_online_prediction_quality(spark):
    got = online_clicks.online_click_prediction(spark, sf_dir("0.01")).toPandas()
    assert (got.dt >= online_clicks.ONLINE_START_HOUR).all()
    assert _auc(got.click, got.probability) >= 0.62


def test_scored_metrics_follow_predictions(spark):
    scored = staged(online_clicks.online_click_prediction(spark, sf_dir("0.01")), "scores")
    got = ml.scored_metrics_by_day(scored).toPandas()
    p = scored.toPandas()
    p["day"] = p.dt.str[:6]
    for day, g in p.groupby("day"):
        row = got[(got.scope == "day") & (got.day == day)].iloc[0]
        assert row.rows == len(g)
        assert row.tp == ((g.prediction == 1) & (g.click == 1)).sum()
        if g.click.nunique() == 2:
            assert abs(row.auc - _auc(g.click, g.probability)) < 1e-9
        cum = p[p.day <= day]
        crow = got[(got.scope == "cumulative") & (got.day == day)].iloc[0]
        assert crow.rows == len(cum)


def test_feature_slots_carry_the_hasher_values(spark):
    imp = load(spark, sf_dir("0.01"), "ad_impressions").limit(200)
    model = ml.ClickFeatures.fit(imp)
    slots = model.with_scaled(imp).withColumn("s", model.slots()).select("impression_id", "s")
    vecs = model.vectors(imp).select("impression_id", vector_to_array("features").alias("v"))
    got = {r.impression_id: sorted(round(e.v, 9) for e in r.s if e.v != 0) for r in slots.collect()}
    for r in vecs.collect():
        dense = np.array(r.v)
        want = sorted(round(float(x), 9) for x in dense[np.flatnonzero(dense)])
        mine = got[r.impression_id]
        if len(mine) == len(want):
            assert mine == want
        else:
            # A collision in one hash but not the other merges two values.
            assert abs(sum(mine) - sum(want)) < 1e-6


def test_scaling_matches_pandas(spark):
    base = sf_dir("0.01")
    got = ml.click_feature_scaling(spark, base).toPandas().set_index("impression_id")
    imp = pd.read_parquet(f"{base}/ad_impressions.parquet").set_index("impression_id")
    for c in ml.NUMERIC:
        v = imp[c].astype(float)
        want = (v - v.mean()) / v.std(ddof=1)
        assert np.allclose(got[f"{c}_scaled"].astype(float), want.loc[got.index], equal_nan=True)
    assert all(list(s) == sorted(set(s)) and all(0 <= i < ml.SLOTS for i in s) for s in got.slot_indices)


def test_ftrl_click_scoring_quality(spark):
    got = online_clicks.ftrl_click_scoring(spark, sf_dir("0.1")).toPandas()
    assert (got.impression_id % 2 == 0).all() and got.impression_id.is_unique and len(got) > 5000
    assert _auc(got.click, got.probability) >= 0.68


@pytest.fixture(scope="module")
def small_stream(spark):
    """Impressions around the stream's start, as one batch part and a few hours."""
    return load(spark, sf_dir("0.1"), "ad_impressions").where("dt >= '24030600' and dt < '24030812'")


def test_clicks_only_change_later_hours(spark, small_stream):
    """Turned clicks of training rows leave their own and earlier hours as they were; those of scored rows change nothing."""
    odd, hour = F.col("impression_id") % 2 == 1, "24030806"
    run = lambda df: {r.impression_id: (r.dt, r.probability) for r in online_clicks.learn_and_score(df, odd, ~odd).collect()}
    turned = lambda where: small_stream.withColumn("click", F.when(where, 1 - F.col("click")).otherwise(F.col("click")))
    plain = run(small_stream)
    assert run(turned(~odd & (F.col("dt") >= online_clicks.ONLINE_START_HOUR))) == plain
    after = run(turned(odd & (F.col("dt") == hour)))
    changed = {dt for i, (dt, p) in after.items() if p != plain[i][1]}
    assert changed and min(changed) > hour


def test_scores_equal_a_plain_replay(spark, small_stream):
    """The written models give the same scores as one learner that goes from hour to hour."""
    odd = F.col("impression_id") % 2 == 1
    batch, stream = online_clicks.batch_and_stream(small_stream, online_clicks.ONLINE_START_HOUR)
    models, versions = online_clicks.hourly_models(batch, stream.where(odd))
    got = {r.impression_id: r.probability for r in online_clicks.scores(stream.where(~odd), models, versions).collect()}
    state, rows = online_clicks.starting_state(batch), stream.orderBy("dt", "impression_id").collect()
    margin = lambda v, w: sum(x * w[i] for i, x in zip(v.indices, v.values)) + w[online_clicks.SLOTS]
    for hour in sorted({r.dt for r in rows}):
        weights, own = state.weights(), [r for r in rows if r.dt == hour]
        for r in own:
            if r.impression_id % 2 == 0:
                assert got.pop(r.impression_id) == pytest.approx(1 / (1 + np.exp(-margin(r.features, weights))), abs=1e-9)
        train = [r for r in own if r.impression_id % 2]
        for at in range(0, len(train), online_clicks.STEP):
            part = train[at : at + online_clicks.STEP]
            vectors = pa.array([{"indices": r.features.indices, "values": r.features.values} for r in part])
            state.learn(online_clicks.Features.of(vectors), np.array([r.click for r in part]))
    assert not got


def test_ftrl_learns_made_up_clicks():
    """Made-up impressions: slot 1 means a click, slot 2 means none."""
    state = online_clicks.Ftrl(np.zeros(online_clicks.SIZE), np.zeros(online_clicks.SIZE))
    vectors = pa.array([{"indices": [1 + i % 2], "values": [1.0]} for i in range(200)])
    for _ in range(5):
        state.learn(online_clicks.Features.of(vectors), np.arange(200) % 2 == 0)
    assert state.weights()[1] > 0 > state.weights()[2]


def test_online_scoring_without_impressions(spark, small_stream):
    none = small_stream.limit(0)
    assert online_clicks.learn_and_score(none, F.lit(True), F.lit(True)).count() == 0
