"""Click model: labels against a hand check, and held-out accuracy on built rows with
a planted signal (including rows with missing values)."""

from __future__ import annotations

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bidscope.operators import model as M

COLS = ("sessionid string, requestmode int, iseffective int, adspacetype int, appid string, "
        "adplatformproviderid int, client int, devicetype int, networkmannername string, "
        "ispname string, provincename string, cityname string")


def test_labels_join_clicks_by_session(spark):
    rows = [("s1", 2, 1, 1, "a", 1, 1, 1, "4G", "x", "p", "c"),
            ("s1", 3, 1, 1, "a", 1, 1, 1, "4G", "x", "p", "c"),
            ("s1", 3, 1, 1, "a", 1, 1, 1, "4G", "x", "p", "c"),
            ("s2", 2, 1, None, None, None, None, None, None, None, None, None),
            ("s3", 2, 0, 1, "a", 1, 1, 1, "4G", "x", "p", "c"),
            ("s2", 3, 0, 1, "a", 1, 1, 1, "4G", "x", "p", "c")]
    labels = {r.sessionid: r.clicked for r in M.click_training_rows(spark.createDataFrame(rows, COLS)).collect()}
    assert labels == {"s1": 1.0, "s2": 0.0}


def test_held_out_accuracy_on_planted_signal(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        slot = rnd.randrange(10)
        app = f"app{rnd.randrange(30)}" if rnd.random() > 0.05 else None
        clicked = rnd.random() < (0.7 if slot == 5 else 0.05)
        base = (slot if rnd.random() > 0.02 else None, app, 100000 + rnd.randrange(5), rnd.randrange(4),
                rnd.randrange(3), rnd.choice(["WIFI", "4G", None]), rnd.choice(["移动", "联通"]),
                f"p{rnd.randrange(5)}", f"c{rnd.randrange(9)}")
        rows.append((f"s{i}", 2, 1) + base)
        if clicked:
            rows.append((f"s{i}", 3, 1) + base)
    labelled = M.click_training_rows(spark.createDataFrame(rows, COLS))
    train, test = labelled.randomSplit([0.75, 0.25], seed=11)
    scored = M.score_clicks(M.fit_click_model(train), test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="click_probability", labelCol="clicked") \
        .evaluate(scored)
    # Only the slot carries signal, so the best possible AUC here is about 0.79.
    assert auc > 0.72
    by_slot = {r.adspacetype: r.p for r in scored.groupBy("adspacetype")
               .agg(F.avg("click_probability").alias("p")).collect()}
    assert by_slot["5"] > 3 * max(v for k, v in by_slot.items() if k not in ("5", None))


def test_scores_come_from_other_sessions(spark):
    rnd = random.Random(3)
    # No feature tells of clicks here, so honest scores stay near the base rate.
    rows = [(f"s{i}", 0.0 if rnd.random() > 0.1 else 1.0, *(f"v{rnd.randrange(200)}" for _ in M.CATEGORICAL))
            for i in range(2000)]
    rows += [(None, 0.0, *([None] * len(M.CATEGORICAL)))] * 3
    schema = "sessionid string, clicked double, " + ", ".join(f"{c} string" for c in M.CATEGORICAL)
    labelled = spark.createDataFrame(rows, schema)
    got = M.cross_scored_clicks(labelled, fit_rows=1500).collect()
    assert len(got) == len(rows)
    rate = sum(r.clicked for r in got) / len(got)
    loss = lambda p, y: -math.log(p if y else 1 - p)
    assert sum(loss(r.click_probability, r.clicked) for r in got) <= 1.02 * sum(loss(rate, r.clicked) for r in got)
    one = M.cross_scored_clicks(labelled.limit(1)).collect()
    assert [r.click_probability for r in one] == [None]
    assert M.cross_scored_clicks(labelled.limit(0)).collect() == []
