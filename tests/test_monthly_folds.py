"""Monthly models are fitted at the same time and come in order."""

import datetime as dt
from threading import Barrier

from revrisk.plans import experiments


def test_months_are_fitted_at_the_same_time(spark, monkeypatch):
    months = [dt.date(2018, m, 1) for m in range(1, 5)]
    rows = [(dt.datetime(2017, 12, 1) + dt.timedelta(days=10 * i), 1 + i % 5, i % 2) for i in range(15)]
    features = spark.createDataFrame(rows, "order_purchase_timestamp timestamp_ntz, review_score bigint, target int")
    # A fit ends only once another one has begun.
    both = Barrier(2, timeout=60)
    monkeypatch.setattr(experiments, "fit_model", lambda rows, kind: both.wait() >= 0 and rows.where("split = 'train'").count())
    folds = list(experiments.monthly_folds(features, months))
    assert [f.month for f in folds] == months
    assert [f.model for f in folds] == [f.n_train for f in folds] == [4, 7, 9, 13]
