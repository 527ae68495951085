"""The NumPy LSTM: gradients, determinism and learning a planted signal on Spark."""

from __future__ import annotations

import numpy as np

from marketmood.operators import forecast as fc


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(4, 5, 3))
    y = rng.uniform(-0.5, 0.5, size=4)
    p = fc.init_params(3, 6, seed=1)
    _, g = fc.loss_and_grads(p, X, y)
    eps = 1e-6
    for k in fc.PARAM_NAMES:
        flat = p[k].ravel()
        for idx in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + eps
            up, _ = fc.loss_and_grads(p, X, y)
            flat[idx] = old - eps
            down, _ = fc.loss_and_grads(p, X, y)
            flat[idx] = old
            numeric = (up - down) / (2 * eps)
            assert abs(numeric - g[k].ravel()[idx]) < 1e-6 + 1e-4 * abs(numeric), k


def _samples(spark, n=120, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(scale=0.5, size=(11, 2))
        rows.append((i, x.tolist(), float(np.tanh(x[-1, 0]))))
    return spark.createDataFrame(rows, "position int, features array<array<double>>, label double")


def test_fixed_seed_repeats_and_learns_planted_signal(spark):
    df = _samples(spark)
    train, test = df.filter("position < 100"), df.filter("position >= 100")
    est = fc.LSTMForecaster(units=8, epochs=15, seed=11)
    m1 = est.fit(train)
    m2 = fc.LSTMForecaster(units=8, epochs=15, seed=11).fit(train)
    for k in fc.PARAM_NAMES:
        assert np.array_equal(m1.params[k], m2.params[k])
    pred = m1.transform(test, keep=("position",)).toPandas()
    mae = float(np.mean(np.abs(pred["actual"] - pred["prediction"])))
    baseline = float(np.mean(np.abs(pred["actual"])))
    assert mae < baseline
    assert pred["prediction"].between(-1, 1).all()


def test_partitions_average_to_a_working_model(spark):
    df = _samples(spark, n=200, seed=5)
    train, test = df.filter("position < 170"), df.filter("position >= 170")
    model = fc.LSTMForecaster(units=8, epochs=15, seed=2, rows_per_task=57).fit(train)
    pred = model.transform(test, keep=("position",)).toPandas()
    assert np.isfinite(pred["prediction"]).all()
    assert float(np.mean(np.abs(pred["actual"] - pred["prediction"]))) < float(np.mean(np.abs(pred["actual"])))


def test_linear_baseline_learns_a_linear_signal(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(200):
        x = rng.normal(size=(11, 2))
        rows.append((i, x.tolist(), float(0.3 * x[-1, 0] - 0.2 * x[0, 1])))
    df = spark.createDataFrame(rows, "position int, features array<array<double>>, label double")
    model = fc.train_linear_forecaster(df.filter("position < 150"))
    pred = fc.predict_linear(model, df.filter("position >= 150"), keep=("position",)).toPandas()
    assert float(np.mean(np.abs(pred["actual"] - pred["prediction"]))) < 1e-6
