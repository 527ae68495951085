"""Recurrent forecaster trained data-parallel on Spark.

Model: one LSTM layer (``units`` cells, sigmoid gates, tanh cell) over the look-back steps,
then one ``tanh`` output unit; MSE loss; RMSprop; inputs are not scaled.  Initialisation
follows the usual defaults: Glorot-uniform input and output weights, orthogonal recurrent
weights, zero biases except a forget-gate bias of 1.

Training uses iterative parameter mixing: in every round, each partition of the training
samples starts from the current weights (shipped with the task), runs a few epochs of
mini-batch RMSprop over its own rows in a seeded shuffled order, and returns its weights and
row count; the driver averages them by row count.  Only model weights travel to the
driver.  Each task holds up to ``rows_per_task`` samples, so the number of tasks grows with the
samples, and a history that fits one task is trained as on a single machine.  A fixed seed
repeats the model exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.session import ship_with_tasks

PARAM_NAMES = ("W", "U", "b", "Wd", "bd")


# --------------------------------------------------------------------------- NumPy model


def init_params(n_in: int, units: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    lim = math.sqrt(6.0 / (n_in + 4 * units))
    W = rng.uniform(-lim, lim, (n_in, 4 * units))
    a = rng.normal(size=(4 * units, units))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    U = q.T.copy()
    b = np.zeros(4 * units)
    b[units:2 * units] = 1.0
    lim_d = math.sqrt(6.0 / (units + 1))
    Wd = rng.uniform(-lim_d, lim_d, (units, 1))
    bd = np.zeros(1)
    return {"W": W, "U": U, "b": b, "Wd": Wd, "bd": bd}


def _sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def forward(p: dict[str, np.ndarray], X: np.ndarray, keep: bool = False):
    """Predictions for ``X[batch, steps, inputs]``; with ``keep`` also the per-step cache."""
    B, T, _ = X.shape
    u = p["U"].shape[0]
    h = np.zeros((B, u))
    c = np.zeros((B, u))
    cache = []
    for t in range(T):
        z = X[:, t, :] @ p["W"] + h @ p["U"] + p["b"]
        i, f = _sigmoid(z[:, :u]), _sigmoid(z[:, u:2 * u])
        g, o = np.tanh(z[:, 2 * u:3 * u]), _sigmoid(z[:, 3 * u:])
        c_prev, h_prev = c, h
        c = f * c + i * g
        tc = np.tanh(c)
        h = o * tc
        if keep:
            cache.append((X[:, t, :], h_prev, c_prev, i, f, g, o, tc))
    y = np.tanh(h @ p["Wd"] + p["bd"])[:, 0]
    return (y, h, cache) if keep else y


def loss_and_grads(p: dict[str, np.ndarray], X: np.ndarray, y: np.ndarray):
    """Mean squared error of a batch and its gradient by back-propagation through time."""
    yhat, h, cache = forward(p, X, keep=True)
    B = X.shape[0]
    u = p["U"].shape[0]
    err = yhat - y
    loss = float(np.mean(err * err))
    dpre = (2.0 * err / B * (1.0 - yhat * yhat))[:, None]
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["Wd"] = h.T @ dpre
    g["bd"] = dpre.sum(axis=0)
    dh = dpre @ p["Wd"].T
    dc = np.zeros((B, u))
    for x_t, h_prev, c_prev, i, f, gg, o, tc in reversed(cache):
        do = dh * tc
        dc = dc + dh * o * (1.0 - tc * tc)
        di, dg, df = dc * gg, dc * i, dc * c_prev
        dz = np.concatenate(
            [di * i * (1 - i), df * f * (1 - f), dg * (1 - gg * gg), do * o * (1 - o)], axis=1
        )
        g["W"] += x_t.T @ dz
        g["U"] += h_prev.T @ dz
        g["b"] += dz.sum(axis=0)
        dh = dz @ p["U"].T
        dc = dc * f
    return loss, g


@dataclass
class RMSprop:
    lr: float = 0.001
    rho: float = 0.9
    eps: float = 1e-7

    def step(self, p, g, ms):
        for k in p:
            ms[k] = self.rho * ms[k] + (1.0 - self.rho) * g[k] * g[k]
            p[k] = p[k] - self.lr * g[k] / (np.sqrt(ms[k]) + self.eps)


def train_epoch(p, ms, X, y, batch_size: int, opt: RMSprop, rng) -> float:
    """One pass of mini-batch RMSprop over ``X, y`` in a shuffled order; returns mean loss."""
    order = rng.permutation(len(y))
    losses = []
    for s in range(0, len(y), batch_size):
        idx = order[s:s + batch_size]
        loss, g = loss_and_grads(p, X[idx], y[idx])
        opt.step(p, g, ms)
        losses.append(loss * len(idx))
    return float(np.sum(losses) / max(len(y), 1))


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    return np.concatenate([arrays[k].ravel() for k in PARAM_NAMES]).astype(np.float64).tobytes()


def unpack(blob: bytes, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    flat = np.frombuffer(blob, dtype=np.float64)
    out, at = {}, 0
    for k in PARAM_NAMES:
        n = like[k].size
        out[k] = flat[at:at + n].reshape(like[k].shape).copy()
        at += n
    return out


def to_tensor(features: pd.Series) -> np.ndarray:
    """``array<array<double>>`` cells -> ``ndarray[samples, steps, inputs]`` (nulls as 0)."""
    X = np.stack([np.stack([np.asarray(step, dtype=np.float64) for step in f]) for f in features])
    return np.nan_to_num(X, nan=0.0)


# --------------------------------------------------------------------------- Spark side


@dataclass
class LSTMForecaster:
    """Estimator: ``fit(samples)`` trains on rows ``(position, features, label)``."""

    units: int = 32
    epochs: int = 50
    batch_size: int = 15
    learning_rate: float = 0.001
    seed: int = 7
    rows_per_task: int = 50_000
    epochs_per_round: int = 5
    history: list = field(default_factory=list)

    def fit(self, samples: DataFrame) -> "LSTMModel":
        rows = samples.select("position", "features", F.col("label").cast("double").alias("label"))
        tasks = max(1, -(-rows.count() // self.rows_per_task))
        train = rows.repartition(tasks, "position").sortWithinPartitions("position").checkpoint()
        first = train.select("features").first()
        if first is None:
            raise ValueError("no training samples")
        steps, n_in = len(first["features"]), len(first["features"][0])
        params = init_params(n_in, self.units, self.seed)
        ms = {k: np.zeros_like(v) for k, v in params.items()}
        template = {k: v.copy() for k, v in params.items()}
        batch_size, seed = self.batch_size, self.seed
        opt = RMSprop(lr=self.learning_rate)
        self.history = []
        for start in range(0, self.epochs, self.epochs_per_round):
            rounds = list(range(start, min(start + self.epochs_per_round, self.epochs)))
            blob_p, blob_m = pack(params), pack(ms)

            def run(batches: Iterator[pd.DataFrame], blob_p=blob_p, blob_m=blob_m, rounds=rounds):
                frames = list(batches)
                pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
                if pdf.empty:
                    return
                pid = TaskContext.get().partitionId()
                p, m = unpack(blob_p, template), unpack(blob_m, template)
                X, y = to_tensor(pdf["features"]), pdf["label"].fillna(0.0).to_numpy(np.float64)
                losses = []
                for epoch in rounds:
                    rng = np.random.default_rng([seed, epoch, pid])
                    losses.append(train_epoch(p, m, X, y, batch_size, opt, rng))
                yield pd.DataFrame({"n": [len(y)], "loss": [losses], "p": [pack(p)], "m": [pack(m)]})

            rows = train.mapInPandas(run, "n long, loss array<double>, p binary, m binary").collect()
            total = sum(r["n"] for r in rows)
            params = _average([unpack(r["p"], template) for r in rows], [r["n"] for r in rows])
            ms = _average([unpack(r["m"], template) for r in rows], [r["n"] for r in rows])
            for j, epoch in enumerate(rounds):
                loss = sum(r["loss"][j] * r["n"] for r in rows) / total
                self.history.append((epoch + 1, total, loss))
        return LSTMModel(params, steps, n_in)


def _average(models: list[dict], weights: list[int]) -> dict:
    total = float(sum(weights))
    return {k: sum(m[k] * (w / total) for m, w in zip(models, weights)) for k in PARAM_NAMES}


@dataclass
class LSTMModel:
    params: dict
    steps: int
    n_in: int

    def transform(self, samples: DataFrame, keep: tuple[str, ...] = ("bucket", "position")) -> DataFrame:
        """Add ``prediction`` to each sample, computed in Arrow batches with the shipped weights."""
        blob, template = pack(self.params), {k: v.copy() for k, v in self.params.items()}
        cols = list(keep) + ["features", "label"]
        out_schema = ", ".join(
            [f"{f.name} {f.dataType.simpleString()}" for f in samples.select(*keep).schema.fields]
            + ["actual double", "prediction double"]
        )

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            p = unpack(blob, template)
            for pdf in batches:
                if pdf.empty:
                    continue
                pred = forward(p, to_tensor(pdf["features"]))
                out = pdf[list(keep)].copy()
                out["actual"] = pdf["label"].astype("float64")
                out["prediction"] = pred
                yield out

        return samples.select(*cols).mapInPandas(run, out_schema)


def train_forecaster(train: DataFrame, units: int = 32, epochs: int = 50, batch_size: int = 15,
                     seed: int = 7) -> "LSTMModel":
    """Fit the LSTM forecaster on training samples ``(position, features, label)``."""
    return LSTMForecaster(units=units, epochs=epochs, batch_size=batch_size, seed=seed).fit(train)


def predict(model: "LSTMModel", samples: DataFrame) -> DataFrame:
    """Actual against predicted label for each sample (``bucket, position, actual, prediction``)."""
    return model.transform(samples)


# --------------------------------------------------------------------------- linear baseline


def flatten_features(samples: DataFrame, column: str = "features") -> DataFrame:
    """Add ``vec``: the look-back steps concatenated into one MLlib vector (JVM side)."""
    from pyspark.ml.functions import array_to_vector

    return samples.withColumn("vec", array_to_vector(F.flatten(column)))


def train_linear_forecaster(train: DataFrame, reg_param: float = 0.0):
    """MLlib least-squares model on the flattened look-back window: a simple, fully JVM baseline."""
    from pyspark.ml.regression import LinearRegression

    lr = LinearRegression(featuresCol="vec", labelCol="label", predictionCol="prediction", regParam=reg_param)
    return lr.fit(flatten_features(train))


def predict_linear(model, samples: DataFrame, keep: tuple[str, ...] = ("bucket", "position")) -> DataFrame:
    """``keep`` columns, ``actual`` and ``prediction`` of a linear forecaster."""
    out = model.transform(flatten_features(samples))
    return out.select(*keep, F.col("label").alias("actual"), "prediction")


ship_with_tasks(__name__)
