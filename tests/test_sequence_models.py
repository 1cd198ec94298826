"""Tests for the sparse regression and recurrent network models of the sales sequences."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tabulab.models import recurrent
from tabulab.models.fixed_effects import (
    fit_fixed_effects,
    fit_random_effects,
    variance_ratio,
)
from tabulab.models.lstm import Lstm
from tabulab.models.recurrent import fit_recurrent
from tabulab.runtime import stage
from tests.support import from_pandas, run_reference_sql, to_pandas

SEQUENCE_KEYS = ["shop_id", "item_id", "anchor"]


def expected_sequences(folder):
    """Return each encoded sequence's label and total units, and the last two vector slots at each step."""
    slots = run_reference_sql(folder, "sales_sequence_vectors").query(
        "slot >= vector_size - 2"
    )
    values = slots.pivot(
        index=SEQUENCE_KEYS, columns=["slot", "step"], values="slot_value"
    ).sort_index(axis=1)
    steps = run_reference_sql(folder, "sales_sequence_windows").groupby(SEQUENCE_KEYS)
    rows = steps.agg({"label": "first", "units": "sum"}).loc[values.index]
    return rows.reset_index(), values.fillna(0).to_numpy()


def least_squares_rmse(pdf, x, categorical_cols, y):
    design = np.hstack(
        [x, *(pd.get_dummies(pdf[name], dtype=float) for name in categorical_cols)]
    )
    return np.sqrt(np.mean((design @ np.linalg.lstsq(design, y)[0] - y) ** 2))


def test_fixed_effects_match_least_squares_with_collinear_features(
    spark, many_ranges, no_broadcast
):
    rng = np.random.default_rng(0)
    item = np.maximum(rng.integers(-30, 60, 600), 0)
    # The last shop shares no items with the others, and price is fully determined by the item.
    pdf = pd.DataFrame(
        {"item": item, "shop": np.where(item > 50, 9, rng.integers(0, 4, 600))}
    )
    pdf = pdf.assign(x=rng.normal(size=600), price=np.sqrt(item), zero=0.0)
    pdf["label"] = 2 * pdf.x + np.sin(item) + pdf.shop + rng.normal(size=600)
    df = from_pandas(spark, pdf)
    feature_cols = ["x", "price", "zero"]
    model = fit_fixed_effects(df, feature_cols, "shop", "item")
    rmse = (
        model.transform(df)
        .selectExpr("sqrt(avg(pow(label - prediction, 2)))")
        .first()[0]
    )
    assert rmse == approx(
        least_squares_rmse(pdf, pdf[feature_cols], ["shop", "item"], pdf.label)
    )
    unseen_row = model.transform(
        from_pandas(spark, pdf[:1] * 0 - [1, 1, 0, 0, 0, 0])
    ).first()
    assert unseen_row.prediction == approx(model.linear.intercept)
    assert fit_fixed_effects(df.limit(0), feature_cols, "shop", "item") is None


def generate_noisy_items(n_items, n_rows):
    """Return synthetic rows and the true item effects. The noise has four times the variance of the effects."""
    rng = np.random.default_rng(1)
    effects = rng.normal(size=n_items)
    item = rng.integers(0, n_items, n_rows)
    pdf = pd.DataFrame(
        {"item": item, "shop": rng.integers(0, 3, n_rows), "x": rng.normal(size=n_rows)}
    )
    return (
        pdf.assign(
            label=5 + pdf.x + pdf.shop + effects[item] + rng.normal(0, 2, n_rows)
        ),
        effects,
    )


@pytest.mark.parametrize("penalty", [3.0, np.inf])
def test_penalised_effects_match_dense_ridge(spark, penalty):
    pdf, _ = generate_noisy_items(40, 200)
    item_dummies = pd.get_dummies(pdf["item"], dtype=float) / np.sqrt(penalty)
    design = np.hstack(
        [pdf[["x"]], pd.get_dummies(pdf.shop, dtype=float), item_dummies]
    )
    is_penalised = np.arange(design.shape[1]) >= 4
    expected = design @ np.linalg.solve(
        design.T @ design + np.diag(is_penalised), design.T @ pdf.label
    )
    df = from_pandas(spark, pdf.reset_index())
    model = fit_fixed_effects(df, ["x"], "shop", "item", penalty)
    assert to_pandas(model.transform(df), "index").prediction.to_numpy() == approx(
        expected
    )


def test_variance_ratio_known_values(spark):
    def compute_ratio(items, labels):
        pdf = pd.DataFrame({"item": items, "label": labels, "prediction": 0.0})
        return variance_ratio(from_pandas(spark, pdf), "item")

    # The mean squares are 2 within items and 16 between them, so the item effect variance is (16 - 2) / 2.
    assert compute_ratio([0, 0, 1, 1], [1.0, 3, 5, 7]) == approx(2 / 7)
    assert (
        compute_ratio([0, 0, 1, 1], [1.0, 3, 1, 3])
        == compute_ratio([0, 1], [1.0, 3])
        == compute_ratio([0, 0], [1.0, 3])
        == np.inf
    )


def test_random_effects_approach_optimal_mse(spark):
    pdf, true_effects = generate_noisy_items(1000, 3000)
    model = fit_random_effects(from_pandas(spark, pdf), ["x"], "shop", "item")
    estimates = to_pandas(model.effects["item"], "item")
    optimal_mse = np.mean(4 / (4 + pdf["item"].value_counts()))
    assert np.mean((estimates.weight - true_effects[estimates["item"]]) ** 2) == approx(
        optimal_mse, rel=0.15
    )


def test_lstm_matches_reference_forward_pass_and_numerical_gradient():
    rng = np.random.default_rng(1)
    layer = Lstm(width=6, units=3)
    slots = np.stack([rng.integers(0, 3, (5, 4)), rng.integers(3, 6, (5, 4))], axis=2)
    weights = layer.initial(0)
    values = rng.normal(size=slots.shape)
    embeddings = rng.normal(size=(5, 12))
    labels = rng.normal(size=5)

    kernel = weights[:-4].reshape(10, 12)
    hidden = np.zeros(3)
    cell = np.zeros(3)
    for indices, inputs in zip(slots[0], values[0]):
        preactivations = (
            inputs @ kernel[indices] + embeddings[0] + hidden @ kernel[6:9] + kernel[9]
        ).reshape(4, 3)
        input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-preactivations[:3]))
        cell = forget_gate * cell + input_gate * np.tanh(preactivations[3])
        hidden = output_gate * np.tanh(cell)
    assert layer.predict(weights, slots, values, embeddings)[0] == approx(
        hidden @ weights[-4:-1] + weights[-1]
    )

    d_weights = rng.normal(size=weights.shape)
    d_embeddings = rng.normal(size=embeddings.shape)
    loss_plus, loss_minus = (
        np.mean(
            (
                layer.predict(
                    weights + eps * d_weights,
                    slots,
                    values,
                    embeddings + eps * d_embeddings,
                )
                - labels
            )
            ** 2
        )
        for eps in (1e-6, -1e-6)
    )
    weight_grad, embedding_grad = layer.gradients(
        weights, slots, values, embeddings, labels
    )
    assert weight_grad @ d_weights + np.sum(embedding_grad * d_embeddings) == approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-6
    )


def test_level_embeddings_train_per_shard_and_phases_share_one_network(spark):
    sequences = spark.range(6000).selectExpr(
        "id % 30 AS level",
        "int(id % 30 DIV 10) AS phase",
        "double(id % 2) AS label",
        "array(array(0), array(1)) AS slots",
        "array(array(1D), array(1D)) AS values",
    )
    network = fit_recurrent(
        sequences, Lstm(2, 4), [0, 0, 1, 1], rate=0.02, batch_rows=16, shard_rows=1500
    )
    actual = to_pandas(network.transform(sequences.distinct()), "level")
    assert actual.prediction[:20].tolist() == approx(
        actual.label[:20].tolist(), abs=0.3
    )
    assert actual.prediction[20:].std() < 1e-6


def test_each_epoch_checkpoints_shards_as_binary(spark, monkeypatch):
    staged_schemas = []
    monkeypatch.setattr(
        recurrent,
        "stage",
        lambda df: staged_schemas.append(dict(df.dtypes)) or stage(df),
    )
    sequences = spark.range(200).selectExpr(
        "id % 2 AS level",
        "0 AS phase",
        "array(array(0)) AS slots",
        "array(array(1D)) AS values",
        "double(id % 2) AS label",
    )
    network = fit_recurrent(sequences, Lstm(1, 4), [0, 0], rate=0.02, batch_rows=4)
    assert [schema["rows"] for schema in staged_schemas if "rows" in schema] == [
        "binary"
    ] * 2
    assert (
        network.transform(sequences)
        .selectExpr("max(abs(prediction - label))")
        .first()[0]
        < 0.5
    )
