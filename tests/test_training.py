"""Training properties: gradients, planted signals, partition independence,
warm starts, saved-model round trips and the job-level accuracy bars."""

import math
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlab.models import metrics, prepare, score, store, train
from cohortlab.models.network import network_from_rows, random_network
from cohortlab.plans import modeling


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = random_network([3, 4, 1], 1, init="normal")
    x = rng.normal(size=(7, 3))
    y = (rng.random(7) > 0.5).astype(float)
    _, grad = net.log_loss_grad(x, y)
    theta = net.flat()
    eps = 1e-6
    for k in range(len(theta)):
        up, down = theta.copy(), theta.copy()
        up[k] += eps
        down[k] -= eps
        numeric = (net.with_flat(up).log_loss_grad(x, y)[0] - net.with_flat(down).log_loss_grad(x, y)[0]) / (2 * eps)
        assert abs(numeric - grad[k]) < 1e-5
    soft = random_network([3, 5], 2, init="normal", hidden="linear", output="softmax")
    labels = rng.integers(0, 5, 7)
    _, g = soft.cross_entropy_grad(x, labels)
    t = soft.flat()
    for k in range(len(t)):
        up, down = t.copy(), t.copy()
        up[k] += eps
        down[k] -= eps
        numeric = (soft.with_flat(up).cross_entropy_grad(x, labels)[0]
                   - soft.with_flat(down).cross_entropy_grad(x, labels)[0]) / (2 * eps)
        assert abs(numeric - g[k]) < 1e-5


def _planted(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.poisson(3.0, size=(n, 4)).astype(float)
    y = ((x[:, 0] + x[:, 1]) > 6).astype(int)
    rows = [(f"k{i}", [float(v) for v in x[i]], int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "user_id string, features array<double>, label int")


def test_planted_signal_is_learned_and_partitioning_does_not_matter(spark):
    df = _planted(spark)
    net = random_network([4, 8, 1], 42, init="glorot")
    blocks = train.training_blocks(df, "user_id", "features", "label")
    net.shift, net.scale = train.feature_scaler(blocks)
    [(fitted, history)] = train.fit_adam(blocks, [net], 150, 0.05)
    assert history.losses[-1] < 0.5 * history.losses[0]
    [(again, _)] = train.fit_adam(train.training_blocks(df.repartition(7), "user_id", "features", "label"),
                                  [net], 150, 0.05)
    assert np.array_equal(fitted.flat(), again.flat())
    split = [train.training_blocks(rows, "user_id", "features", "label", rows_per_block=250)
             for rows in (df, df.repartition(7))]
    split[1].rows = split[1].rows.repartition(2)
    ends = [train.fit_adam(blocks, [net], 15, 0.05)[0][0].flat() for blocks in split]
    assert split[0].count == 3 and np.array_equal(*ends)
    scored = score.score_network(df, fitted, "features", ["user_id", "label"], "user_id string, label int")
    acc = metrics.accuracy(scored.withColumn("p", score.threshold("probability")), "p", "label").first()
    assert acc["accuracy"] > 0.9


def test_saved_model_round_trip_and_folded_export(spark):
    df = _planted(spark, 200)
    blocks = train.training_blocks(df, "user_id", "features", "label")
    net = random_network([4, 5, 1], 9, init="glorot")
    net.shift, net.scale = train.feature_scaler(blocks)
    [(net, _)] = train.fit_adam(blocks, [net], 20, 0.05)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    store.save_model(spark, net, path, {"features": ["a", "b", "c", "d"]})
    loaded = store.load_model(spark, path)
    x = np.array([r["features"] for r in df.collect()])
    assert np.allclose(loaded.predict(x), net.predict(x), atol=1e-12)
    exported = network_from_rows(net.to_rows())
    assert np.max(np.abs(exported.predict(x) - net.predict(x))) < 1e-9
    # a warm start begins at the saved model's loss
    [(_, history)] = train.fit_adam(blocks, [loaded], 1)
    assert math.isclose(train.mean_loss(blocks, [loaded])[0], history.losses[0])


def test_blocks_add_up_in_a_tree(spark):
    df = _planted(spark, 300)
    x = np.array([r["features"] for r in df.collect()])
    blocks = train.training_blocks(df, "user_id", "features", "label", rows_per_block=10)
    sums = [train.block_sum(blocks, lambda x, y: np.array([len(y), *x.sum(axis=0)]), fan_in=fan) for fan in (3, 64)]
    assert blocks.count == 30 and np.allclose(sums, [300, *x.sum(axis=0)])
    mean, spread = train.feature_scaler(blocks)
    assert np.allclose(mean, x.mean(axis=0)) and np.allclose(spread, x.std(axis=0))
    empty = train.training_blocks(df.limit(0), "user_id", "features", "label")
    assert train.accuracies(empty, [random_network([4, 1], 1)]) == [None]
    with pytest.raises(ValueError):
        train.fit_adam(empty, [random_network([4, 1], 1)], 1)


def test_a_training_step_is_one_stage(spark):
    blocks = train.training_blocks(_planted(spark, 300), "user_id", "features", "label", rows_per_block=10)
    net = random_network([4, 3, 1], 1)
    train.mean_loss(blocks, [net])  # the blocks are laid out with the first sum
    context = spark.sparkContext
    context.setJobGroup("one step", "one step")
    train.fit_adam(blocks, [net], 1)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("one step")
              for stage in tracker.getJobInfo(job).stageIds]
    assert len([stage for stage in stages if stage and stage.numCompletedTasks]) == 1


def test_counts_are_held_in_a_byte(spark):
    df = _planted(spark, 50)
    held = train.training_blocks(df, "user_id", "features", "label").rows.first()[1]
    assert held.dtype == np.uint8 and sorted(held.tolist()) == sorted(r["features"] for r in df.collect())
    for values in ([0.5, 1.0], [-1e12, 3.0], [np.nan, 1.0], [np.inf, 0.0], [-300.0, 70000.0]):
        assert np.array_equal(train._narrow(np.array([values])), [values], equal_nan=True)


def test_networks_that_learn_together_learn_as_alone(spark):
    blocks = train.training_blocks(_planted(spark, 200), "user_id", "features", "label", rows_per_block=90)
    nets = [random_network([4, 6, 1], 5, spread=spread) for spread in (1.0, 0.1)]
    assert np.allclose(nets[0].flat() * 0.1, nets[1].flat())
    together = train.fit_adam(blocks, nets, 10, l2=0.01)
    for net, (fitted, history) in zip(nets, together):
        [(alone, own)] = train.fit_adam(blocks, [net], 10, l2=0.01)
        assert np.array_equal(fitted.flat(), alone.flat()) and history.losses == own.losses


def test_single_precision_learns_the_same(spark):
    blocks = train.training_blocks(_planted(spark), "user_id", "features", "label")
    net = random_network([4, 8, 1], 42, init="glorot")
    net.shift, net.scale = train.feature_scaler(blocks)
    [(exact, losses)], [(fitted, found)] = (train.fit_adam(blocks, [net], 50, 0.05, single=single)
                                            for single in (False, True))
    assert fitted.flat().dtype == float and np.allclose(fitted.flat(), exact.flat(), atol=1e-3)
    assert np.allclose(found.losses, losses.losses, rtol=1e-4)
    # a row that is wrong with a probability of 1 - 1e-11 has its full loss and gradient
    net.biases[-1][:] = 25.0
    x, y = np.ones((1, 4)), np.zeros(1)
    for a, b in zip(net.log_loss_grad(x, y), net.with_flat(net.flat().astype(np.float32)).log_loss_grad(x, y)):
        assert np.allclose(a, b, rtol=1e-4, atol=1e-5) and np.any(b)


@pytest.mark.parametrize("per_turn", [3, 50])
def test_minibatch_descent_equals_a_plain_loop(spark, per_turn):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(90, 3)), rng.integers(0, 4, 90)
    batch = [5 if i % 8 == 2 else i % 8 for i in range(90)]  # batch 2 stays empty
    df = spark.createDataFrame([(f"{i:03}", x[i].tolist(), int(y[i]), batch[i]) for i in range(90)],
                               "key string, x array<double>, y int, batch int")
    net = random_network([3, 4], 1, init="zeros", hidden="linear", output="softmax")
    fitted, history = train.fit_minibatch_sgd(df.repartition(5), net, 21, 0.5, n_batches=8, record_every=10,
                                              batches_per_turn=per_turn)
    theta, losses = net.flat(), {}
    for step in range(21):
        rows = [i for i in range(90) if batch[i] == step % 8]
        if rows:
            loss, gradient = net.with_flat(theta).cross_entropy_grad(x[rows], y[rows])
            theta = theta - 0.5 * gradient / len(rows)
            losses[step + 1] = loss / len(rows)
    assert np.allclose(fitted.flat(), theta)
    assert history.steps == [1, 10, 20] and np.allclose(history.losses, [losses[1], losses[10], losses[20]])


def test_scores_of_unusable_vectors_are_null(spark):
    vectors = [[1.0, 2.0], None, [1.0], [1.0, None], [float("nan"), 1.0], [0.5, -1.0], [1.0, 2.0, 3.0]]
    df = spark.createDataFrame([*enumerate(vectors)], "id int, v array<double>").coalesce(1)
    for output, width in (("sigmoid", 1), ("softmax", 3)):
        net = random_network([2, width], 3, output=output)
        scored = score.score_network(df, net, "v", ["id"], "id int", out="p")
        found = {r["id"]: r["p"] for r in scored.collect()}
        for i, vector in enumerate(vectors):
            if i in (0, 5):
                assert np.allclose(found[i], net.predict(np.array([vector]))[0])
            else:
                assert found[i] is None


def test_weight_starts_are_compared_on_the_recipes_own_loss(spark, sf0001):
    rows = {r["start_sd"]: r for r in modeling.weight_start_comparison(spark, sf0001).collect()}
    assert set(rows) == {1.0, 0.1}
    for row in rows.values():
        assert 0 <= row["final_loss"] <= row["start_loss"] + 0.01
        assert row["test_accuracy"] is None or 0 <= row["test_accuracy"] <= 1
    net = network_from_rows([tuple(r) for r in modeling.dense_adam_train(spark, sf0001).collect()])
    train_part, _ = prepare.train_test_split(
        modeling.vectors_of(modeling.retention_table(spark, sf0001)), "user_id", 42, 0.3)
    data = train_part.collect()
    loss, _ = net.log_loss_grad(np.array([r["features"] for r in data]), np.array([r["survival"] for r in data]))
    assert math.isclose(rows[1.0]["final_loss"], loss / len(data), rel_tol=1e-9)


def test_retention_train_job_meets_majority_bar(spark, sf001):
    model_dir = tempfile.mkdtemp(prefix="retention-model-") + "/m"
    predictions = modeling.retention_train(spark, sf001, model_dir)
    rows = predictions.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    majority = max(sum(r["survival"] for r in rows), sum(1 - r["survival"] for r in rows)) / len(rows)
    accuracy = sum(r["prediction"] == r["survival"] for r in rows) / len(rows)
    assert accuracy >= majority - 0.02
    history = modeling.training_loss_history(spark, sf001, model_dir).orderBy("step").collect()
    assert [r["step"] for r in history] == list(range(1, 101))
    assert history[-1]["loss"] <= history[0]["loss"]
    exported = modeling.model_weights_export(spark, sf001, model_dir)
    assert exported.count() == 5561
    net = network_from_rows([tuple(r)[1:] for r in exported.collect()])
    ids = {r["user_id"] for r in rows}
    vectors = modeling.vectors_of(modeling.retention_table(spark, sf001)).where(F.col("user_id").isin(list(ids)))
    rescored = {r["user_id"]: r["probability"] for r in score.score_network(
        vectors, net, "features", ["user_id"], "user_id string").collect()}
    assert all(abs(rescored[r["user_id"]] - r["probability"]) < 1e-9 for r in rows)
    split = {r["user_id"]: r["is_test"] for r in modeling.train_test_split(spark, sf001).collect()}
    assert ids == {u for u, t in split.items() if t}


def test_rescore_resumes_from_saved_parameters(spark, sf001):
    model_dir = tempfile.mkdtemp(prefix="retention-model-") + "/m"
    modeling.retention_train(spark, sf001, model_dir).collect()
    saved = store.load_model(spark, model_dir).flat()
    out = modeling.retention_rescore(spark, sf001, model_dir).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in out)
    assert np.array_equal(store.load_model(spark, model_dir).flat(), saved)
    history = spark.read.parquet(model_dir + "_rescore/history").orderBy("step").collect()
    start = spark.read.parquet(model_dir + "_rescore/start").first()["saved_model_loss"]
    assert len(history) == 300 and math.isclose(history[0]["loss"], start, rel_tol=1e-12)


def test_dense_adam_recipe_does_not_increase_loss(spark, sf001):
    params = modeling.dense_adam_train(spark, sf001)
    assert params.count() == 5561
    history = spark.read.parquet(modeling.default_model_dir(spark, sf001, "dense_adam") + "/history") \
        .orderBy("step").collect()
    assert len(history) == 100 and history[-1]["loss"] <= history[0]["loss"]


def test_softmax_train_beats_uniform_model(spark, sf001):
    model_dir = tempfile.mkdtemp(prefix="softmax-") + "/m"
    out = modeling.softmax_train(spark, sf001, model_dir).collect()
    assert out and all(0 <= r["prediction"] <= 9 for r in out)
    params = spark.read.parquet(model_dir + "/params")
    assert params.count() == 650
    w = np.zeros((64, 10))
    b = np.zeros(10)
    for r in params.collect():
        if r["kind"] == "weight":
            w[r["i"], r["j"]] = r["value"]
        else:
            b[r["j"]] = r["value"]
    emb = modeling._valid_embeddings(spark, sf001)
    train_rows = emb.where(~prepare.test_flag(F.col("vec_id").cast("string"))).collect()
    x = np.array([r["embedding"] for r in train_rows], dtype=float)
    y = np.array([r["label"] for r in train_rows])
    z = x @ w + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    assert -np.log(p[np.arange(len(y)), y]).mean() <= math.log(10)


def test_softmax_minibatch_recipe_is_finite_and_repeatable(spark, sf001):
    a = sorted(tuple(r) for r in modeling.softmax_minibatch_train(spark, sf001).collect())
    b = sorted(tuple(r) for r in modeling.softmax_minibatch_train(spark, sf001).collect())
    assert len(a) == 650 and a == b
    assert all(math.isfinite(r[3]) for r in a)


def test_purchase_train_job_meets_majority_bar(spark, sf001):
    model_dir = tempfile.mkdtemp(prefix="purchase-") + "/m"
    rows = modeling.purchase_train(spark, sf001, model_dir).collect()
    majority = max(sum(r["buy"] for r in rows), sum(1 - r["buy"] for r in rows)) / len(rows)
    accuracy = sum(r["prediction"] == r["buy"] for r in rows) / len(rows)
    assert accuracy >= majority - 0.02
    assert store.load_model(spark, model_dir).meta["vocabulary"] == sorted(
        store.load_model(spark, model_dir).meta["vocabulary"])


def test_models_follow_their_input_tables(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="warehouse-")
    for name in ("game_log", "user_info", "embeddings"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{root}/{name}.parquet")
    trained = []
    fit = modeling.fit_retention
    monkeypatch.setattr(modeling, "fit_retention", lambda *args: trained.append(1) or fit(*args, steps=3))
    first = modeling.training_loss_history(spark, root).collect()
    assert modeling.training_loss_history(spark, root).collect() == first and len(trained) == 1
    users = pq.read_table(f"{root}/user_info.parquet")
    pq.write_table(users.slice(len(users) // 3), f"{root}/user_info.parquet")
    assert modeling.training_loss_history(spark, root).collect() != first and len(trained) == 2
