"""Model jobs: feature vectors, scoring with saved parameters, metrics, and
training of the retention, purchase and softmax classifiers.

Each ``(spark, root)`` function reads the warehouse tables and returns a
DataFrame. Training jobs save their model (parameters, input definition,
loss history and metrics) in a model folder; without an explicit folder, one
under ``spark.checkpoint.dir`` for the warehouse's present files is used, so later
jobs find the model the training job saved, also in a new session.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.catalog import FEATURE_NAMES
from cohortlab.functions.columns import user_key
from cohortlab.models import metrics, prepare, score, store, train
from cohortlab.models.network import Network, random_network
from cohortlab.operators import purchase as pur
from cohortlab.operators.events import behavior_events
from cohortlab.operators.small import join_many_to_one
from cohortlab.plans import retention as ret
from cohortlab.session import shared_dir
from cohortlab.sources import fs, tables

COHORT_FIRST = dt.date(2017, 3, 1)
COHORT_LAST = dt.date(2017, 3, 10)
RESCORE_DAY = dt.date(2017, 3, 11)
FORECAST_FIRST = dt.date(2017, 3, 12)
FORECAST_LAST = dt.date(2017, 3, 28)
SEED = 42
TEST_SHARE = 0.3
HIDDEN = [40, 40, 40, 40]
EMBEDDING_DIM = 64
N_CLASSES = 10


#: The tables that models are trained on.
MODEL_INPUTS = ("game_log", "user_info", "embeddings")


def default_model_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where a model and its metrics lie by default: a folder for the input
    tables as they are now. Once their files change, models are trained anew.

    Spark adds a folder of each application's own to the configured one; models
    stay outside it and outlive the session."""
    marks = [mark for table in MODEL_INPUTS for mark in fs.file_marks(spark, f"{root.rstrip('/')}/{table}.parquet")]
    tag = hashlib.sha1("\n".join([root.rstrip("/"), *marks]).encode()).hexdigest()[:12]
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return "/".join([base.rstrip("/"), "models", tag, name])


def _once(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder for all later uses."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---- inputs ------------------------------------------------------------------

def retention_table(spark: SparkSession, root: str, first: dt.date = COHORT_FIRST,
                    last: dt.date = COHORT_LAST) -> DataFrame:
    return ret.retention_dataset(tables.game_log(spark, root), tables.user_info(spark, root),
                                 first, last)


def vectors_of(dataset: DataFrame, feature_names=FEATURE_NAMES, label: str = "survival") -> DataFrame:
    return dataset.select("user_id", prepare.feature_vector(feature_names).alias("features"),
                          F.col(label).cast("int").alias(label))


def retention_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One fixed-order feature vector per account beside its id and label."""
    return vectors_of(retention_table(spark, root))


def train_test_split(spark: SparkSession, root: str, seed: int = SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """Training or test part of every account of the retention table."""
    return prepare.assign_split(retention_table(spark, root), "user_id", seed, test_share)


def _valid_embeddings(spark: SparkSession, root: str) -> DataFrame:
    emb = tables.embeddings(spark, root)
    return emb.where(prepare.valid_vector("embedding", EMBEDDING_DIM)
                     & F.col("label").between(0, N_CLASSES - 1))


def minibatch_assign(spark: SparkSession, root: str, batch_size: int = 100,
                     seed: int = SEED) -> DataFrame:
    """Shuffled batches of about one hundred labeled vectors."""
    emb = tables.embeddings(spark, root)
    n = emb.count()
    return prepare.assign_batches(emb.select("vec_id"), "vec_id", n, batch_size, seed)


def one_hot_labels(spark: SparkSession, root: str) -> DataFrame:
    """Ten-way indicator vectors of the class labels."""
    emb = tables.embeddings(spark, root)
    return emb.select("vec_id", prepare.one_hot("label", N_CLASSES).alias("one_hot"))


# ---- scoring with the saved parameter table ---------------------------------

def _softmax_params(spark: SparkSession, root: str) -> tuple[np.ndarray, np.ndarray]:
    net = score.load_network(tables.saved_weights(spark, root), "embedding_softmax",
                             output="softmax")
    return net.weights[0], net.biases[0]


def linear_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each vector times the saved softmax weight matrix, plus the bias."""
    w, b = _softmax_params(spark, root)
    emb = tables.embeddings(spark, root)
    return emb.select("vec_id", score.linear_scores("embedding", w, b).alias("scores"))


def softmax_scores(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of the saved softmax model."""
    return score.with_softmax(linear_scores(spark, root), "scores", "probabilities").select(
        "vec_id", "probabilities")


def _softmax_scored(spark: SparkSession, root: str) -> DataFrame:
    w, b = _softmax_params(spark, root)
    emb = tables.embeddings(spark, root)
    scores = emb.select("vec_id", "label", score.linear_scores("embedding", w, b).alias("scores"))
    return score.with_softmax(scores, "scores", "probabilities").select(
        "vec_id", "label", "probabilities")


def argmax_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Most probable class under the saved softmax model (lowest index on ties)."""
    scored = _softmax_scored(spark, root)
    return scored.select("vec_id", score.argmax("probabilities").alias("prediction"), "label")


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy of the saved softmax model."""
    return metrics.cross_entropy(_softmax_scored(spark, root), "probabilities", "label", N_CLASSES)


def _mlp_scored(spark: SparkSession, root: str, network: Network | None = None) -> DataFrame:
    if network is None:
        network = score.load_network(tables.saved_weights(spark, root), "retention_mlp")
    vectors = vectors_of(retention_table(spark, root))
    scored = score.score_network(vectors, network, "features", ["user_id", "survival"],
                                 "user_id string, survival int")
    return scored.select("user_id", "probability",
                         score.threshold("probability", 0.5).alias("prediction"), "survival")


def mlp_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every account of the retention table scored by the saved network."""
    return _mlp_scored(spark, root)


def threshold_predictions(spark: SparkSession, root: str,
                          thresholds: tuple[float, ...] = (0.3, 0.5, 0.7)) -> DataFrame:
    """Class decisions of the saved network at several thresholds."""
    scored = _mlp_scored(spark, root)
    cuts = F.array(*[F.lit(float(t)) for t in thresholds])
    return (scored.select("user_id", "probability", F.explode(cuts).alias("threshold"))
                  .select("user_id", "threshold",
                          (F.col("probability") > F.col("threshold")).cast("int").alias("prediction")))


def binary_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean clipped log loss of the saved network over the retention table."""
    return metrics.binary_log_loss(_mlp_scored(spark, root), "probability", "survival")


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct decisions of each saved model on its labeled table."""
    retention = metrics.accuracy(_mlp_scored(spark, root), "prediction", "survival")
    softmax = metrics.accuracy(argmax_predictions(spark, root), "prediction", "label")
    return (retention.select(F.lit("retention_mlp").alias("model_name"), "*")
            .unionByName(softmax.select(F.lit("embedding_softmax").alias("model_name"), "*")))


# ---- retention network -----------------------------------------------------

def _blocks(vectors: DataFrame, label: str) -> train.Blocks:
    return train.training_blocks(vectors, "user_id", "features", label)


def fit_retention(spark: SparkSession, dataset: DataFrame, model_dir: str, steps: int = 100,
                  seed: int = SEED, test_share: float = TEST_SHARE,
                  learning_rate: float = 0.01) -> DataFrame:
    """Split, standardize, train the 14-40-40-40-40-1 sigmoid network with
    full-batch Adam, save it with its feature order, loss history and test
    metrics, and return the test part's predictions."""
    vectors = _once(vectors_of(dataset))
    train_part, test_part = prepare.train_test_split(vectors, "user_id", seed, test_share)
    blocks = _blocks(train_part, "survival")
    shift, scale = train.feature_scaler(blocks)
    net = random_network([len(FEATURE_NAMES), *HIDDEN, 1], seed, init="glorot")
    net.shift, net.scale = shift, scale
    [(net, history)] = train.fit_adam(blocks, [net], steps, learning_rate, single=True)
    store.save_model(spark, net, model_dir, {"model_name": "retention_mlp",
                                             "features": list(FEATURE_NAMES), "seed": seed})
    store.save_table(history.to_df(spark), model_dir, "history")
    store.save_table(spark.createDataFrame([("retention_mlp", *r) for r in net.to_rows()],
                                           "model_name string, " + store.PARAM_SCHEMA),
                     model_dir, "export")
    predictions = _predict(test_part, net, "survival")
    _save_metrics(predictions, "survival", model_dir)
    return predictions


def _predict(vectors: DataFrame, net: Network, label: str) -> DataFrame:
    scored = score.score_network(vectors, net, "features", ["user_id", label],
                                 f"user_id string, {label} int")
    return scored.select("user_id", "probability",
                         score.threshold("probability", 0.5).alias("prediction"), label)


def _save_metrics(predictions: DataFrame, label: str, model_dir: str) -> None:
    own = F.when(F.col(label) == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    store.save_table(metrics.held_out_report(predictions, "prediction", label, own), model_dir, "metrics")


def _check_features(net: Network) -> None:
    if net.meta.get("features") != list(FEATURE_NAMES):
        raise ValueError("saved model's feature order differs from the retention features")


def ensure_retention_model(spark: SparkSession, root: str, model_dir: str | None = None) -> str:
    model_dir = model_dir or default_model_dir(spark, root, "retention_mlp")
    if not store.model_exists(spark, model_dir):
        fit_retention(spark, retention_table(spark, root), model_dir)
    return model_dir


def retention_train(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the retention network; predictions for held-out accounts."""
    model_dir = model_dir or default_model_dir(spark, root, "retention_mlp")
    return fit_retention(spark, retention_table(spark, root), model_dir)


def training_loss_history(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Training loss by step of the saved retention network."""
    model_dir = ensure_retention_model(spark, root, model_dir)
    return spark.read.parquet(f"{model_dir}/history")


def model_weights_export(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Every parameter of the saved retention network, in raw-input space."""
    model_dir = ensure_retention_model(spark, root, model_dir)
    net = store.load_model(spark, model_dir)
    rows = [("retention_mlp", *r) for r in net.to_rows()]
    return spark.createDataFrame(rows, "model_name string, " + store.PARAM_SCHEMA)


def retention_rescore(spark: SparkSession, root: str, model_dir: str | None = None,
                      day: dt.date = RESCORE_DAY, steps: int = 300, seed: int = SEED,
                      test_share: float = TEST_SHARE) -> DataFrame:
    """Continue training the saved network on a new cohort; predict its test part.
    The continued model is not written over the saved one."""
    model_dir = ensure_retention_model(spark, root, model_dir)
    net = store.load_model(spark, model_dir)
    _check_features(net)
    vectors = _once(vectors_of(retention_table(spark, root, day, day)))
    train_part, test_part = prepare.train_test_split(vectors, "user_id", seed, test_share)
    blocks = _blocks(train_part, "survival")
    [saved_loss] = train.mean_loss(blocks, [net])
    [(net, history)] = train.fit_adam(blocks, [net], steps, 0.01)
    run_dir = f"{model_dir.rstrip('/')}_rescore"
    store.save_table(history.to_df(spark), run_dir, "history")
    store.save_table(spark.createDataFrame([(saved_loss,)], "saved_model_loss double"),
                     run_dir, "start")
    predictions = _predict(test_part, net, "survival")
    _save_metrics(predictions, "survival", run_dir)
    return predictions


def retention_forecast(spark: SparkSession, root: str, model_dir: str | None = None,
                       first: dt.date = FORECAST_FIRST, last: dt.date = FORECAST_LAST) -> DataFrame:
    """Which accounts that signed up after the training cohorts will stay, by the
    saved retention network and their signup-day features."""
    net = store.load_model(spark, ensure_retention_model(spark, root, model_dir))
    _check_features(net)
    features = ret.retention_features(tables.game_log(spark, root), tables.user_info(spark, root),
                                      first, last).na.fill(0, FEATURE_NAMES)
    vectors = features.select("user_id", "signup_date",
                              prepare.feature_vector(FEATURE_NAMES).alias("features"))
    scored = score.score_network(vectors, net, "features", ["user_id", "signup_date"],
                                 "user_id string, signup_date date")
    return scored.withColumn("prediction", score.threshold("probability", 0.5))


def dense_adam_train(spark: SparkSession, root: str, steps: int = 100, seed: int = SEED,
                     learning_rate: float = 0.01) -> DataFrame:
    """The project recipe: N(0, 1) start, raw inputs, full-batch Adam at 0.01.
    Returns every parameter after the last step."""
    vectors = _once(vectors_of(retention_table(spark, root)))
    train_part, _ = prepare.train_test_split(vectors, "user_id", seed, TEST_SHARE)
    blocks = _blocks(train_part, "survival")
    net = random_network([len(FEATURE_NAMES), *HIDDEN, 1], seed, init="normal")
    [(net, history)] = train.fit_adam(blocks, [net], steps, learning_rate)
    out_dir = default_model_dir(spark, root, "dense_adam")
    store.save_table(history.to_df(spark), out_dir, "history")
    return spark.createDataFrame(net.to_rows(), store.PARAM_SCHEMA)


WEIGHT_STARTS = (1.0, 0.1)


def weight_start_comparison(spark: SparkSession, root: str, steps: int = 100, seed: int = SEED,
                            learning_rate: float = 0.01, starts: tuple[float, ...] = WEIGHT_STARTS) -> DataFrame:
    """Which random weight start lets the retention network learn better: loss
    before and after dense_adam_train's recipe, and held-out accuracy, for each
    standard deviation of the start. All networks learn in the same passes."""
    vectors = _once(vectors_of(retention_table(spark, root)))
    train_part, test_part = prepare.train_test_split(vectors, "user_id", seed, TEST_SHARE)
    blocks = _blocks(train_part, "survival")
    nets = [random_network([len(FEATURE_NAMES), *HIDDEN, 1], seed, init="normal", spread=start)
            for start in starts]
    fitted, histories = zip(*train.fit_adam(blocks, nets, steps, learning_rate))
    rows = zip(starts, [history.losses[0] for history in histories], train.mean_loss(blocks, fitted),
               train.accuracies(_blocks(test_part, "survival"), fitted))
    return spark.createDataFrame([*rows], "start_sd double, start_loss double, final_loss double, "
                                          "test_accuracy double")


# ---- purchase network ------------------------------------------------------

PURCHASE_L2 = 1e-3


def purchase_train(spark: SparkSession, root: str, model_dir: str | None = None,
                   steps: int = 500, seed: int = SEED, test_share: float = TEST_SHARE,
                   l2: float = PURCHASE_L2) -> DataFrame:
    """Train the early-purchase network on first-days code counts; predictions
    for held-out accounts. The model is saved with its code vocabulary.

    Buyers are few and the network has thousands of parameters, so the log
    loss carries a small L2 penalty on the weights; without it the network
    memorizes the training accounts and does worse than the majority class on
    held-out ones."""
    from cohortlab.functions.columns import code_column_name
    model_dir = model_dir or default_model_dir(spark, root, "purchase_mlp")
    labeled = pur.purchase_labels(tables.game_log(spark, root))
    counts = pur.labeled_code_counts(labeled).checkpoint(eager=True)
    vocabulary = sorted(r["code"] for r in counts.select("code").distinct().collect())
    wide = pur.wide_counts(counts, vocabulary)
    names = [code_column_name(c) for c in vocabulary]
    vectors = _once(vectors_of(wide, names, "buy"))
    train_part, test_part = prepare.train_test_split(vectors, "user_id", seed, test_share)
    blocks = _blocks(train_part, "buy")
    shift, scale = train.feature_scaler(blocks)
    net = random_network([len(names), *HIDDEN, 1], seed, init="glorot")
    net.shift, net.scale = shift, scale
    [(net, history)] = train.fit_adam(blocks, [net], steps, 0.01, l2=l2, single=True)
    store.save_model(spark, net, model_dir, {"model_name": "purchase_mlp",
                                             "vocabulary": vocabulary, "seed": seed})
    store.save_table(history.to_df(spark), model_dir, "history")
    predictions = _predict(test_part, net, "buy")
    _save_metrics(predictions, "buy", model_dir)
    return predictions


def score_new_accounts(log: DataFrame, later: DataFrame, net: Network,
                       days: int = pur.EARLY_DAYS) -> DataFrame:
    """Accounts that register in a later log and have no row in the earlier one,
    scored by a purchase network on their first days before any purchase.

    known_events and ignored_events count the events whose code the network's
    vocabulary has and lacks; only the former enter the score."""
    seen = log.where("channeluserid IS NOT NULL").select(user_key().alias("user_id")).distinct()
    new = (pur.account_status(later, days).select("user_id", "reg_date", "first_any_ts")
              .join(seen, "user_id", "left_anti"))
    vocabulary = net.meta["vocabulary"]
    counted = ((F.datediff("event_date", "reg_date") <= days)
               & (F.col("first_any_ts").isNull() | (F.col("ts") < F.col("first_any_ts"))))
    # The registration is one of the events, so the join loses no account.
    events = join_many_to_one(behavior_events(later), new, "user_id").select(
        "user_id", "reg_date", F.when(counted, F.col("code")).alias("code"))
    known = F.col("code").isin(vocabulary)
    vectors = events.groupBy("user_id", "reg_date").agg(
        F.count_if(known).alias("known_events"), F.count_if(~known).alias("ignored_events"),
        F.array(*[F.count_if(F.col("code") == c).cast("double") for c in vocabulary]).alias("features"))
    scored = score.score_network(
        vectors, net, "features", ["user_id", "reg_date", "known_events", "ignored_events"],
        "user_id string, reg_date date, known_events long, ignored_events long")
    return scored.withColumn("prediction", score.threshold("probability", 0.5))


def purchase_score_new_accounts(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Likely early buyers among the accounts of the later log, by the saved
    purchase network; it is trained only if none was saved yet."""
    model_dir = model_dir or default_model_dir(spark, root, "purchase_mlp")
    if not store.model_exists(spark, model_dir):
        purchase_train(spark, root, model_dir)
    return score_new_accounts(tables.game_log(spark, root), tables.read_table(spark, root, "later_log"),
                              store.load_model(spark, model_dir))


# ---- softmax regression ----------------------------------------------------

def softmax_train(spark: SparkSession, root: str, model_dir: str | None = None,
                  seed: int = SEED, test_share: float = TEST_SHARE, max_iter: int = 200) -> DataFrame:
    """Multinomial logistic regression without regularization (MLlib), split
    by vec_id; predictions and the predicted class's probability for the
    test part. Saves the 64 x 10 weights and 10 biases and test metrics."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    model_dir = model_dir or default_model_dir(spark, root, "embedding_softmax")
    data = _valid_embeddings(spark, root).select(
        "vec_id", "label",
        array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("features"))
    key = F.col("vec_id").cast("string")
    train_part = data.where(~prepare.test_flag(key, seed, test_share)).checkpoint(eager=True)
    test_part = data.where(prepare.test_flag(key, seed, test_share))
    lr = LogisticRegression(family="multinomial", regParam=0.0, elasticNetParam=0.0,
                            maxIter=max_iter, standardization=True, labelCol="label")
    model = lr.fit(train_part)
    w = model.coefficientMatrix.toArray().T        # 64 x 10
    b = model.interceptVector.toArray()
    net = Network([w], [b], hidden="linear", output="softmax")
    rows = [(kind, i, j, v) for (_, kind, i, j, v) in net.to_rows()]
    store.save_table(spark.createDataFrame(rows, "kind string, i int, j int, value double"),
                     model_dir, "params")
    scored = model.transform(test_part).select(
        "vec_id", "label", vector_to_array("probability").alias("probabilities"))
    predictions = scored.select(
        "vec_id", score.argmax("probabilities").alias("prediction"),
        F.array_max("probabilities").alias("probability"), "label", "probabilities")
    own = F.element_at("probabilities", F.col("label") + 1)
    store.save_table(metrics.held_out_report(predictions, "prediction", "label", own), model_dir, "metrics")
    return predictions.select("vec_id", "prediction", "probability", "label")


def softmax_minibatch_train(spark: SparkSession, root: str, steps: int = 1000,
                            batch_size: int = 100, learning_rate: float = 0.5,
                            seed: int = SEED) -> DataFrame:
    """Softmax regression by plain gradient descent on batches of about one
    hundred rows from zero weights; every parameter after the last step."""
    data = _valid_embeddings(spark, root)
    n = data.count()
    n_batches = max(1, -(-n // batch_size))
    prepared = prepare.assign_batches(
        data.select(F.col("vec_id").alias("key"),
                    F.transform("embedding", lambda x: x.cast("double")).alias("x"),
                    F.col("label").alias("y")),
        "key", n, batch_size, seed)
    net = random_network([EMBEDDING_DIM, N_CLASSES], seed, init="zeros",
                         hidden="linear", output="softmax")
    net, history = train.fit_minibatch_sgd(prepared, net, steps, learning_rate, n_batches)
    store.save_table(history.to_df(spark), default_model_dir(spark, root, "softmax_sgd"), "history")
    rows = [(kind, i, j, v) for (_, kind, i, j, v) in net.to_rows()]
    return spark.createDataFrame(rows, "kind string, i int, j int, value double")


def retention_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Held-out size, accuracy, log loss and majority share of each trained
    model, as its latest training saved them; models not yet trained are."""
    runs = {"retention": ("retention_mlp", retention_train),
            "rescored": ("retention_mlp_rescore", retention_rescore),
            "purchase": ("purchase_mlp", purchase_train),
            "softmax": ("embedding_softmax", softmax_train)}
    reports = []
    for name, (folder, fit) in runs.items():
        path = default_model_dir(spark, root, folder)
        if not fs.exists(spark, f"{path}/metrics"):
            fit(spark, root)
        reports.append(spark.read.parquet(f"{path}/metrics").select(F.lit(name).alias("model_name"), "*"))
    return functools.reduce(DataFrame.unionByName, reports)


# ---- currency model --------------------------------------------------------

def currency_charge_dataset(currency_days: DataFrame) -> DataFrame:
    """Per account and day of the loaded days: the day's balances and spending
    (log1p-scaled) and whether the account charges cash the next loaded day.
    The last loaded day has no next day and is left out."""
    daily = (currency_days.select(*[c for c in currency_days.columns]).distinct()
             .groupBy(user_key().alias("user_id"), "event_date")
             .agg(*[F.sum(c).alias(c) for c in ("mycash", "mypoint", "chargecash", "usecash", "usepoint")]))
    nxt = daily.select("user_id", F.date_sub("event_date", 1).alias("event_date"),
                       (F.col("chargecash") > 0).cast("int").alias("charges_next_day"))
    last_day = currency_days.agg(F.max("event_date")).first()[0]
    labeled = (daily.where(F.col("event_date") < F.lit(last_day))
                    .join(nxt, ["user_id", "event_date"], "left")
                    .na.fill(0, ["charges_next_day"]))
    cols = ["mycash", "mypoint", "chargecash", "usecash", "usepoint"]
    feats = F.array(*[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double"))
                      for c in cols])
    return labeled.select("user_id", "event_date", feats.alias("features"), "charges_next_day")


def currency_model_train(spark: SparkSession, root: str, seed: int = SEED,
                         test_share: float = TEST_SHARE) -> DataFrame:
    """Logistic regression (MLlib) predicting a cash charge on the next day
    from one day's balances and spending, over the ten loaded currency days;
    accounts are split by a seeded hash. Predictions for the test accounts."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from cohortlab.operators.currency import currency_days
    days = currency_days(tables.user_currency(spark, root), dt.date(2017, 3, 10), 10)
    data = currency_charge_dataset(days).withColumn("vec", array_to_vector("features"))
    flag = prepare.test_flag("user_id", seed, test_share)
    train_part = data.where(~flag).checkpoint(eager=True)
    model = LogisticRegression(featuresCol="vec", labelCol="charges_next_day", maxIter=100,
                               regParam=0.0).fit(train_part)
    scored = model.transform(data.where(flag))
    return scored.select("user_id", "event_date",
                         F.element_at(vector_to_array("probability"), 2).alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"),
                         F.col("charges_next_day").alias("label"))


# ---- the 100-64-10 sketch network -----------------------------------------

SKETCH_HOURS = 100


def early_activity_vectors(cohort: DataFrame, hours: int = SKETCH_HOURS) -> DataFrame:
    """Per registered account, events in each of its first ``hours`` hours
    after registration (hour 0 first). The per-account map holds at most
    ``hours`` entries."""
    age_hours = F.floor(F.timestamp_diff("SECOND", F.col("reg_ts"), F.col("ts")) / 3600).cast("int")
    counts = (cohort.select("user_id", age_hours.alias("h"))
                    .where((F.col("h") >= 0) & (F.col("h") < hours))
                    .groupBy("user_id", "h").agg(F.count(F.lit(1)).cast("double").alias("n")))
    per_user = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)),
                      lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)))
    return per_user.select("user_id", vec.alias("features"))


def dense_sketch_scores(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Class probabilities and the most probable class of every registered
    account's first-100-hours activity under the untrained 100-64-10 network
    (ReLU, then softmax), Glorot-uniform weights from the seed, zero biases."""
    vectors = early_activity_vectors(pur.purchase_groups(tables.game_log(spark, root)).cohort)
    net = random_network([SKETCH_HOURS, 64, 10], seed, init="glorot", hidden="relu", output="softmax")
    scored = score.score_network(vectors, net, "features", ["user_id"], "user_id string",
                                 out="probabilities")
    return scored.select("user_id", "probabilities", score.argmax("probabilities").alias("prediction"))
