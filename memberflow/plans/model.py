"""Jobs that build the scaled feature table and train, store and apply the churn model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.operators import features as FT
from memberflow.operators import model as M
from memberflow.operators import sampling as S
from memberflow.operators.logistic import LogisticModel
from memberflow.plans.activity import activity_features
from memberflow.plans.deals import AS_OF
from memberflow.plans.opportunities import load_contract
from memberflow.session import published_path, stage_path, temporary_tables
from memberflow.sources.exports import contract_rows
from memberflow.sources.files import csv_sink, parquet_store, path_exists, publish, read_csv_with_schema

KEYS = ("deal_id", "seq")
TEST_SIZE = 0.3
SEED = 0


def fields(spark: SparkSession, root: str) -> list[str]:
    """Model feature names in contract order."""
    return [r["field_name"] for r in contract_rows(load_contract(spark, root)) if r["is_feature"]]


def feature_table(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The scaled feature table with terms labelled ``as_of`` an instant, written to the output root and read back.

    Every later step (statistics, cohorts, model fits) starts from the written
    table, so a lost executor recomputes from Parquet, not from the raw exports.
    """
    rows = contract_rows(load_contract(spark, root))
    declared = [r["field_name"] for r in rows]
    feats = [r["field_name"] for r in rows if r["is_feature"]]
    table = FT.feature_table(activity_features(spark, root, as_of), declared, feats)
    return parquet_store(table, stage_path(spark, root, "feature_table"))


def training_rows(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return feature_table(spark, root, as_of).where(F.col("cohort") == "training")


def scoring_schema(feats: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("deal_id", T.StringType()), T.StructField("seq", T.IntegerType()),
         T.StructField("account_id", T.StringType()),
         T.StructField("start_date", T.TimestampNTZType()),
         T.StructField("end_date", T.TimestampNTZType()), T.StructField("status", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in feats])


def publish_scoring_set(table: DataFrame, feats: list[str], path: str) -> DataFrame:
    """Replace the CSV at ``path`` by the undecided terms of ``table``, and read it back."""
    schema = scoring_schema(feats)
    csv_sink(table.where(F.col("cohort") == "scoring").select(*schema.names), path)
    return read_csv_with_schema(table.sparkSession, path, schema)


def publish_training_split(table: DataFrame, feats: list[str], path: str,
                           test_size: float = TEST_SIZE) -> DataFrame:
    """Replace the table at ``path`` by the decided terms of ``table`` with their split, and read it back."""
    train = table.where(F.col("cohort") == "training")
    split = S.train_test_split(train.select(*KEYS, "label", *feats), KEYS, test_size, SEED)
    return publish(split.select(*KEYS, "split", "label", *feats), path, ["split"])


# ---------------------------------------------------------------- feature jobs

def feature_table_build(spark: SparkSession, root: str, as_of=AS_OF, test_size: float = TEST_SIZE) -> DataFrame:
    """Scaled 38-feature term table with cohorts; publishes it, the scoring CSV and the training split."""
    with temporary_tables(spark):
        feats = fields(spark, root)
        table = publish(feature_table(spark, root, as_of), published_path(spark, root, "feature_table_build", "feature_table"))
        publish_scoring_set(table, feats, published_path(spark, root, "feature_table_build", "scoring_set"))
        publish_training_split(table, feats, published_path(spark, root, "feature_table_build", "training_split"), test_size)
    return table


def feature_contract_check(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Term feature table columns against the declared contract."""
    return FT.contract_check(activity_features(spark, root, as_of), load_contract(spark, root))


def min_max_scale_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The 38 model features min-max scaled over all terms."""
    feats = fields(spark, root)
    scaled = FT.min_max_scale(activity_features(spark, root, as_of), feats)
    return scaled.select(*KEYS, *feats)


def segment_cohorts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Training or scoring cohort and label of each term."""
    return FT.with_cohorts(activity_features(spark, root, as_of)).select(*KEYS, "status", "cohort", "label")


def select_features_label(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Ordered features and label of the training cohort."""
    return training_rows(spark, root, as_of).select(*KEYS, *fields(spark, root), "label")


def scoring_set_roundtrip(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Scoring cohort published as CSV with a header and read back with a declared schema."""
    with temporary_tables(spark):
        return publish_scoring_set(feature_table(spark, root, as_of), fields(spark, root),
                                   published_path(spark, root, "scoring_set_roundtrip", "scoring_set"))


def train_test_split(spark: SparkSession, root: str, test_size: float = TEST_SIZE, as_of=AS_OF) -> DataFrame:
    """Seeded split of the training cohort with an exact test size."""
    rows = training_rows(spark, root, as_of).select(*KEYS, "label")
    return S.train_test_split(rows, KEYS, test_size, SEED).select(*KEYS, "label", "split")


def split_store_roundtrip(spark: SparkSession, root: str, test_size: float = TEST_SIZE, as_of=AS_OF) -> DataFrame:
    """Train/test split published partitioned by split and read back."""
    with temporary_tables(spark):
        return publish_training_split(feature_table(spark, root, as_of), fields(spark, root),
                                      published_path(spark, root, "split_store_roundtrip", "training_split"), test_size)


def _balanced(spark: SparkSession, root: str, blocked: bool = False,
              table: DataFrame | None = None, as_of=AS_OF) -> DataFrame:
    feats = fields(spark, root)
    table = table if table is not None else feature_table(spark, root, as_of)
    rows = table.where(F.col("cohort") == "training").select(*KEYS, "label", *feats)
    if blocked:
        out = S.blocked_centroid_undersample(rows, feats, "label", seed=SEED)
    else:
        out = S.centroid_undersample(rows, feats, "label", seed=SEED)
    return out.select(*KEYS, "label", "synthetic", *feats)


def centroid_undersample(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Training cohort balanced by replacing the larger class with k-means centroids."""
    return _balanced(spark, root, as_of=as_of)


def blocked_centroid_undersample(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Centroid balancing by bounded blocks with proportional quotas."""
    return _balanced(spark, root, blocked=True, as_of=as_of)


# ---------------------------------------------------------------- model jobs

def fitted_model(spark: SparkSession, root: str, table: DataFrame | None = None,
                 as_of=AS_OF) -> tuple[LogisticModel, list[str]]:
    feats = fields(spark, root)
    table = table if table is not None else feature_table(spark, root, as_of)
    train = table.where(F.col("cohort") == "training")
    return M.logistic_fit(train, feats, "label", c=1.0, penalty="l2"), feats


def logistic_fit(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Weights and intercept of an L2 logistic regression (C = 1) on the training cohort."""
    return M.coefficient_frame(spark, M.coefficients(fitted_model(spark, root, as_of=as_of)[0]))


def _scores(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    table = feature_table(spark, root, as_of)
    model, _ = fitted_model(spark, root, table)
    return M.score(model, table.where(F.col("cohort") == "scoring"), KEYS)


def predict_class(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Renew (1) or churn (0) for each undecided term."""
    return _scores(spark, root, as_of).select(*KEYS, "prediction")


def renewal_probability_scores(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Churn and renewal probabilities and their logs for each undecided term."""
    return _scores(spark, root, as_of).select(*KEYS, "churn_probability", "renew_probability",
                                       "log_churn", "log_renew")


def model_store_reload(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Model published, reloaded and checked to score identically."""
    table = feature_table(spark, root, as_of)
    model, _ = fitted_model(spark, root, table)
    path = published_path(spark, root, "model_store_reload", "model")
    model.save(spark, path)
    reloaded = LogisticModel.load(spark, path)
    rows = table.where(F.col("cohort") == "scoring").withColumn("__saved", 1 / (1 + F.exp(-model.margin())))
    return M.score(reloaded, rows, [*KEYS, "__saved"]).select(
        *KEYS, "prediction", "renew_probability", (F.col("renew_probability") == F.col("__saved")).alias("same_as_saved"))


def standin_predictions(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """A deterministic stand-in for model output: the scaled login share decides."""
    rows = training_rows(spark, root, as_of)
    return rows.select(*KEYS, "label", (F.col("has_login") > 0.5).cast("int").alias("prediction"))


def confusion_matrix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Actual against predicted labels, all four cells."""
    return M.confusion_matrix(standin_predictions(spark, root, as_of), "label", "prediction")


def prediction_store(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Hold-out labels and predictions published and read back."""
    with temporary_tables(spark):
        return publish(standin_predictions(spark, root, as_of), published_path(spark, root, "prediction_store", "predictions"))


def grid_search_cv(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Mean accuracy of each (C, penalty) over five stratified folds; the best is marked."""
    feats = fields(spark, root)
    rows = S.stratified_folds(training_rows(spark, root, as_of), KEYS, "label", 5, SEED)
    _, results = M.grid_search_cv(rows, feats, "label", "fold")
    best = max(range(len(results)), key=lambda i: (results[i][2], -i))
    data = [(float(c), p, float(a), i == best) for i, (c, p, a) in enumerate(results)]
    return spark.createDataFrame(data, "c double, penalty string, mean_accuracy double, best boolean")


def train_and_evaluate(spark: SparkSession, root: str, job: str, balanced: DataFrame, feats: list[str],
                       test: DataFrame | None = None, test_size: float = TEST_SIZE) -> DataFrame:
    """Split (unless ``test`` is given) and tune on the training part; publish the model, the hold-out
    predictions and the evaluation report as outputs of ``job``, and return the report."""
    keyed = balanced.withColumn("__row", F.coalesce(
        F.concat_ws(":", F.col("deal_id"), F.col("seq").cast("string")),
        F.concat(F.lit("centroid:"), F.sha2(F.to_json(F.struct(*feats)), 256))))
    if test is None:
        split = S.train_test_split(keyed, ["__row"], test_size, SEED)
        split = parquet_store(split, stage_path(spark, root, "model_split"))
        train = split.where(F.col("split") == "train")
        test = split.where(F.col("split") == "test")
    else:
        train = keyed
    folds = S.stratified_folds(train, ["__row"], "label", 5, SEED)
    folds = parquet_store(folds, stage_path(spark, root, "folds"))
    model, results = M.grid_search_cv(folds, feats, "label", "fold")
    model.save(spark, published_path(spark, root, job, "model"))
    stored = publish(M.score(model, test, [*KEYS, "label"]).select(*KEYS, "label", "prediction"),
                     published_path(spark, root, job, "holdout_predictions"))
    best = max(range(len(results)), key=lambda i: (results[i][2], -i))
    c, p, cv_acc = results[best]
    cm = M.confusion_matrix(stored, "label", "prediction")
    test_acc = M.accuracy(stored, "label", "prediction")
    return publish(cm.select(
        "actual", "predicted", "count", F.lit(float(c)).alias("best_c"),
        F.lit(p).alias("best_penalty"), F.lit(float(cv_acc)).alias("cv_accuracy"),
        F.lit(test_acc).alias("test_accuracy")), published_path(spark, root, job, "report"))


def table_digest(table: DataFrame) -> str:
    """A digest of all rows of a table, whatever their order."""
    row = table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def churn_model_training(spark: SparkSession, root: str, table: DataFrame | None = None,
                         test_size: float = TEST_SIZE, as_of=AS_OF) -> DataFrame:
    """Balance, split, tune, publish model and hold-out predictions, and evaluate."""
    feats = fields(spark, root)
    with temporary_tables(spark):
        table = table if table is not None else feature_table(spark, root, as_of)
        balanced = parquet_store(_balanced(spark, root, table=table), stage_path(spark, root, "balanced_training"))
        report = train_and_evaluate(spark, root, "churn_model_training", balanced, feats, test_size=test_size)
        publish(spark.createDataFrame([(table_digest(table),)], "digest string"),
                published_path(spark, root, "churn_model_training", "trained_on"))
    return report


def split_first_training(spark: SparkSession, root: str, test_size: float = TEST_SIZE, as_of=AS_OF) -> DataFrame:
    """Scaling and balancing fitted on training rows only; evaluated on untouched test rows."""
    feats = fields(spark, root)
    with temporary_tables(spark):
        raw = FT.with_cohorts(activity_features(spark, root, as_of)).where(F.col("cohort") == "training")
        raw = parquet_store(raw, stage_path(spark, root, "unscaled_training"))
        split = S.train_test_split(raw, KEYS, test_size, SEED)
        split = parquet_store(split, stage_path(spark, root, "split_first"))
        train_raw = split.where(F.col("split") == "train")
        stats = FT.min_max_stats(train_raw, feats)
        train = FT.apply_min_max(train_raw, stats, feats).select(*KEYS, "label", *feats)
        test = FT.apply_min_max(split.where(F.col("split") == "test"), stats, feats).select(
            *KEYS, "label", *feats)
        balanced = S.centroid_undersample(train, feats, "label", seed=SEED)
        balanced = parquet_store(balanced, stage_path(spark, root, "split_first_balanced"))
        return train_and_evaluate(spark, root, "split_first_training", balanced, feats, test=test)


def churn_scoring_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Undecided terms scored by the saved model, as the seven-column churn report (also CSV).

    The model's weights belong to the scaling of the table it was trained on, so it is trained
    again when there is none yet or the feature table has changed.
    """
    job = "churn_scoring_report"
    with temporary_tables(spark):
        feats, table = fields(spark, root), feature_table(spark, root, as_of)
        trained_on = published_path(spark, root, "churn_model_training", "trained_on")
        if not path_exists(spark, trained_on) or spark.read.parquet(trained_on).first()[0] != table_digest(table):
            churn_model_training(spark, root, table)
        model = LogisticModel.load(spark, published_path(spark, root, "churn_model_training", "model"))
        rows = publish_scoring_set(table, feats, published_path(spark, root, job, "scoring_set"))
        scored = M.score(model, rows, ["deal_id", "seq", "account_id", "start_date", "end_date", "status"])
        report = publish(M.prediction_report(scored), published_path(spark, root, job, "report"))
        csv_sink(report, published_path(spark, root, job, "churn_report"))
    return report


def retention_main_flow(spark: SparkSession, root: str, test_size: float = TEST_SIZE, as_of=AS_OF) -> DataFrame:
    """Feature building, training and evaluation end to end from the raw exports."""
    return churn_model_training(spark, root, feature_table_build(spark, root, as_of, test_size), test_size)
