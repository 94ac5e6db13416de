"""Jobs that train, evaluate, save, reload and apply the section classifier."""

from __future__ import annotations

from dataclasses import astuple

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute import tables
from newsroute.operators import classifier as C
from newsroute.operators import metrics as M
from newsroute.operators import report as R
from newsroute.operators.features import (
    distinct_texts,
    nonzero_buckets,
    spread_texts,
    stop_word_remover,
    term_hasher,
    tokenizer,
)
from newsroute.operators.split import TEST, TRAIN, hash_bucket, split_by_hash
from newsroute.plans.corpus import REJECT_NULL_TEXT, read_training_corpus, with_training_reason
from newsroute.sources.dictionary import SectionDictionary, load_section_codes
from newsroute.workspace import job_folder, path_exists, shared_root, version_of

METRIC_COLUMNS = ["accuracy", "error_rate", "weighted_f1", "weighted_recall", "weighted_precision"]


def _dictionary(spark: SparkSession, folder: str) -> SectionDictionary:
    return load_section_codes(spark, tables.table_path(folder, tables.SECTION_CODES))


def labelled_split(
    spark: SparkSession, folder: str, settings: C.ClassifierSettings, quarantine: str | None = None
) -> tuple[DataFrame, SectionDictionary]:
    """Trainable corpus rows with a hash ``side``; untrainable rows go to ``quarantine``."""
    dictionary = _dictionary(spark, folder)
    judged = with_training_reason(read_training_corpus(spark, folder), dictionary)
    if quarantine:
        judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    trainable = judged.where(F.col("reason").isNull()).select("id", "text", "label")
    return split_by_hash(trainable, settings.seed, settings.train_percent), dictionary


def split_sizes(split: DataFrame) -> tuple[int, int]:
    row = split.agg(
        F.count_if(F.col("side") == TRAIN).alias("train"), F.count_if(F.col("side") == TEST).alias("test")
    ).first()
    return int(row["train"] or 0), int(row["test"] or 0)


def evaluation_row(spark: SparkSession, predictions: DataFrame, train_rows: int, test_rows: int) -> DataFrame:
    """One row of split sizes and the five held-out figures."""
    summary = M.quality_summary(M.confusion_counts(predictions))
    return summary.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.lit(test_rows).cast("bigint").alias("test_rows"),
        *[F.col(c) for c in METRIC_COLUMNS],
    )


def train_and_save(
    spark: SparkSession,
    split: DataFrame,
    dictionary: SectionDictionary,
    model_path: str,
    settings: C.ClassifierSettings = C.ClassifierSettings(),
    overwrite: bool = False,
) -> PipelineModel:
    """Fit on the training side only and save the model with its dictionary."""
    model = C.fit(C.logistic_pipeline(settings), split.where(F.col("side") == TRAIN))
    C.save_model(model, model_path, dictionary, overwrite=overwrite)
    return model


def train_section_classifier(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    settings: C.ClassifierSettings = C.ClassifierSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Train on the hash split of the corpus, save the model, report held-out figures.

    Without ``model_path`` the model becomes that of the corpus, for other jobs to
    load, unless there is one already.  One row: train_rows, test_rows, accuracy, error_rate, weighted_f1,
    weighted_recall, weighted_precision (figures null without held-out rows).
    """
    work = job_folder(spark, "train")
    if not model_path:
        kept = corpus_model_path(spark, folder, settings)
        model_path, overwrite = (f"{work}/model", overwrite) if is_complete(spark, kept) else (kept, True)
    split, dictionary = labelled_split(spark, folder, settings, quarantine=f"{work}/untrainable")
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows, test_rows = split_sizes(split)
        model = train_and_save(spark, split, dictionary, model_path, settings, overwrite)
        predictions = C.score(model, split.where(F.col("side") == TEST))
        # The figures are a handful of scalars; compute them while the split
        # is still cached and hand back a one-row frame.
        result = evaluation_row(spark, predictions, train_rows, test_rows)
        return spark.createDataFrame([result.first()], result.schema)
    finally:
        split.unpersist()


def corpus_model_path(spark: SparkSession, folder: str, settings: C.ClassifierSettings) -> str:
    """Where the model for the present corpus and section dictionary of ``folder`` belongs."""
    versions = [version_of(spark, tables.table_path(folder, name)) for name in (tables.TRAINING_ROWS, tables.SECTION_CODES)]
    return f"{shared_root(spark)}/newsroute/models/{'-'.join([*versions, *map(str, astuple(settings))])}"


def is_complete(spark: SparkSession, model_path: str) -> bool:
    """Whether a model was saved there to the end; its dictionary comes last."""
    return path_exists(spark, f"{model_path}/{C.DICTIONARY_FOLDER}/_SUCCESS")


def model_of_corpus(spark: SparkSession, folder: str, settings: C.ClassifierSettings = C.ClassifierSettings()) -> str:
    """Where the model for the present corpus and section dictionary of ``folder`` is saved.

    Any process finds it there in shared storage; it is trained once.
    """
    path = corpus_model_path(spark, folder, settings)
    if not is_complete(spark, path):
        train_section_classifier(spark, folder, path, settings, overwrite=True)
    return path


def saved_model(
    spark: SparkSession,
    folder: str,
    settings: C.ClassifierSettings = C.ClassifierSettings(),
    model_path: str | None = None,
) -> tuple[PipelineModel, SectionDictionary | None]:
    """The model saved at ``model_path``, or else that of the corpus, with its dictionary."""
    return C.load_model(spark, model_path or model_of_corpus(spark, folder, settings))


def heldout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out trainable row with the prediction of the saved model."""
    settings = C.ClassifierSettings()
    model, _ = saved_model(spark, folder, settings)
    split, _ = labelled_split(spark, folder, settings)
    return C.score(model, split.where(F.col("side") == TEST))


def heldout_section_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per predicted section name, ranked by name descending."""
    settings = C.ClassifierSettings()
    model, stored = saved_model(spark, folder, settings)
    split, dictionary = labelled_split(spark, folder, settings)
    predictions = C.score(model, split.where(F.col("side") == TEST))
    named = R.name_predictions(predictions, stored or dictionary)
    return R.rank_by_name(R.section_counts(named)).select("section", "articles", "rank")


def save_and_reload_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit, save to a new path, reload, and score held-out rows with both models.

    The reloaded model's stages are re-pointed at fresh column names and
    applied after the original model, so both predictions come from one pass
    over the rows and every reloaded stage is exercised.
    """
    settings = C.ClassifierSettings()
    work = job_folder(spark, "save_reload")
    path = path or f"{work}/model"
    split, dictionary = labelled_split(spark, folder, settings)
    original = train_and_save(spark, split, dictionary, path, settings)
    reloaded, _ = C.load_model(spark, path)
    tok, rem, hashing, last = reloaded.stages
    renamed = [
        tok.copy({tok.outputCol: "r_words"}),
        rem.copy({rem.inputCol: "r_words", rem.outputCol: "r_filtered"}),
        hashing.copy({hashing.inputCol: "r_filtered", hashing.outputCol: "r_features"}),
        last.copy(
            {
                last.featuresCol: "r_features",
                last.predictionCol: "reloaded_prediction",
                last.rawPredictionCol: "r_raw",
                last.probabilityCol: "r_probability",
            }
        ),
    ]
    scored = original.transform(split.where(F.col("side") == TEST).select("id", "text", "label"))
    both = PipelineModel(renamed).transform(scored)
    return both.select("id", "text", "label", "prediction", "reloaded_prediction")


def train_naive_bayes_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on the same features and split; held-out predictions.

    The model is saved at ``model_path`` and predicts class codes when reloaded.
    """
    settings = C.ClassifierSettings()
    work = job_folder(spark, "naive_bayes")
    model_path = model_path or f"{work}/model"
    split, dictionary = labelled_split(spark, folder, settings)
    train = split.where(F.col("side") == TRAIN)
    model = C.fit_naive_bayes(train, settings.num_features)
    C.save_model(model, model_path, dictionary)
    return C.score(model, split.where(F.col("side") == TEST))


def tune_section_classifier(
    spark: SparkSession,
    folder: str,
    num_features: tuple[int, ...] = (1024, 4096, 16384),
    reg_params: tuple[float, ...] = (0.001, 0.01, 0.1),
    validation_share: float = 0.25,
    model_path: str | None = None,
) -> DataFrame:
    """Pick feature width and regularisation by validation accuracy.

    The validation rows are the lowest hash buckets of the training side, so
    the inner split is as stable as the outer one.  Tokens are computed once
    and cached; each grid point only re-hashes and refits.  The chosen point
    is refit on the whole training side and saved.
    """
    base = C.ClassifierSettings()
    work = job_folder(spark, "tune")
    model_path = model_path or f"{work}/model"
    split, dictionary = labelled_split(spark, folder, base)
    cut = int(round(base.train_percent * validation_share))
    train = split.where(F.col("side") == TRAIN).withColumn("__bucket", hash_bucket(F.col("id"), base.seed))
    tokens = stop_word_remover().transform(tokenizer().transform(train)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_side = tokens.where(F.col("__bucket") >= cut)
        check_side = tokens.where(F.col("__bucket") < cut)
        results = []
        for width in num_features:
            hasher = term_hasher(num_features=width)
            fit_features = hasher.transform(fit_side)
            check_features = hasher.transform(check_side)
            for reg in reg_params:
                lr = C.LogisticRegression(maxIter=base.max_iter, regParam=reg, labelCol="label")
                lr_model = lr.fit(fit_features)
                scored = lr_model.transform(check_features)
                acc = M.quality_summary(M.confusion_counts(scored)).first()["accuracy"]
                results.append((width, reg, float(acc) if acc is not None else None))
    finally:
        tokens.unpersist()
    best = max(range(len(results)), key=lambda i: (results[i][2] if results[i][2] is not None else -1.0, -i))
    width, reg, _ = results[best]
    chosen = C.ClassifierSettings(num_features=width, reg_param=reg)
    train_and_save(spark, split, dictionary, model_path, chosen)
    rows = [(w, r, a, i == best) for i, (w, r, a) in enumerate(results)]
    return spark.createDataFrame(rows, "num_features int, reg_param double, validation_accuracy double, chosen boolean")


def score_corpus_table(
    spark: SparkSession, folder: str, model_path: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Score every corpus row with text using the saved model (batch).

    Rows without text are written to ``quarantine`` with a reason.
    """
    model, _ = saved_model(spark, folder, model_path=model_path)
    rows = read_training_corpus(spark, folder)
    rejected = rows.where(F.col("text").isNull()).withColumn("reason", F.lit(REJECT_NULL_TEXT))
    rejected.write.mode("overwrite").parquet(quarantine or f"{job_folder(spark, 'score_corpus')}/rejects")
    return C.score(model, rows.where(F.col("text").isNotNull())).select("id", "text", "prediction", "label")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_texts(tables.load(spark, folder, tables.TRAINING_ROWS))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct corpus texts split into lower-case words at single white-space characters."""
    return tokenizer().transform(_texts(spark, folder)).select("text", "words")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct corpus texts with their words and the words left after stop-word removal."""
    return stop_word_remover().transform(tokenizer().transform(_texts(spark, folder))).select(
        "text", "words", "filtered"
    )


def hash_term_counts(spark: SparkSession, folder: str, num_features: int = 4096) -> DataFrame:
    """``text, bucket, count``: each distinct text's tokens (stop words kept) in hashed buckets."""
    texts = spread_texts(_texts(spark, folder))
    hashed = term_hasher("words", "tf", num_features).transform(tokenizer().transform(texts))
    return hashed.select("text", F.explode(nonzero_buckets(F.col("tf"))).alias("b")).select(
        "text", F.col("b.bucket").alias("bucket"), F.col("b.count").alias("count")
    )


def text_features(spark: SparkSession, folder: str, num_features: int = 4096) -> DataFrame:
    """The classifier's input per distinct text as sparse ``buckets`` and ``counts`` arrays."""
    stages = C.feature_stages(num_features)
    df = _texts(spark, folder)
    for stage in stages:
        df = stage.transform(df)
    nz = nonzero_buckets(F.col("features"))
    return df.select(
        "text",
        F.lit(num_features).alias("num_features"),
        F.transform(nz, lambda s: s["bucket"]).alias("buckets"),
        F.transform(nz, lambda s: s["count"]).alias("counts"),
    )

