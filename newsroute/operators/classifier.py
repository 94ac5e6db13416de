"""The section classifier: fitting, saving, loading and scoring.

The model is a Spark ML ``PipelineModel`` holding the feature stages and the
last stage, so scoring a table or a stream is one ``transform`` that Spark
pipelines into the scan, with no shuffle.  The section dictionary is stored
beside the model so predictions are always named with the codes the model
was trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute.operators.features import DEFAULT_NUM_FEATURES, feature_stages
from newsroute.sources.dictionary import SectionDictionary, read_section_codes_csv, write_section_codes
from newsroute.workspace import path_exists

DICTIONARY_FOLDER = "section_codes"


@dataclass(frozen=True)
class ClassifierSettings:
    num_features: int = DEFAULT_NUM_FEATURES
    max_iter: int = 2
    reg_param: float = 0.001
    seed: int = 12345
    train_percent: int = 80


def logistic_pipeline(settings: ClassifierSettings = ClassifierSettings()) -> Pipeline:
    """Tokenize, drop stop words, hash term counts, multinomial logistic regression."""
    lr = LogisticRegression(maxIter=settings.max_iter, regParam=settings.reg_param, labelCol="label")
    return Pipeline(stages=[*feature_stages(settings.num_features), lr])


def naive_bayes_pipeline(num_features: int = DEFAULT_NUM_FEATURES) -> Pipeline:
    """The same features with multinomial naive Bayes (add-one smoothing) last."""
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="label")
    return Pipeline(stages=[*feature_stages(num_features), nb])


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    return pipeline.fit(train.select("id", "text", "label"))


def save_model(
    model: PipelineModel, path: str, dictionary: SectionDictionary | None = None, overwrite: bool = False
) -> None:
    """Store all stages at ``path`` (an existing path is an error unless
    ``overwrite``) and the section dictionary beside them."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    if dictionary is not None:
        write_section_codes(dictionary, f"{path.rstrip('/')}/{DICTIONARY_FOLDER}")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, SectionDictionary | None]:
    """Load a saved model once, with its dictionary when one was stored."""
    model = PipelineModel.load(path)
    stored = f"{path.rstrip('/')}/{DICTIONARY_FOLDER}"
    return model, read_section_codes_csv(spark, stored) if path_exists(spark, stored) else None


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``id, text, label, prediction`` for rows with text (a stream works too)."""
    return model.transform(rows.select("id", "text", "label")).select("id", "text", "label", "prediction")


def fit_naive_bayes(train: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> PipelineModel:
    """A naive Bayes model that predicts class codes, saved or not.

    Naive Bayes numbers the classes by their rank among the training labels, of
    which there is at most one per dictionary section; a last stage turns the
    numbers back into codes.
    """
    codes = [r.label for r in train.select("label").distinct().orderBy("label").collect()]
    listed = ", ".join(f"{float(code)!r}D" for code in codes)
    back = f"SELECT * EXCEPT (prediction), element_at(array({listed}), int(prediction) + 1) AS prediction FROM __THIS__"
    return PipelineModel([*fit(naive_bayes_pipeline(num_features), train).stages, SQLTransformer(statement=back)])
