"""A ``pyspark.ml`` estimator that wraps the classifier for use in ML pipelines and hyperparameter tuning."""

from typing import Any

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.filters import AllTokens, Matching
from gramsieve.model.classifier import Model, fit
from gramsieve.model.config import ModelConfig
from gramsieve.model.persistence import load_model, save_model
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import materialize_with_stats


class _ClassifierParams(HasLabelCol, HasPredictionCol):
    idCol = Param(
        Params._dummy(),
        "idCol",
        "rows with equal values here are one document",
        TypeConverters.toString,
    )
    textCol = Param(
        Params._dummy(), "textCol", "the text of a row", TypeConverters.toString
    )
    n = Param(Params._dummy(), "n", "the n-gram order", TypeConverters.toInt)
    alpha = Param(
        Params._dummy(), "alpha", "additive smoothing", TypeConverters.toFloat
    )
    profile = Param(
        Params._dummy(),
        "profile",
        "compat, tfidf or multinomial",
        TypeConverters.toString,
    )
    vocabSize = Param(
        Params._dummy(),
        "vocabSize",
        "replaces the profile's vocabulary size",
        TypeConverters.toFloat,
    )
    tokenPattern = Param(
        Params._dummy(),
        "tokenPattern",
        "keep only tokens that match",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            idCol="doc_id", textCol="text", n=1, alpha=1.0, profile="compat"
        )

    def _corpus(self, dataset: DataFrame, *extra_columns: str) -> DataFrame:
        columns = [
            self.getOrDefault(self.idCol),
            self.getOrDefault(self.textCol),
            *extra_columns,
        ]
        return dataset.select(*columns).toDF(
            *["doc_id", "text", "label"][: len(columns)]
        )


class DocumentClassifier(
    ml.Estimator, _ClassifierParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that trains on rows with a non-null label. A document's rows must all have the same label."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "DocumentClassifierModel":
        labelled_df = self._corpus(dataset, self.getLabelCol()).dropna(subset="label")
        model = fit(
            labelled_df,
            labelled_df.select("doc_id", "label").distinct(),
            self._config(),
        )
        return self._copyValues(DocumentClassifierModel(model))

    def _config(self) -> ModelConfig:
        token_filter = (
            Matching(self.getOrDefault(self.tokenPattern))
            if self.isSet(self.tokenPattern)
            else AllTokens()
        )
        vocab_override = (
            {"vocab_size": self.getOrDefault(self.vocabSize)}
            if self.isSet(self.vocabSize)
            else {}
        )
        return ModelConfig.profile(
            self.getOrDefault(self.profile),
            terms=TermSpec(self.getOrDefault(self.n), token_filter),
            alpha=self.getOrDefault(self.alpha),
            **vocab_override,
        )


class DocumentClassifierModel(ml.Model, _ClassifierParams, MLReadable, MLWritable):
    """Fitted model that adds the document's prediction to each row, or null if the document has no terms."""

    def __init__(self, model: Model | None = None) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        id_column = self.getOrDefault(self.idCol)
        predictions_df = self.model.predict(self._corpus(dataset)).select(
            F.col("doc_id").alias(id_column),
            F.col("prediction").alias(self.getPredictionCol()),
        )
        joined_df = dataset.join(
            materialize_with_stats(predictions_df).side(), id_column, "left"
        )
        return joined_df.select(*dataset.columns, self.getPredictionCol())

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters and the model's tables."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with :meth:`write`."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.model, f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> DocumentClassifierModel:
        instance = super().load(path)
        instance.model = load_model(self.sparkSession, f"{path}/data")
        return instance
