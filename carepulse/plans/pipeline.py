"""The text chain as ``pyspark.ml`` stages that can be saved and reloaded.

Stages are Transformers with plain parameters, so ``PipelineModel.save``
stores the whole configured chain.  The models a stage uses are tables:
:func:`save_chain` copies them next to the saved chain and points the stages
at the copies, so a reloaded chain gives the same results anywhere the folder
is readable.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import text as T
from carepulse.operators import sentiment as SE
from carepulse.plans import jobs as J


class _Base(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    keepCols = Param(Params._dummy(), "keepCols", "row columns carried through", typeConverter=TypeConverters.toListString)

    def keep(self):
        return tuple(self.getOrDefault(self.keepCols))


class QuoteCleaner(_Base):
    """Deletes every ASCII double quote from ``contents``."""

    @keyword_only
    def __init__(self, keepCols=None):
        super().__init__()
        self._setDefault(keepCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("contents", T.strip_quotes(F.col("contents")))


class SentimentLabeler(_Base):
    """Adds ``p`` and ``sentiment`` to rows with non-empty text (others dropped)."""

    vectorsPath = Param(Params._dummy(), "vectorsPath", "word vector table", typeConverter=TypeConverters.toString)
    weightsPath = Param(Params._dummy(), "weightsPath", "linear weight table", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, vectorsPath=None, weightsPath=None, keepCols=None):
        super().__init__()
        self._setDefault(keepCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        vec = spark.read.parquet(self.getOrDefault(self.vectorsPath))
        w = spark.read.parquet(self.getOrDefault(self.weightsPath))
        out = SE.score_documents(df, vec, w, keep=self.keep())
        return out.withColumnRenamed("document", "contents").drop("row_uid")


class EntityExtractor(_Base):
    """One row per entity chunk of the lexicon models."""

    lexiconPath = Param(Params._dummy(), "lexiconPath", "lexicon table", typeConverter=TypeConverters.toString)
    models = Param(Params._dummy(), "models", "lexicon models to apply", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, lexiconPath=None, models=None, keepCols=None):
        super().__init__()
        self._setDefault(keepCols=[], models=["diseases", "posology", "clinical"])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        lex = df.sparkSession.read.parquet(self.getOrDefault(self.lexiconPath))
        return J.ner(df, lex, self.getOrDefault(self.models), keep=self.keep(), clean=False)


def build_chain(lexicon_path: str, vectors_path: str, weights_path: str, keep=("batch_date", "ids")) -> PipelineModel:
    """Cleaner, sentiment labeler and entity extractor as one fitted chain."""
    keep = list(keep)
    stages = [
        QuoteCleaner(keepCols=keep),
        SentimentLabeler(vectorsPath=vectors_path, weightsPath=weights_path, keepCols=keep),
        EntityExtractor(lexiconPath=lexicon_path, keepCols=[*keep, "sentiment"]),
    ]
    return PipelineModel(stages)


def save_chain(chain: PipelineModel, path: str, tables: dict) -> None:
    """Copy the model tables below ``path`` and save the chain pointing at them."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/tables/{name}")
    for st in chain.stages:
        if isinstance(st, SentimentLabeler):
            st._set(vectorsPath=f"{path}/tables/word_vectors", weightsPath=f"{path}/tables/model_weights")
        if isinstance(st, EntityExtractor):
            st._set(lexiconPath=f"{path}/tables/ner_lexicon")
    chain.write().overwrite().save(f"{path}/chain")


def load_chain(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/chain")


__all__ = ["QuoteCleaner", "SentimentLabeler", "EntityExtractor", "build_chain", "save_chain", "load_chain"]
