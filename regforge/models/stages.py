"""Pipeline stages that replay the fitted preparation.

Each stage is a small ``Transformer`` whose ``_transform`` only builds column
expressions, so the work runs JVM-side inside whole-stage code generation.
They are persisted with ``DefaultParamsWritable`` as part of the saved
``PipelineModel``: loading the model restores the fills learned on training
rows, the derived features and the feature list, and scoring (batch or
streaming) applies exactly what training learned.
"""

from __future__ import annotations

import json

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regforge.functions.columns import field_type, is_fractional
from regforge.operators.cleaning import apply_fills
from regforge.operators.preparation import derive_features


class FillMissing(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace NULLs with fitted values (NaN is kept)."""

    fills = Param(Params._dummy(), "fills", "JSON object of column -> fill value",
                  typeConverter=TypeConverters.toString)

    def __init__(self, fills: dict | None = None):
        super().__init__()
        self._setDefault(fills="{}")
        if fills is not None:
            self._set(fills=json.dumps(fills))

    def fill_values(self) -> dict:
        return json.loads(self.getOrDefault(self.fills))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_fills(dataset, self.fill_values())


class DeriveFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Calendar parts of the timestamp and squares of chosen columns."""

    timestampCol = Param(Params._dummy(), "timestampCol", "timestamp column, '' for none",
                         typeConverter=TypeConverters.toString)
    squaredCols = Param(Params._dummy(), "squaredCols", "columns that get squares",
                        typeConverter=TypeConverters.toListString)

    def __init__(self, timestampCol: str = "timestamp", squaredCols: list | None = None):
        super().__init__()
        self._setDefault(timestampCol="timestamp", squaredCols=[])
        self._set(timestampCol=timestampCol or "", squaredCols=list(squaredCols or []))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ts = self.getOrDefault(self.timestampCol) or None
        return derive_features(dataset, ts, self.getOrDefault(self.squaredCols))


class GuardPrediction(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """NULL prediction for rows with a NULL or NaN feature; drops the vector.

    The assembler keeps such rows (as NaN) so that no row is lost; this stage
    makes their prediction NULL rather than a number computed from a gap.
    """

    featureCols = Param(Params._dummy(), "featureCols", "model feature columns",
                        typeConverter=TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column",
                          typeConverter=TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "assembled vector column to drop",
                      typeConverter=TypeConverters.toString)

    def __init__(self, featureCols: list | None = None, predictionCol: str = "prediction",
                 vectorCol: str = "features"):
        super().__init__()
        self._setDefault(featureCols=[], predictionCol="prediction", vectorCol="features")
        self._set(featureCols=list(featureCols or []), predictionCol=predictionCol,
                  vectorCol=vectorCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        complete = complete_rows_condition(dataset, self.getOrDefault(self.featureCols))
        pred = self.getOrDefault(self.predictionCol)
        vector = self.getOrDefault(self.vectorCol)
        out = dataset.withColumn(pred, F.when(complete, F.col(pred).cast("double")))
        return out.drop(vector) if vector in out.columns else out


def complete_rows_condition(df: DataFrame, columns) -> F.Column:
    """True where every listed column is non-NULL and not NaN."""
    cond = F.lit(True)
    for c in columns:
        col = F.col(c)
        ok = col.isNotNull()
        if is_fractional(field_type(df, c)):
            ok = ok & ~F.isnan(col)
        cond = cond & ok
    return cond
