"""Import and export of linear models for Spark MLlib applications that do not depend on this library."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.config import ConfigError
from centrate.functions.names import exact_column, quoted, wide_column, wide_columns
from centrate.functions.values import all_finite
from centrate.models.elastic_net import ElasticNetParams
from centrate.models.linear import LinearModel
from centrate.models.scaler import Scaler
from centrate.models.store import UnknownModelError
from centrate.operators.moments import Moments
from centrate.storage import files


def with_parameter_names(df: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Rename wide-format columns to their exact parameter names, as the pipeline expects."""
    return df.withColumnsRenamed({wide_column(name): name for name in parameters})


def fit_pipeline(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: ElasticNetParams,
    scale: bool = True,
) -> PipelineModel:
    """Fit a standard MLlib pipeline (assembler, scaler, regression) to a wide DataFrame of finite values.

    The pipeline's input columns are the feature names. It keeps rows with missing values and predicts NaN for them.
    """
    stages = [
        _build_assembler(features, "assembled"),
        StandardScaler(
            inputCol="assembled", outputCol="scaled", withMean=scale, withStd=scale
        ),
        _build_regression("scaled", label, params),
    ]
    return Pipeline(stages=stages).fit(with_parameter_names(df, features))


def fit_unscaled_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: ElasticNetParams,
    moments: Moments,
) -> LinearRegressionModel:
    """Fit a regression on an unscaled ``features`` vector column, given the moments of the features and label.

    Constant features are set to zero first, or MLlib would fit the numerical noise in their variance.
    """
    constant_features = [
        name for name, stddev in zip(features, moments.stddevs) if not stddev
    ]
    df = with_parameter_names(
        df.withColumns(dict.fromkeys(wide_columns(constant_features), F.lit(0.0))),
        features,
    )
    return _build_regression("features", label, params).fit(
        _build_assembler(features, "features").transform(df)
    )


def save_portable(
    spark: SparkSession, model: PipelineModel | LinearRegressionModel, model_dir: str
) -> str:
    """Save the model to a new version subdirectory, superseding earlier versions, and return its path.

    MLlib's overwrite mode deletes the existing model first, so a failed save would leave no model at all.
    """
    path = f"{model_dir}/v{max(_versions(spark, model_dir), default=-1) + 1:08d}"
    model.save(path)
    files.touch(spark, f"{path}/_SUCCESS")
    return path


def resolve_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest version committed by ``save_portable``, falling back to ``model_dir`` itself."""
    for version in sorted(_versions(spark, model_dir), reverse=True):
        if files.exists(spark, f"{model_dir}/v{version:08d}/_SUCCESS"):
            return f"{model_dir}/v{version:08d}"
    if not files.exists(spark, f"{model_dir}/metadata"):
        raise UnknownModelError(f"no MLlib model is saved in {model_dir}")
    return model_dir


@dataclass(frozen=True)
class PortableModel:
    """An MLlib pipeline whose input columns are its feature names, applied without conversion."""

    features: tuple[str, ...]
    pipeline: PipelineModel

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, features: Sequence[str] | None = None
    ) -> Self:
        """Load a pipeline that starts with an assembler, or a standalone regression given its ordered ``features``."""
        path = resolve_model_path(spark, model_dir)
        if files.exists(spark, f"{path}/stages"):
            assembler, *stages = PipelineModel.load(path).stages
            if not isinstance(assembler, VectorAssembler):
                raise ConfigError(
                    f"the pipeline in {model_dir} does not start by assembling its features"
                )
            model_features = tuple(map(_unquote, assembler.getInputCols()))
            features_col = assembler.getOutputCol()
            if features is not None and sorted(features) != sorted(model_features):
                raise ConfigError(
                    f"the pipeline in {model_dir} has other features: {', '.join(model_features)}"
                )
        else:
            stages = [LinearRegressionModel.load(path)]
            model_features = tuple(features or ())
            features_col = stages[0].getFeaturesCol()
            _check_feature_count(stages[0], model_features)
        return cls(
            model_features,
            PipelineModel([_build_assembler(model_features, features_col), *stages]),
        )

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions to a wide DataFrame as ``output_col``; NaN unless all features are finite."""
        inputs = [
            F.col(wide_column(feature)).alias(feature)
            for feature in dict.fromkeys(self.features)
        ]
        scored_df = self.pipeline.transform(
            df.select(F.struct("*").alias("_row"), *inputs)
        )
        prediction = exact_column(self.pipeline.stages[-1].getPredictionCol())
        is_complete = all_finite(map(exact_column, self.features))
        return scored_df.select(
            "_row.*",
            F.when(is_complete, prediction).otherwise(math.nan).alias(output_col),
        )


def from_mllib_regression(model: LinearRegressionModel, scaler: Scaler) -> LinearModel:
    """Convert an MLlib model to a ``LinearModel``. ``scaler`` supplies the feature names and scaling that it lacks."""
    _check_feature_count(model, scaler.feature_names)
    return LinearModel(
        scaler, tuple(model.coefficients.toArray().tolist()), model.intercept
    )


def _build_assembler(features: Sequence[str], output_col: str) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(map(quoted, features)),
        outputCol=output_col,
        handleInvalid="keep",
    )


def _build_regression(
    features_col: str, label: str, params: ElasticNetParams
) -> LinearRegression:
    return LinearRegression(
        featuresCol=features_col,
        labelCol=wide_column(label),
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net,
        # The tuned ``max_iter`` is for our own solver. MLlib takes smaller steps and needs more to reach the same model.
        maxIter=10_000,
        tol=1e-12,
    )


def _check_feature_count(model: LinearRegressionModel, features: Sequence[str]) -> None:
    if model.numFeatures != len(features):
        raise ConfigError(
            f"the model has {model.numFeatures} features, not {len(features)}"
        )


def _unquote(column: str) -> str:
    return (
        column[1:-1].replace("``", "`")
        if re.fullmatch("`.*`", column, re.DOTALL)
        else column
    )


def _versions(spark: SparkSession, model_dir: str) -> list[int]:
    return [
        int(name[1:])
        for name in files.children(spark, model_dir)
        if re.fullmatch(r"v\d+", name)
    ]
