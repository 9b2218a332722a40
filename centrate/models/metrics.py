"""Regression evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centrate.functions.values import has_multiple_values


def regression_metrics(label: Column | str, prediction: Column | str) -> list[Column]:
    """Return single-pass aggregate expressions for ``n_scored``, ``mse``, ``rmse``, ``mae``, ``bias`` and ``r2``.

    Rows with a null label or prediction are ignored. If none remain, all but ``n_scored`` are null.
    ``r2`` is also null for a constant label.
    """
    label, prediction = (
        F.col(value) if isinstance(value, str) else value
        for value in (label, prediction)
    )
    error = prediction - label
    scored_label = F.when(error.isNotNull(), label)
    mse = F.avg(error * error)
    return [
        F.count(error).alias("n_scored"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.when(
            has_multiple_values(scored_label),
            1 - F.try_divide(mse, F.var_pop(scored_label)),
        ).alias("r2"),
    ]
