"""Plant operations jobs: polymer dose recommendation and per-machine model promotion."""

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.models.grouped import fit_per_group, predict_from_map
from centrate.models.linear import LIGHT_RIDGE, MIN_TRAINING_ROWS
from centrate.operators.moments import compute_moments_by
from centrate.operators.small_data import join_lookup
from centrate.operators.snapshots import (
    VALUES,
    build_complete_snapshots,
    build_snapshot_maps,
)
from centrate.operators.versions import newest_models
from centrate.plans.features import TRAINING_END
from centrate.plant import (
    OPERATING_STATE,
    POLYMER_FLOW,
    POLYMER_CONCENTRATION,
    SETTINGS,
    SLUDGE_FLOW,
    TURBIDITY,
)
from centrate.schema import MACHINE, PREDICTION, RECORDED_AT
from centrate.sources.tables import (
    load_catalog_ranges,
    load_network_model,
    read_archive,
    read_table,
)
from centrate.storage.table import StoredTable, latest_by, save_table
from centrate.storage.workspace import materialize, resolve_output_folder, scratch_scope

# Predictions that differ by less than this count as equal.
_PREDICTION_TOLERANCE = 1e-9


def recommend_polymer_dose(
    spark: SparkSession, data_dir: str, model_name: str = "selected_net", steps: int = 6
) -> DataFrame:
    """For each snapshot with sludge flow, find the lowest polymer dose that does not increase predicted turbidity.

    Dose is flow times concentration. A grid search tries ``steps`` values of each across their catalog ranges, holding
    the other settings fixed. Doses are compared at six decimal places, with ties broken by lower flow. If no lower
    dose qualifies, the actual dose is recommended. The search adds no shuffle beyond building the snapshots.
    """
    model = load_network_model(spark, data_dir, model_name)
    ranges = load_catalog_ranges(spark, data_dir)
    flow, concentration = wide_columns([POLYMER_FLOW, POLYMER_CONCENTRATION])
    grid_axes = [
        [low + (high - low) * step / (steps - 1) for step in range(steps)]
        for low, high in (ranges[POLYMER_FLOW], ranges[POLYMER_CONCENTRATION])
    ]
    sorted_grid = sorted(
        product(*grid_axes), key=lambda pair: (round(pair[0] * pair[1], 6), pair)
    )
    candidates = F.array(
        *[F.lit(list(pair)) for pair in sorted_grid], F.array(flow, concentration)
    )
    dose = F.col(flow) * F.col(concentration)
    is_baseline = F.col("preference") == len(sorted_grid)
    result_columns = {
        "flow": flow,
        "strength": concentration,
        "dose": dose,
        PREDICTION: "tried",
    }
    required_parameters = [
        *model.features,
        POLYMER_FLOW,
        POLYMER_CONCENTRATION,
        SLUDGE_FLOW,
    ]
    snapshots = build_complete_snapshots(
        read_archive(spark, data_dir), required_parameters
    )
    return (
        snapshots.where(F.col(wide_column(SLUDGE_FLOW)) > 0)
        .withColumns({"dose": dose, PREDICTION: model.prediction()})
        .select("*", F.posexplode(candidates).alias("preference", "trial"))
        .withColumns({flow: F.col("trial")[0], concentration: F.col("trial")[1]})
        .where(is_baseline | (F.round(dose, 6) < F.round("dose", 6)))
        .withColumn("tried", model.prediction())
        .withColumn(
            "rank",
            F.when(
                F.col("tried") <= F.col(PREDICTION) + _PREDICTION_TOLERANCE,
                F.col("preference"),
            ),
        )
        .groupBy(MACHINE, RECORDED_AT, "dose", PREDICTION)
        .agg(
            *[
                F.min_by(column, "rank").alias(f"best_{name}")
                for name, column in result_columns.items()
            ]
        )
    )


@scratch_scope()
def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime = TRAINING_END,
) -> DataFrame:
    """Train a challenger model per machine on data before ``cut``, and promote it if it outperforms the champion.

    The champion is the latest model saved before the cutoff. Both are evaluated on the same holdout snapshots. If a
    machine has no champion, any challenger with a test RMSE is promoted. The ``machine_models`` output table is reset
    to the champions, then the promoted models are upserted. Returns the comparison, also saved as ``decisions``.
    """
    folder = resolve_output_folder(spark, output_dir, "retrain_and_promote")
    model_table = StoredTable(spark, f"{folder}/machine_models", latest_by(MACHINE))
    champions = model_table.replace(
        newest_models(
            read_table(spark, data_dir, "machine_models").where(F.col("saved_at") < cut)
        )
    )
    snapshots = build_snapshot_maps(
        read_archive(spark, data_dir), champions, OPERATING_STATE
    )
    snapshots = snapshots.withColumns(
        {wide_column(name): F.col(VALUES)[name] for name in OPERATING_STATE}
    )
    snapshots = materialize(snapshots, "snapshots")

    moments = compute_moments_by(
        snapshots.where(F.col(RECORDED_AT) < cut), OPERATING_STATE, MACHINE
    )
    model_struct = F.struct(
        F.lit(list(SETTINGS)).alias("feature_names"), "coefficients", "intercept"
    )
    challengers = fit_per_group(
        moments.where(F.col("n") >= MIN_TRAINING_ROWS), MACHINE, LIGHT_RIDGE
    )
    challengers = challengers.select(MACHINE, model_struct.alias("new"))
    model_pairs = materialize(
        champions.select(MACHINE, F.struct("*").alias("old")).join(
            challengers, MACHINE, "full"
        ),
        "models",
    )

    decisions = save_table(
        _compare_champion_challenger(snapshots, model_pairs, cut), f"{folder}/decisions"
    )
    promoted_df = model_pairs.join(decisions.where("promoted"), MACHINE, "left_semi")
    null_model_id = F.lit(None).cast("long").alias("model_id")
    model_table.upsert(
        promoted_df.select(
            MACHINE, F.lit(cut).alias("saved_at"), null_model_id, "new.*"
        ),
        model_table.next_version(),
    )
    return decisions


def _compare_champion_challenger(
    snapshots: DataFrame, model_pairs: DataFrame, cut: datetime
) -> DataFrame:
    label = F.col(wide_column(TURBIDITY))
    errors = {
        f"{version}_error": predict_from_map(F.col(version), F.col(VALUES)) - label
        for version in ("old", "new")
    }
    is_test = (F.col(RECORDED_AT) >= cut) & (F.isnull("old") | F.isnotnull("old_error"))
    metrics = (
        join_lookup(snapshots, model_pairs, [MACHINE], "left")
        .withColumns(errors)
        .groupBy(MACHINE)
        .agg(
            F.count_if(F.col(RECORDED_AT) < cut).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            *[
                F.sqrt(F.avg(F.when(is_test, F.pow(f"{version}_error", 2)))).alias(
                    f"{version}_rmse"
                )
                for version in ("old", "new")
            ],
        )
    )
    should_promote = F.isnotnull("new_rmse") & (
        F.isnull("old_rmse") | (F.col("old_rmse") > F.col("new_rmse"))
    )
    all_machines = model_pairs.select(MACHINE, "old.model_id").join(
        metrics, MACHINE, "full"
    )
    return all_machines.fillna(0, ["n_train", "n_test"]).withColumn(
        "promoted", should_promote
    )
