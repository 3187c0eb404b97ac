import pytest
from regforge.plans.tables import read_table
from regforge.session import only_run

#: Small models, so that training takes seconds.
GRIDS = {
    "random_forest": {"num_trees": [3], "max_depth": [3], "min_leaf": [4], "min_split": [2]},
    "gradient_boosting": {"stages": [2], "learning_rate": [0.1], "max_depth": [2], "subsample": [1.0]},
    "linear_regression": {"fit_intercept": [True]},
}


def predictions(df, column="prediction"):
    return {r.id: r[column] for r in df.collect()}


def test_one_run_at_a_time_until_the_lock_is_stale(spark, work_dir):
    with only_run(spark, f"{work_dir}/lock"):
        with pytest.raises(RuntimeError):
            with only_run(spark, f"{work_dir}/lock"):
                pass
        with only_run(spark, f"{work_dir}/lock", stale_hours=0):
            pass
    with only_run(spark, f"{work_dir}/lock"):
        pass
