import numpy as np
import pytest

from lanewise import cli
from lanewise.models.speed import LABEL, LINEAR_FEATURES
from lanewise.operators.grouping import with_row_numbers
from lanewise.plans import loading
from tests.support import connect_duckdb, rows_of


def test_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_numbers(
        spark.range(0, 3000, 3).repartition(5), ["id"], "number"
    )
    assert rows_of(numbered_df) == [(3 * i, i + 1) for i in range(1000)]


def test_speed_study_matches_numpy_least_squares(spark, sample_dir):
    samples = connect_duckdb(sample_dir).sql(loading.EDITED_SAMPLES_SQL).df().dropna()
    train, test = (
        samples[samples.is_train == is_train].assign(one=1)
        for is_train in (True, False)
    )
    design_cols = ["one", *LINEAR_FEATURES]
    expected = test[design_cols] @ np.linalg.lstsq(train[design_cols], train[LABEL])[0]

    result = loading.speed_study(spark, sample_dir).orderBy("sample_id").toPandas()
    lineage_cols = ["sample_id", "file_id", "line_no"]
    assert list(result) == [*lineage_cols, "actual", "predicted", "test_mse"]
    assert (result.actual % 1 != 0).any()
    np.testing.assert_array_equal(
        result[[*lineage_cols, "actual"]], test[[*lineage_cols, LABEL]]
    )
    np.testing.assert_allclose(result.predicted, expected, rtol=1e-8)
    np.testing.assert_allclose(
        result.test_mse, np.mean((expected - test[LABEL]) ** 2), rtol=1e-8
    )


def test_speed_command_accepts_label_feature_and_outlier_columns(
    spark, tmp_path, capsys
):
    # Synthetic export: perfectly linear data with ten outliers, a non-numeric value and a truncated row.
    lines = [f"{x},{x / 2 + 1 if x % 10 else 9999}" for x in range(100)]
    (tmp_path / "log.csv").write_text(
        "\n".join(["Load,Top-Speed", *lines, "5,n/a", "7"])
    )
    path_args = [f"--files={tmp_path / 'log.csv'}", f"--output={tmp_path / 'out'}"]
    cli.main(
        [
            "speed",
            *path_args,
            "--label=top_speed",
            "--features=load",
            "--outliers=top_speed",
        ]
    )
    assert "rmse" in capsys.readouterr().out

    samples, quarantine, metrics = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("samples", "quarantine", "error")
    )
    assert rows_of(samples, "sample_id", "line_no") == [
        (n, n + 1) for n in range(1, 102)
    ]
    assert rows_of(quarantine, "line_no", "line") == [(103, "7")]
    assert metrics.first().mse == pytest.approx(0, abs=1e-12)
    with pytest.raises(ValueError, match="another job"):
        cli.main(["speed", *path_args])
