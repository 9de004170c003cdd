from __future__ import annotations

import json
from datetime import date

import pytest

from ledgercast import DateWindow, ModelSize, Settings, cli


def test_settings_round_trip_through_json():
    settings = Settings(
        forecast_window=DateWindow(date(2022, 1, 1)), ledgers=("mobile",)
    ).with_full_size_models()
    assert Settings.from_dict(json.loads(json.dumps(settings.to_dict()))) == settings
    regularization = {
        "learning_rate": 0.1,
        "l2": 1,
        "min_gain": 0.5,
        "min_leaf_share": 0.005,
        "validation_percent": 10,
    }
    assert settings.classifier == ModelSize(250, 20, **regularization)
    assert settings.regressor == ModelSize(500, 20, **regularization)


@pytest.mark.parametrize(
    "values",
    [
        {"horizons": 0},
        {"holdout_percent": 101},
        {"ledgers": []},
        {"classifier": {"trees": 0, "depth": 3}},
        {"regressor": {"trees": 5, "depth": 3, "l2": -1}},
        {"label_window": {"start": "2022-01-02", "end": "2022-01-01"}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings.from_dict(values)


def test_runs_job_with_settings_file(spark, messy, tmp_path):
    (tmp_path / "settings.json").write_text(json.dumps({"horizons": 2}))
    paths_by_flag = {
        "--source": messy,
        "--output": tmp_path / "out",
        "--settings": tmp_path / "settings.json",
    }
    flags = [f"{flag}={path}" for flag, path in paths_by_flag.items()]
    cli.main(["build_order_risk_table", f"--save={tmp_path}/result", *flags])
    assert spark.read.parquet(f"{tmp_path}/result").columns == [
        "order_id",
        "account_id",
        "mtt_rk_01",
        "mtt_rk_02",
    ]
    assert (tmp_path / "out" / "order_risk").is_dir()


def test_run_command_requires_output_directory(messy):
    with pytest.raises(SystemExit):
        cli.main(["run", "--source", messy])
