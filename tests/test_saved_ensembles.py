"""Ensembles saved under a name forecast later without being trained again."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from inputs import data_dir
from reachcast.plans import reports
from reachcast.plans.boosting import BoostingParams
from reachcast.plans.training import out_of_fold
from reachcast.session import work_path


def test_unknown_name_is_refused(spark):
    with pytest.raises(ValueError, match="no ensemble"):
        reports.load_named_ensemble(spark, data_dir("sf0.01"), "never saved")


def test_saved_ensemble_is_used_again(spark, monkeypatch):
    root, few = data_dir("sf0.01"), BoostingParams(rounds=2)
    first = reports.forecast_with_named_ensemble(spark, root, "short", params=few).collect()
    monkeypatch.setattr(reports, "cross_validate", None)  # a second training would fail
    again = reports.forecast_with_named_ensemble(spark, root, "short", params=few).collect()
    assert first and sorted(first) == sorted(again)
    labelled = {r[0] for r in spark.read.parquet(f"{root}/answers.parquet").select("campaign_id").collect()}
    assert not labelled & {r["campaign_id"] for r in first}
    assert all(0 <= r[t] <= 1 for r in first for t in reports.TARGETS)
    lines = open(work_path(spark, root, "forecast-short.tsv")).read().splitlines()
    assert len(lines) == len(first) + 1


def test_training_follows_the_tables_and_forecasts_the_name(spark, tmp_path, monkeypatch):
    root, few = str(tmp_path / "in"), BoostingParams(rounds=2, min_rows_per_leaf=1)
    shutil.copytree(data_dir("sf0.001"), root, copy_function=shutil.copyfile)
    tmp_path.joinpath("in").chmod(0o755)

    def trained():
        reports.train_reach_model(spark, root, params=few)
        return reports.named_folder(spark, root, reports.CURRENT)

    def fitted(path):
        return {(r["campaign_id"], r["target"]): r["p"] for r in out_of_fold(spark, path).collect()}

    first = trained()
    assert trained() == first
    before = sorted(reports.forecast_reach(spark, root).collect())
    # The same labels and campaigns, with another log.
    log = pq.read_table(f"{root}/impressions.parquet")
    pq.write_table(log.filter(pc.less(log["hour"], pc.quantile(log["hour"], 0.3)[0])), f"{root}/impressions.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(reports, "cross_validate", None)  # forecasts do not train
        after = sorted(reports.forecast_reach(spark, root).collect())
        reports.score_campaigns(spark, root).collect()
    assert [r[0] for r in after] == [r[0] for r in before] and after != before
    second = trained()
    assert second != first and fitted(second) != fitted(first)
