"""Numbered versions, and the chargeback model that scoring takes from them."""

import os

from chronofeat.plans import model
from chronofeat.session import fresh_folder, lasting_folder
from chronofeat.sinks.online import read_online_table, write_online_table
from chronofeat.sinks.versions import new_version, newest_version


def test_readers_pass_over_unfinished_versions(spark):
    table = fresh_folder(spark, "online")
    assert read_online_table(spark, table) is None
    for n in (1, 2):
        assert write_online_table(spark.createDataFrame([("a", n)], "cpf string, n int"), table).first().n == n
    os.makedirs(f"{table}/version=3")
    assert read_online_table(spark, table).first().n == 2
    assert new_version(spark, table).endswith("version=4")


def test_scoring_uses_the_trained_model(spark, data_dir, monkeypatch):
    tables = os.path.join(data_dir, "sf0.01")
    scores = model.chargeback_model_training(spark, tables)
    assert scores.where("score not between 0 and 1").isEmpty() and not scores.isEmpty()
    saved = newest_version(spark, lasting_folder(spark, model.MODELS), "metrics/_SUCCESS")
    assert spark.read.json(f"{saved}/metrics").first().held_out_roc_auc >= 0.6
    monkeypatch.setattr(model, "train_and_score", None)  # scoring must not train again
    served = model.chargeback_scoring_serving(spark, tables)
    assert served.count() == served.select("user_id").distinct().count() > 0
