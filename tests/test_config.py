"""Session settings and the shared working folder."""

from reelstats import config


def test_shared_dir_is_the_checkpoint_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert config.shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
    assert config.subdir(spark, "a", "b") == f"{configured.rstrip('/')}/a/b"
    first, second = config.fresh_dir(spark, "x"), config.fresh_dir(spark, "x")
    assert first != second and first.startswith(config.subdir(spark, "x"))


def test_cluster_settings_are_complete_strings():
    assert all(isinstance(v, str) and v for v in config.CLUSTER_CONF.values())
    assert config.CLUSTER_CONF["spark.sql.streaming.stateStore.providerClass"].endswith(
        "RocksDBStateStoreProvider")
    assert config.RECOMMENDED_CONF["spark.ui.enabled"] == "false"
