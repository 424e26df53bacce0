from faregrid.tuning import LEAST_BLOCK_BYTES, MIB, cluster_settings, shuffle_partitions_for


def test_partitions_scale_with_input():
    assert shuffle_partitions_for(10 * MIB) == 200
    hundred_tib = 100 * 1024**4
    settings = cluster_settings(hundred_tib)
    splits = hundred_tib / int(settings["spark.sql.files.maxPartitionBytes"])
    blocks = splits * int(settings["spark.sql.shuffle.partitions"])
    assert hundred_tib / blocks > 0.99 * LEAST_BLOCK_BYTES
    assert int(settings["spark.sql.files.maxPartitionBytes"]) < 1100 * MIB


def test_settings_apply_to_a_session(spark):
    from faregrid.tuning import apply_cluster_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        apply_cluster_settings(spark, 10 * MIB)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * MIB))
