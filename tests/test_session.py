from growthlens.session import cluster_conf


def test_cluster_conf_sizes_partitions_from_input_and_slots():
    big = cluster_conf(100 * 10**12, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // (256 * 1024 * 1024))
    small = cluster_conf(10**9, executor_cores=4, executors=10)
    assert int(small["spark.sql.shuffle.partitions"]) == 80  # never fewer than two waves of tasks
    assert big["spark.sql.autoBroadcastJoinThreshold"] == "-1"
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]
