from edgeloom.llm.groups import join_groups


def test_join_with_few_small_groups_does_not_shuffle_members(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    members = spark.range(0, 900, 1, 3).selectExpr(
        "id % 7 AS key", "spark_partition_id() AS home"
    )
    groups = members.groupBy("key").count().withColumnRenamed("count", "n_members")
    joined = join_groups(members, groups.filter("key > 0"), "key")
    rows = joined.selectExpr("home", "spark_partition_id() AS task").collect()
    assert len(rows) == 771 and all(row.home == row.task for row in rows)
