from pyspark.sql import functions as F

from edgeloom.operators import learning
from tests import graphs, models
from tests.graphs import collect_sorted, table


def test_edge_features_are_computed_once_for_training_and_scoring(spark, monkeypatch):
    edges = graphs.random_graph(60, 150, 1)
    n_feature_rows = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: n_feature_rows.add(1) or value, "bigint", useArrow=False
    )
    original_edge_triplets = learning.edge_triplets
    monkeypatch.setattr(
        learning,
        "edge_triplets",
        lambda *args: original_edge_triplets(*args).withColumn(
            "src_degree", counting_udf("src_degree")
        ),
    )
    training_matching = table(spark, models.greedy_matching(edges))
    rows = collect_sorted(
        learning.learned_priority_matching(table(spark, edges), training_matching)
    )
    scores = {row[:2]: row[3] for row in rows}
    expected = models.greedy_matching(edges, lambda edge: -scores[edge])
    assert [row[:2] for row in rows if row[4]] == expected
    assert n_feature_rows.value == len(edges)
