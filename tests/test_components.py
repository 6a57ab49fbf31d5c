from verba.operators.components import connected_components


def test_smallest_reachable_node_names_the_component(spark):
    links = spark.createDataFrame([(9, 8), (8, 7), (7, 3), (3, 9), (20, 21), (5, 5), (None, 4), (21, 20)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(3, 3), (7, 3), (8, 3), (9, 3), (20, 20), (21, 20)}
    assert connected_components(links.limit(0)).count() == 0
