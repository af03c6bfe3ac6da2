from lexirank.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (502, 501), (600, 600)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long"), spark).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500, 502: 500, 600: 600}
