import itertools
import random

from quayside.operators.components import connected_components
from quayside.session import overriding
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows


def test_paths_stars_and_cycles_are_labelled_with_their_minimum_node(spark):
    nodes = [f"n{n:03}" for n in range(400)]
    random.Random(5).shuffle(nodes)
    path = nodes[:120]
    star = nodes[120:380]
    cycle = nodes[380:]
    edges = [
        *itertools.pairwise(path),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle + cycle),
        ("alone", "alone"),
    ]
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]

    # Use tiny batches so task-local merging cannot do the work of the distributed iterations.
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result = connected_components(from_records(spark, edges, "a string, b string"))
    assert_same_rows(result, expected)


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(from_records(spark, [], "a long, b long")).isEmpty()
