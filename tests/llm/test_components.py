import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import reference_components
from tillroll.llm import components
from tillroll.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
)


def expected_components(edges):
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    return sorted((node, root) for node, root in component_ids.items() if node != root)


def to_pairs(table):
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def test_handles_long_chains_stars_self_loops_and_nulls(strained):
    random_ids = random.Random(1).sample(range(-(2**62), 2**62 - 1), 300)
    edges = [
        *zip(random_ids, random_ids[1:]),
        *((node, node + 1) for node in range(200)),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    edges_df = strained.createDataFrame([*edges, *edges[:9], (None, 3)], EDGE_SCHEMA)
    assert sorted(collect_rows(connected_components(edges_df))) == expected_components(
        edges
    )


def test_empty_input_returns_no_rows(spark):
    assert connected_components(spark.createDataFrame([], EDGE_SCHEMA)).count() == 0


EDGE_LISTS = st.lists(
    st.tuples(st.integers(0, 60), st.integers(0, 60)).filter(
        lambda edge: edge[0] != edge[1]
    ),
    min_size=1,
)


@given(EDGE_LISTS)
@settings(deadline=None)
def test_spanning_forest_edges_point_to_min_node(edges):
    assert to_pairs(build_spanning_forest(*np.array(edges).T)) == expected_components(
        edges
    )


@given(EDGE_LISTS, st.integers(1, 12))
@settings(deadline=None, max_examples=300)
def test_iterations_converge_to_components_without_increasing_edge_count(
    edges, n_partitions
):
    def apply_per_partition(rows, step):
        """Apply ``step`` to each partition. A row's optional third field also routes it to its parent's partition."""
        partitions = defaultdict(list)
        for node, parent, *send_to_parent in rows:
            record = {
                "node": node,
                "parent": parent,
                "node_home": node % n_partitions,
                "parent_home": parent % n_partitions,
            }
            for partition_id in {
                node % n_partitions,
                (parent if any(send_to_parent) else node) % n_partitions,
            }:
                partitions[partition_id].append(
                    {**record, "home": partition_id, "from_home": any(send_to_parent)}
                )
        return [
            tuple(row.values())
            for partition in partitions.values()
            for row in step(pa.Table.from_pylist(partition)).to_pylist()
        ]

    state = [(max(edge), min(edge)) for edge in edges]
    for _ in range(12):
        step_output = apply_per_partition(
            apply_per_partition(state, components._merge_parents),
            components._compress_paths,
        )
        state = [row for row in step_output if not row[2]]
        assert len(state) <= len(edges)
        if state == step_output:
            break
    assert sorted(
        apply_per_partition(state, components._label_components)
    ) == expected_components(edges)
