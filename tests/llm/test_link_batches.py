import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.link_batches import CELL_DTYPE, partition_cells, build_link_rows


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-4, 4), st.booleans(), st.booleans()),
        min_size=1,
        max_size=30,
    ),
    st.randoms(),
)
def test_links_cell_to_all_earlier_cells_or_only_first_when_crowded(cell_specs, rng):
    """Cell n is anchored at position n. The first two cells have a null doc_id, and signature 4 is a hot key."""
    cells = np.zeros(len(cell_specs), CELL_DTYPE)
    indices = np.arange(len(cell_specs))
    cells["signature"], cells["is_anchored"], cells["is_wanted"] = zip(*cell_specs)
    cells["has_id"], cells["doc_id"], cells["anchor"] = (
        indices > 1,
        (indices // 2 - 5) * (indices > 1),
        indices,
    )
    batches = np.array_split(cells[rng.sample(range(len(cells)), len(cells))], 3)
    links = build_link_rows(
        5, [4], pa.Table.from_batches(partition_cells(3, {4: 2}, batches))
    ).to_pylist()

    # The first cell of a hot signature is emitted even if is_wanted is false, since other partitions may need it.
    expected = []
    for n in np.union1d(
        indices[cells["is_wanted"]], indices[cells["signature"] == 4][:1]
    ):
        group = indices[cells["signature"] == cells["signature"][n]]
        weighted_count = sum(
            1 if is_anchored else 5 for is_anchored in cells["is_anchored"][group]
        )
        if cells["signature"][n] == 4 or weighted_count > 5:
            expected.append((n, group[0], True))
        elif weighted_count > 1:
            expected += [
                (n, partner, False) for partner in list(group[group < n]) or [n]
            ]
    assert (
        sorted(
            (row["anchor"], row["partner"]["anchor"], row["is_crowded"])
            for row in links
        )
        == expected
    )
    assert all((row["key"]["doc_id"] is None) == (row["anchor"] < 2) for row in links)


def test_only_hot_signatures_are_salted_across_buckets():
    cells = np.zeros(4_000, CELL_DTYPE)
    cells["signature"], cells["doc_id"] = np.repeat([-7, 9], 2_000), np.arange(4_000)
    partitioned = pa.Table.from_batches(partition_cells(300, {-7: 10}, [cells]))
    buckets = [
        np.frombuffer(payload, CELL_DTYPE)["signature"]
        for payload in partitioned["cells"].to_pylist()
    ]
    hot_sizes, other_sizes = (
        [n for bucket in buckets if (n := (bucket == signature).sum())]
        for signature in (-7, 9)
    )
    assert (len(hot_sizes), sum(hot_sizes), other_sizes) == (
        10,
        2_000,
        [2_000],
    ) and max(hot_sizes) < 300
