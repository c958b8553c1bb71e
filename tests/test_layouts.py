from spendcast.models.base import TREE_LAYOUT


def test_tree_layout_caps_partition_count_until_size_limit_is_exceeded():
    partition_counts = [
        TREE_LAYOUT.partitions(num_rows)
        for num_rows in (1, 8_192, 150_000, 9_000_000, 90_000_000)
    ]
    assert partition_counts == [1, 1, 12, 12, 115]
