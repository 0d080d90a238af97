"""Session sizing."""

from spokewise.session import input_split_for, shuffle_partitions_for


def test_partitions_grow_with_the_input_and_never_drop_below_the_floor():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 51_200
    assert shuffle_partitions_for(1024**3, target_bytes=1024**2, minimum=1) == 1024


def test_a_large_shuffle_has_blocks_worth_fetching():
    size = 100 * 1024**4
    blocks = shuffle_partitions_for(size) * size // input_split_for(size)
    assert size / blocks > 16 * 1024
