"""Order-independent digests for finding groups with identical values without collecting them."""

from tilltrail.functions.numbers import decimal_sum

_SEEDS = (1, 2, 3)


def multiset_digest(value: str) -> str:
    """Aggregate non-null values into a digest that depends on their frequencies but not their order.

    Each value contributes 192 hash bits to the sums, so accidental collisions are negligible at any data size.
    """
    hash_sums = [
        decimal_sum(f"if({value} IS NULL, NULL, xxhash64({seed}, {value}))")
        for seed in _SEEDS
    ]
    return f"concat_ws(' ', {', '.join(hash_sums)})"
