"""SQL expressions for deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand(seed)``, the values are stable across repartitioning and task retries.
"""

from collections.abc import Iterable

from millrace.functions.sql import literal, quoted

Seed = int | str


def random_bits(seed: Seed, key: str) -> str:
    """Generate a uniformly distributed signed 64-bit integer."""
    return f"xxhash64({literal(seed)}, {key})"


def uniform(seed: Seed, key: str) -> str:
    """Generate a uniform double in [0, 1) that is monotonic in ``random_bits``."""
    return f"(shiftright({random_bits(seed, key)}, 11) * {literal(2.0**-53)} + 0.5D)"


def standard_normal(seed: Seed, key: str) -> str:
    """Generate a standard normal double using the Box-Muller transform."""
    radius = uniform(f"{seed}/radius", key)
    angle = uniform(f"{seed}/angle", key)
    return f"(sqrt(-2 * ln(1 - {radius})) * cos(2 * pi() * {angle}))"


def content_hash(column_names: Iterable[str]) -> str:
    """Build an aggregate that computes an order-independent hash of a set of distinct rows."""
    return f"coalesce(bit_xor(xxhash64({', '.join(map(quoted, column_names))})), 0L)"
