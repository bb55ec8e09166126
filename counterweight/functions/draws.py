"""Deterministic random values derived by hashing a seed, a salt and a row key.

Unlike ``rand(seed)``, these do not depend on partitioning or on the row order in a retried task.
"""

from counterweight.functions.sql import text_literal


def random_long(seed: int, salt: str, *key: str) -> str:
    return f"xxhash64({int(seed)}L, {text_literal(salt)}, {', '.join(key)})"


def random_unit(seed: int, salt: str, *key: str) -> str:
    """Draw a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_long(seed, salt, *key)}, 11) / {2**53}D)"


def random_index(size: int, seed: int, salt: str, *key: str) -> str:
    """Draw a uniform integer from 0 to ``size - 1``, inclusive."""
    return f"pmod({random_long(seed, salt, *key)}, {int(size)}L)"
