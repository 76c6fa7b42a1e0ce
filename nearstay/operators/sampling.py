"""Deterministic samples, train/test splits and folds.

A row's assignment depends only on its key and the seed. It is therefore stable across reruns, task
retries, repartitioning and added rows, which `DataFrame.sample` and `randomSplit` don't guarantee.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double


def _uniform_hash(key: str, seed: int, salt: str) -> str:
    """Return SQL for a uniform value in [0, 1), independent across keys, seeds and salts."""
    return f"(shiftrightunsigned(xxhash64('{salt}', {seed}L, {key}), 11) / {double(2**53)})"


def sample_rows(
    rows: DataFrame, key: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample each key with probability `fraction`, keeping all rows of the sampled keys."""
    return rows.filter(f"{_uniform_hash(key, seed, 'sample')} < {double(fraction)}")


def with_split(
    rows: DataFrame, key: str = "id", train_fraction: float = 0.8, seed: int = 11
) -> DataFrame:
    """Add `split`, either train or test. All rows of a key are in the same split."""
    in_train = f"{_uniform_hash(key, seed, 'split')} < {double(train_fraction)}"
    return rows.withColumn("split", F.expr(f"if({in_train}, 'train', 'test')"))


def with_fold(
    rows: DataFrame, num_folds: int, key: str = "id", seed: int = 11
) -> DataFrame:
    """Add `fold`, from 1 to `num_folds`. All rows of a key are in the same fold."""
    return rows.withColumn(
        "fold", F.expr(f"1 + int({num_folds} * {_uniform_hash(key, seed, 'fold')})")
    )
