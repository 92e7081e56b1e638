"""Column names, string representations and hashes for composite keys."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.schema import LOG_ORDER

Keys = str | Sequence[str]

HASH_BUCKETS = 2**26


def as_keys(keys: Keys) -> tuple[str, ...]:
    """Normalize a column name or a sequence of names to a tuple."""
    return (keys,) if isinstance(keys, str) else tuple(keys)


def key_name(keys: Keys, *suffixes: str) -> str:
    """Build a derived column name, e.g. 'ip_app_ce' from ('ip', 'app') and 'ce'."""
    return "_".join((*as_keys(keys), *suffixes))


def sort_key(order_by: Sequence[str]) -> Column:
    """Combine the ordering columns into a single sort key for `min_by` and `max_by`.

    These use hash aggregation only if the key is numeric; a struct forces sort-based aggregation.
    """
    if tuple(order_by) == LOG_ORDER:
        log_no, row_id = map(F.col, LOG_ORDER)
        return log_no * F.lit(Decimal(2**64)) + row_id
    return F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])


def crossed(keys: Keys) -> Column:
    """Concatenate the key columns, with '_' after each value and 'nan' for null, e.g. '3_nan_'."""
    values = [
        F.coalesce(F.col(key).cast("string"), F.lit("nan")) for key in as_keys(keys)
    ]
    return F.concat_ws("_", *values, F.lit(""))


def hash_bucket(text: Column, n_buckets: int = HASH_BUCKETS) -> Column:
    """Hash a string to a bucket in [0, `n_buckets`), deterministically across runs and machines."""
    return F.pmod(F.xxhash64(text), F.lit(n_buckets)).cast("int")


def seeded_hash(seed: int, salt: str, *columns: str) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash of the seed and the column values.

    Unlike `rand`, it is stable across task retries and changes in partitioning or row order.
    Different salts give independent values for the same seed.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *columns)
