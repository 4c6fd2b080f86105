"""Record id decoding, content hashing and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Twelve base-36 digits always fit in 64 bits.
_ID_DIGITS = r"(?:\A|_)([0-9A-Za-z]{1,12})\z"

# Thirteen hexadecimal digits always fit in the mantissa of a double.
_UNIFORM_HASH_DIGITS = 13


def decode_id(encoded_id: Column | str) -> Column:
    """Decode a base-36 id such as `98a` or `t3_98a` to a long, or null if it is invalid."""
    return F.conv(F.regexp_extract(encoded_id, _ID_DIGITS, 1), 36, 10).try_cast("long")


def content_hash(value: Column | str) -> Column:
    """Return a 128-bit hash of a string or array for use as a compact shuffle key.

    The probability of any accidental collision among a trillion values is about 1e-15.
    """
    hex_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), value)), 16, "0") for seed in (0, 1)
    )
    # Make the key non-nullable, or every join on it would compute it twice to filter out nulls.
    return F.coalesce(F.unhex(F.concat(*hex_parts)), F.lit(b""))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and keys.

    Unlike `rand`, the result is stable across retries, partitioning and row order, and can be
    reproduced by any tool that supports MD5.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *keys))
    return (
        F.conv(F.substring(digest, 1, _UNIFORM_HASH_DIGITS), 16, 10).cast("long")
        / 16.0**_UNIFORM_HASH_DIGITS
    )
