"""Salt generation, salted hashing and format validation."""

import secrets

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A salt is 16 random bytes and a hash is a SHA-256 digest. Both are encoded as lowercase hex.
SALT_BYTES = 16
SALT_DIGITS = 2 * SALT_BYTES
HASH_DIGITS = 64


def sha256(value: Column) -> Column:
    """Return the hex SHA-256 digest of a value cast to a UTF-8 string."""
    return F.sha2(value.cast("string"), 256)


def salted_hash(value: Column, salt: Column) -> Column:
    """Hash a value with its salt appended, without a separator or trimming. Nulls propagate."""
    return sha256(F.concat(value.cast("string"), salt))


def random_salt(column: Column) -> Column:
    """Generate a salt per row from the OS's secure random source. ``column`` only determines the row count.

    Spark's own random functions are seeded, and the seed is visible in the query plan. Every evaluation
    generates new salts, so the result must be written to storage before it is used.
    """

    @F.pandas_udf("string")
    def generate_salts(batch: pd.Series) -> pd.Series:
        return pd.Series(
            [secrets.token_hex(SALT_BYTES) for _ in range(len(batch))], dtype=object
        )

    return generate_salts.asNondeterministic()(column)


def is_hex(text: Column, num_digits: int) -> Column:
    """Check that a string is exactly ``num_digits`` lowercase hex digits. A trailing newline is rejected."""
    return text.rlike(rf"\A[0-9a-f]{{{num_digits}}}\z")


def match_key(text: Column) -> Column:
    """Return a compact shuffle key that matches only when the full strings are equal.

    Long strings become a prefixed digest, one byte longer than any unhashed key, so the two cannot collide.
    """
    return F.when(
        F.octet_length(text) > HASH_DIGITS, F.concat(F.lit("#"), sha256(text))
    ).otherwise(text)
