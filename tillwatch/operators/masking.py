"""Mask PII with deterministic keyed tokens that hide the values but remain usable as join keys."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, sha2, unhex, when

from tillwatch.frames import create_literal_df

# Columns that identify a card or a person, tokenized in any table that contains them.
TOKENIZED_COLUMNS = (
    "card_num",
    "account",
    "client",
    "client_id",
    "last_name",
    "first_name",
    "patronymic",
    "phone",
)
PASSPORTS = ("passport_num", "passport")
ERASED_COLUMNS = ("date_of_birth",)

# The block size of SHA-256, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


class Masker:
    """Tokenizes values with HMAC-SHA-256 under one secret, using only built-in Spark functions."""

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("without a secret anyone could compute the tokens")
        key = secret.encode()
        key = (sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
            _BLOCK_BYTES, b"\0"
        )
        # Pass the keys as data rather than literals to keep them out of query plans and event logs.
        self._inner, self._outer = (
            create_literal_df(
                spark, [[bytes(byte ^ padding for byte in key)]], "key binary"
            ).scalar()
            for padding in _HMAC_PADS
        )

    def token(self, value: Column) -> Column:
        """Return the hex-encoded token for a string. Nulls and empty strings are unchanged."""
        inner_hash = unhex(sha2(concat(self._inner, value.cast("binary")), 256))
        return when(value != "", sha2(concat(self._outer, inner_hash), 256)).otherwise(
            value
        )

    def mask(self, df: DataFrame) -> DataFrame:
        """Mask PII columns, preserving types. Spaces are removed from passport numbers first."""
        masked_columns = {}
        for name, dtype in df.dtypes:
            if name in TOKENIZED_COLUMNS:
                masked_columns[name] = self.token(col(name))
            elif name in PASSPORTS:
                masked_columns[name] = self.token(replace(name, lit(" "), lit("")))
            elif name in ERASED_COLUMNS:
                masked_columns[name] = lit(None).cast(dtype)
        return df.withColumns(masked_columns)
