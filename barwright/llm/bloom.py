"""A Bloom filter in built-in functions, to keep most texts out of a shuffle.

The filter is a table of at most ``FILTER_WORDS`` 64-bit words however many keys it holds, so it is
always safe to broadcast. It lets one stranger in a hundred through at three million keys and a
third at thirty million. Beyond that it fills up, and the exact step that follows sees every row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import unique_column_name

FILTER_WORDS = 2**20


def bloom_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose column ``key`` occurs in ``keys``, and by chance a few others."""
    return _bloom_join(rows, keys, key, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Exactly the ``rows`` that ``possibly_among`` leaves out."""
    return _bloom_join(rows, keys, key, "left_anti")


def _bloom_join(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    hashed = F.xxhash64(F.col(key).cast(keys.schema[key].dataType))

    def bit(shift: int) -> Column:
        place = F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    word = F.pmod(hashed, F.lit(FILTER_WORDS))
    mask = bit(40).bitwiseOR(bit(50))
    number = unique_column_name(rows, "word")
    bits = unique_column_name(rows, "bits")
    table = keys.groupBy(word.alias(number)).agg(F.bit_or(mask).alias(bits))
    hit = (word == F.col(number)) & (F.col(bits).bitwiseAND(mask) == mask)
    return rows.join(F.broadcast(table), hit, how)
