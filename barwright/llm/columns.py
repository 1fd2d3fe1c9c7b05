"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column, pattern: str = f"[{WHITESPACE}]+") -> Column:
    """Split ``text`` on the regex ``pattern`` and drop empty strings."""
    return F.array_remove(F.split(text, pattern), "")


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in ``text`` that match the regex character class ``char_class``."""
    return F.regexp_count(text, F.lit(char_class)).cast("long")


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53


def row_hash(df: DataFrame) -> Column:
    """Hash each row, excluding columns containing maps or variants, which Spark cannot hash."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*["`" + name.replace("`", "``") + "`" for name in hashable_cols])


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array function lambdas: an expression
    referenced there is re-evaluated for every element, which is quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing those of the same name.

    The struct passes through a generator (``explode``), which prevents the optimizer from
    inlining its expression into every field and into downstream filters.
    """
    temp_col = unique_column_name(df, "record")
    exploded_df = df.select("*", F.explode(F.array(struct_expr)).alias(temp_col))
    field_names = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
