"""Flattening of nested records into scalar columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NameClashError(ValueError):
    """Raised when a flattened column name is already taken."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_struct(df: DataFrame, name: str, sep: str = "_") -> DataFrame:
    """Replace struct column ``name`` by its fields, appended at the end as ``name_field``."""
    field = df.schema[name]
    if not isinstance(field.dataType, T.StructType):
        raise TypeError(f"{name} is not a struct")
    taken = {c for c in df.columns if c != name}
    children = []
    for child in field.dataType.fields:
        new_name = f"{name}{sep}{child.name}"
        if new_name in taken:
            raise NameClashError(f"flattening {name}.{child.name} clashes with column {new_name}")
        taken.add(new_name)
        children.append(F.col(_quote(name)).getField(child.name).alias(new_name))
    kept = [F.col(_quote(c)) for c in df.columns if c != name]
    return df.select(*kept, *children)


def explode_array(df: DataFrame, name: str) -> DataFrame:
    """One row per element of array ``name`` under the same name; a null or empty
    array gives one row holding null."""
    return df.withColumn(name, F.explode_outer(F.col(_quote(name))))


def flatten(df: DataFrame, sep: str = "_", keep: Iterable[str] = ()) -> DataFrame:
    """Flatten every struct and array column until only scalar columns are left.

    The first nested column in schema order is expanded at each step: a struct is
    replaced by its fields appended at the end, an array is exploded in place (outer,
    so an empty or null array keeps the row).  Sibling arrays therefore multiply:
    a record gives one row per combination of its array elements.  Columns named in
    ``keep`` are left as they are.  Raises :class:`NameClashError` when a flattened
    name would collide with an existing column.
    """
    keep = set(keep)
    while True:
        nested = [f for f in df.schema.fields
                  if f.name not in keep and isinstance(f.dataType, (T.StructType, T.ArrayType))]
        if not nested:
            return df
        first = nested[0]
        if isinstance(first.dataType, T.StructType):
            df = flatten_struct(df, first.name, sep)
        else:
            df = explode_array(df, first.name)
