"""Column expressions. Each takes columns or column names and returns a Column."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

_Built = TypeVar("_Built")


def as_column(value: ColumnLike) -> Column:
    """The column that a name stands for; a Column passes through."""
    return F.col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., _Built]) -> Callable[..., _Built]:
    """Reuse a large expression for the life of the application.

    Every node of an expression costs several calls into the JVM, which adds up for rules that are
    applied anew to each micro-batch. Columns are immutable, so sharing them is safe.
    """
    cached = lru_cache(maxsize=16)(
        lambda _application, *args, **named: build(*args, **named)
    )

    @wraps(build)
    def reuse(*args: Hashable, **named: Hashable) -> _Built:
        return cached(SparkContext.getOrCreate(), *args, **named)

    return reuse
