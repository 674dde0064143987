"""HyperLogLog sketches of listing ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions import ColumnLike

# 2**15 registers: at most 32 kB per sketch, for a standard error of 0.6%.
LOG_REGISTERS = 15


def id_sketch(key: ColumnLike = "id") -> Column:
    """Aggregate non-null keys into a sketch. Keys are hashed first so that '' is not ignored."""
    return F.hll_sketch_agg(F.when(F.isnotnull(key), F.xxhash64(key)), LOG_REGISTERS)
