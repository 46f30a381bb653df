"""Helpers that limit method size in whole-stage code generation.

Spark fuses adjacent operators into one Java method. The JVM is slow to JIT-compile a long method
and never compiles one above 8 kB, which then runs about seven times slower. Both helpers leave
values unchanged and only affect how the generated code is split into methods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def unfused(expression: str) -> Column:
    """Wrap a SQL ``expression`` so its projection compiles separately, into many small methods.

    The always-true condition uses a higher-order function, which whole-stage codegen cannot fuse.
    """
    return expr(f"if(forall(array(0), unused -> true), {expression}, NULL)")


def split_codegen_method(df: DataFrame, partition_col: str) -> DataFrame:
    """Pass ``df`` through a single-row generator to start a new generated method.

    Spark only splits the method if the generator consumes every column. ``partition_col`` is also
    selected outside the generator so that the planner preserves the output partitioning.
    """
    fields = [
        f"{name} AS _copy" if name == partition_col else name for name in df.columns
    ]
    generated = df.selectExpr(
        partition_col, f"inline(array(struct({', '.join(fields)})))"
    )
    return generated.drop("_copy")
