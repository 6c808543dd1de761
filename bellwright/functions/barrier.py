"""An optimizer barrier that prevents Catalyst from duplicating large expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project the named ``columns`` while blocking predicate pushdown through them.

    Catalyst pushes a filter through a projection by inlining the projected expressions. Large
    expressions are then evaluated repeatedly, and the generated method can become too large for the
    JVM to compile. Filters on a generator's output are not pushed down, and this generator emits
    exactly one row per input row.
    """
    return F.inline(F.array(F.struct(*columns)))
