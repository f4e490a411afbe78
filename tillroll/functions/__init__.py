"""Column expressions. All use built-in Spark functions, so they run in generated JVM code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, as spreadsheet headers may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def split_codegen(expr: Column) -> Column:
    """Return the same value, repeating the expression so subexpression elimination gives it its own method.

    The JVM does not JIT-compile methods over 8,000 bytes, a limit a few long expressions in one stage can exceed.
    """
    return F.greatest(expr, expr)
