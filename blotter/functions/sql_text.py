"""SQL fragment helpers for expressions that are generated per feature, site or term."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a number as a full-precision SQL double. Supports infinities and NaN."""
    return f"double('{float(value)!r}')"
