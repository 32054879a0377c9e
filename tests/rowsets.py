"""Rows of results in a form that can be compared."""


def rows(df, *cols):
    """Collect a DataFrame as a sorted list of tuples (NULLs sort first)."""
    cols = cols or tuple(df.columns)
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((v is not None, str(v)) for v in t))


def sorted_tuples(items):
    return sorted(items, key=lambda t: tuple((v is not None, str(v)) for v in t))
