"""Order-free comparison of rows."""


def rows_of(df, ndigits=6):
    """Rows as sorted tuples, floats rounded, for order-free comparison."""

    def norm(v):
        if isinstance(v, float):
            return "nan" if v != v else round(v, ndigits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    data = df if isinstance(df, list) else df.collect()
    return sorted((tuple(norm(x) for x in r) for r in data), key=repr)
