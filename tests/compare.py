"""Order-insensitive comparison of two result tables, with a float tolerance."""

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.map(lambda v: None if pd.isna(v) else str(pd.Timestamp(v)))
        elif s.dtype == object:
            def fix(v):
                if v is None or (isinstance(v, float) and np.isnan(v)):
                    return None
                if isinstance(v, (list, np.ndarray)):
                    return str(sorted(v))
                if hasattr(v, "year"):
                    return str(pd.Timestamp(v))
                return v
            df[c] = s.map(fix)
    return df


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rtol=1e-6, atol=1e-9):
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp)
    g, e = _norm(got), _norm(exp)
    keys = [c for c in g.columns if not pd.api.types.is_float_dtype(g[c])
            and not pd.api.types.is_float_dtype(e[c])]
    order = keys + [c for c in g.columns if c not in keys]
    g = g.sort_values(order, key=lambda s: s.astype(str)).reset_index(drop=True)
    e = e.sort_values(order, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=rtol, atol=atol) | (np.isnan(a) & np.isnan(b))
            assert ok.all(), f"{c}: {a[~ok][:5]} vs {b[~ok][:5]}"
        else:
            sa = a.astype(object).where(a.notna(), None).tolist()
            sb = b.astype(object).where(b.notna(), None).tolist()
            bad = [(x, y) for x, y in zip(sa, sb) if (x is None) != (y is None) or (x is not None and str(x) != str(y))]
            assert not bad, f"{c}: {bad[:5]}"
