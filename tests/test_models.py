"""Model fits: calibration, planted signal, fixed points, and the forecast arithmetic."""

import numpy as np
import pytest

from clinlake.operators import population
from clinlake.sources.tables import read_table


def test_forecast_equals_least_squares(spark, sf001):
    series = population.lab_monthly_series(read_table(spark, sf001, "observations")).cache()
    got = {(r.code, r.forecast_month): r.forecast_value
           for r in population.lab_trend_forecast(series).collect()}
    pdf = series.toPandas()
    pdf = pdf[pdf.month >= np.datetime64("2019-01-01").astype("datetime64[D]").astype(object)]
    assert len(got) == 12 * pdf.code.nunique()
    for code, g in pdf.groupby("code"):
        t = np.array([(m.year - 2019) * 12 + m.month - 1 for m in g.month])
        y = g.mean_value.to_numpy()
        b, a = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y.mean())
        resid = y - (a + b * t)
        months = np.array([m.month for m in g.month])
        last = g.month.max()
        for h in range(1, 13):
            k = (last.month - 1 + h) % 12 + 1
            year = last.year + (last.month - 1 + h) // 12
            s = resid[months == k].mean() if (months == k).any() else 0.0
            want = a + b * (t.max() + h) + s
            key = (code, type(last)(year, k, 1))
            assert got[key] == pytest.approx(want, rel=1e-6, abs=1e-6)
