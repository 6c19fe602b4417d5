"""Scalers on made-up values: nulls stay null, constant columns scale to 0."""

from cadenza.operators.scaling import log_scale, minmax_scale, zscore_scale


def test_scalers(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0, 0), (2, 4.0, 5.0, 9), (3, None, 5.0, None)], "id int, x double, c double, d int")
    mm = {r.id: (r.x_mm, r.c_mm) for r in minmax_scale(df, {"x": "x_mm", "c": "c_mm"}).collect()}
    assert mm == {1: (0.0, 0.0), 2: (1.0, 0.0), 3: (None, 0.0)}
    z = {r.id: r.x_z for r in zscore_scale(df, {"x": "x_z"}).collect()}
    assert z == {1: -1.0, 2: 1.0, 3: None}
    lg = {r.id: r.d_log for r in log_scale(df, {"d": "d_log"}, positive_only=True).collect()}
    assert lg[1] is None and lg[3] is None and abs(lg[2] - 2.302585092994046) < 1e-12
