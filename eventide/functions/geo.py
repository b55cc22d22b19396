"""Geodesic distance on the WGS-84 ellipsoid.

The distance between two points is the length of the shortest path on the
ellipsoid surface, solved with Vincenty's inverse formula (1975), vectorised
with NumPy over Arrow batches.  The iteration stops per pair when the
longitude on the auxiliary sphere moves by less than 1e-12 rad.  It does not
settle for nearly antipodal points (less than about half a degree from
antipodal).  Their shortest path is found by its halfway point instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# WGS-84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
KM_PER_MILE = 1.609344


def vincenty_m(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Ellipsoidal distance in metres between arrays of points in degrees."""
    points = [np.asarray(x, dtype=float) for x in (lat1, lon1, lat2, lon2)]
    dist, settled = _vincenty(*points)
    far = ~settled & np.isfinite(dist)
    if far.any():
        dist[far] = _by_halfway_point(*[x[far] for x in points])
    return dist


def _by_halfway_point(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Distance of nearly antipodal points: the shortest way over a point a quarter turn from the first.

    Any path between them crosses that circle, and both parts are short enough for the usual formula.  The
    bearing of the crossing point is searched in all directions, then ever closer to the best one.
    """
    lat1, lon1, lat2, lon2 = (x[:, None] for x in (lat1, lon1, lat2, lon2))
    phi, best, reach = np.radians(lat1), np.zeros_like(lat1), np.pi
    for _ in range(5):
        bearing = best + reach * np.linspace(-1, 1, 65)
        lat = np.degrees(np.arcsin(np.cos(bearing) * np.cos(phi)))
        lon = lon1 + np.degrees(np.arctan2(np.sin(bearing), -np.cos(bearing) * np.sin(phi)))
        ways = _vincenty(lat1, lon1, lat, lon)[0] + _vincenty(lat, lon, lat2, lon2)[0]
        best = np.take_along_axis(bearing, ways.argmin(axis=1)[:, None], axis=1)
        reach /= 16
    return ways.min(axis=1)


def _vincenty(lat1, lon1, lat2, lon2, max_iter: int = 200, tol: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The distances and which of them the iteration settled on."""
    a, f = WGS84_A, WGS84_F
    b = a * (1 - f)
    lat1 = np.radians(np.asarray(lat1, dtype=float))
    lat2 = np.radians(np.asarray(lat2, dtype=float))
    big_l = np.radians(np.asarray(lon2, dtype=float) - np.asarray(lon1, dtype=float))
    u1 = np.arctan((1 - f) * np.tan(lat1))
    u2 = np.arctan((1 - f) * np.tan(lat2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    def terms(lam):
        sl, cl = np.sin(lam), np.cos(lam)
        sin_sig = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cos_sig = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(sin_sig, cos_sig)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_a = np.where(sin_sig == 0, 0.0, cu1 * cu2 * sl / np.where(sin_sig == 0, 1, sin_sig))
            cos2a = 1 - sin_a ** 2
            cos2sm = np.where(cos2a == 0, 0.0, cos_sig - 2 * su1 * su2 / np.where(cos2a == 0, 1, cos2a))
        return sin_sig, cos_sig, sig, sin_a, cos2a, cos2sm

    # Iterate each pair until its own update is below the tolerance, then
    # freeze it, so a pair's result never depends on the other pairs in the batch.
    lam = big_l.copy()
    done = np.zeros(lam.shape, dtype=bool)
    for _ in range(max_iter):
        sin_sig, cos_sig, sig, sin_a, cos2a, cos2sm = terms(lam)
        c = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        lam_new = big_l + (1 - c) * f * sin_a * (
            sig + c * sin_sig * (cos2sm + c * cos_sig * (-1 + 2 * cos2sm ** 2)))
        newly = ~done & (np.abs(lam_new - lam) < tol)
        lam = np.where(done, lam, lam_new)
        done = done | newly
        if done.all():
            break
    sin_sig, cos_sig, sig, sin_a, cos2a, cos2sm = terms(lam)
    u_sq = cos2a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sig = big_b * sin_sig * (cos2sm + big_b / 4 * (
        cos_sig * (-1 + 2 * cos2sm ** 2) - big_b / 6 * cos2sm * (-3 + 4 * sin_sig ** 2) * (-3 + 4 * cos2sm ** 2)))
    dist = b * big_a * (sig - d_sig)
    return np.where(sin_sig == 0, 0.0, dist), done


@pandas_udf(DoubleType())
def _geodesic_km_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    valid = lat1.notna() & lon1.notna() & lat2.notna() & lon2.notna()
    out = pd.Series(np.nan, index=lat1.index, dtype="float64")
    if valid.any():
        out[valid] = vincenty_m(lat1[valid], lon1[valid], lat2[valid], lon2[valid]) / 1000.0
    return out.where(valid, None)


def geodesic_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Column: WGS-84 distance in kilometres; null if any coordinate is null."""
    return _geodesic_km_udf(*[F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2)])


def km_to_miles(km: str | Column) -> Column:
    c = F.col(km) if isinstance(km, str) else km
    return c / F.lit(KM_PER_MILE)
