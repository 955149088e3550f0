"""Geodesic distance on the WGS-84 ellipsoid, computed inside the JVM.

Distances use Vincenty's inverse formula (1975).  The fixed-point iteration
on the auxiliary longitude is written as a few ``selectExpr`` calls whose
expressions refer to the aliases of earlier ones (lateral column aliases).
The analyzer turns them into a chain of projections in which every term is
computed once, the optimizer keeps the chain because its terms are reused,
and whole-stage codegen fuses it into one loop over the rows.  No Python
runs per row, and the plan is built from a handful of SQL strings.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Steps of the iteration.  Each step gains about two and a half digits, so
# five already reproduce full convergence for every pair of airports; six
# leave a margin.  Only nearly antipodal pairs converge slower, and no route
# is one.
VINCENTY_ITERATIONS = 6

# Iteration steps resolved per ``selectExpr`` call.
STEPS_PER_SELECT = 4

_F = repr(WGS84_F)
_B = repr(WGS84_B)
_E2 = repr((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)


def _step_terms(k: int, lam: str) -> list[str]:
    """SQL terms of step ``k`` from the auxiliary longitude column ``lam``."""
    return [
        f"sqrt(pow(g_cu2 * sin({lam}), 2) + pow(g_cu1 * g_su2 - g_su1 * g_cu2 * cos({lam}), 2)) AS g_ss{k}",
        f"g_su1 * g_su2 + g_cu1 * g_cu2 * cos({lam}) AS g_cs{k}",
        f"CASE WHEN g_ss{k} = 0 THEN 0D ELSE g_cu1 * g_cu2 * sin({lam}) / g_ss{k} END AS g_sa{k}",
        f"1 - g_sa{k} * g_sa{k} AS g_c2a{k}",
        f"CASE WHEN g_c2a{k} = 0 THEN 0D ELSE g_cs{k} - 2 * g_su1 * g_su2 / g_c2a{k} END AS g_c2sm{k}",
        f"atan2(g_ss{k}, g_cs{k}) AS g_sig{k}",
    ]


@lru_cache(maxsize=16)
def _steps(lon1: str, lat1: str, lon2: str, lat2: str, out: str, iterations: int) -> tuple[tuple[str, ...], ...]:
    """The SQL expressions of every step, as tuples of ``selectExpr`` arguments."""
    d_lon = f"(radians(CAST(`{lon2}` AS DOUBLE)) - radians(CAST(`{lon1}` AS DOUBLE)))"
    u1 = f"atan((1 - {_F}) * tan(radians(CAST(`{lat1}` AS DOUBLE))))"
    u2 = f"atan((1 - {_F}) * tan(radians(CAST(`{lat2}` AS DOUBLE))))"
    steps = [
        (
            f"atan2(sin({d_lon}), cos({d_lon})) AS g_L",
            f"sin({u1}) AS g_su1",
            f"cos({u1}) AS g_cu1",
            f"sin({u2}) AS g_su2",
            f"cos({u2}) AS g_cu2",
        )
    ]
    lam = "g_L"
    for k in range(iterations):
        c = f"{_F} / 16 * g_c2a{k} * (4 + {_F} * (4 - 3 * g_c2a{k}))"
        nxt = (
            f"g_L + (1 - g_c{k}) * {_F} * g_sa{k} * (g_sig{k} + g_c{k} * g_ss{k} * "
            f"(g_c2sm{k} + g_c{k} * g_cs{k} * (-1 + 2 * g_c2sm{k} * g_c2sm{k})))"
        )
        steps.append((*_step_terms(k, lam), f"{c} AS g_c{k}", f"{nxt} AS g_lam{k}"))
        lam = f"g_lam{k}"
    k = iterations
    m, ss, cs = f"g_c2sm{k}", f"g_ss{k}", f"g_cs{k}"
    d_sigma = (
        f"g_bb * {ss} * ({m} + g_bb / 4 * ({cs} * (-1 + 2 * {m} * {m}) - "
        f"g_bb / 6 * {m} * (-3 + 4 * {ss} * {ss}) * (-3 + 4 * {m} * {m})))"
    )
    steps.append(
        (
            *_step_terms(k, lam),
            f"g_c2a{k} * {_E2} AS g_usq",
            "1 + g_usq / 16384 * (4096 + g_usq * (-768 + g_usq * (320 - 175 * g_usq))) AS g_aa",
            "g_usq / 1024 * (256 + g_usq * (-128 + g_usq * (74 - 47 * g_usq))) AS g_bb",
            f"CASE WHEN {ss} = 0 THEN 0D ELSE {_B} * g_aa * (g_sig{k} - {d_sigma}) END / 1000.0 AS `{out}`",
        )
    )
    return tuple(steps)


def with_geodesic_km(
    df: DataFrame,
    lon1: str,
    lat1: str,
    lon2: str,
    lat2: str,
    out: str = "distance_km",
    iterations: int = VINCENTY_ITERATIONS,
) -> DataFrame:
    """Add ``out``: the ellipsoidal distance in km between two (lon, lat) points in degrees.

    Identical points give 0.  Longitudes may straddle the 180th meridian; the
    shorter way round is taken.  A null coordinate gives a null distance.
    """
    kept = [f"`{c}`" for c in df.columns if c != out]
    steps = _steps(lon1, lat1, lon2, lat2, out, iterations)
    # A few steps per select keep the analyzer's alias resolution shallow;
    # unused intermediate terms are pruned by the optimizer.
    for i in range(0, len(steps), STEPS_PER_SELECT):
        df = df.selectExpr("*", *[e for step in steps[i : i + STEPS_PER_SELECT] for e in step])
    return df.selectExpr(*kept, f"`{out}`")
