"""Build small lake tables for tests in a fresh folder."""

from __future__ import annotations

import tempfile


def make_root(spark, tables: dict) -> str:
    """Write {name: DataFrame} as <root>/<name>.parquet and return root."""
    root = tempfile.mkdtemp(prefix="zonalake-lake-")
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def square(x0: float, y0: float, size: float, clockwise: bool = True):
    pts = [(x0, y0), (x0, y0 + size), (x0 + size, y0 + size), (x0 + size, y0), (x0, y0)]
    if not clockwise:
        pts = list(reversed(pts))
    return [{"x": float(x), "y": float(y)} for x, y in pts]


ZONE_SCHEMA = ("zone_uid long, zone_code string, vintage int, zone_name string, state_code string, "
               "state_name string, level string, population long, "
               "geom struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>, "
               "props map<string,string>")


def zone_row(uid, code, vintage, rings, state="01", name=None, population=1000):
    return (uid, code, vintage, name or f"Z{uid}", state, "S", "district", population,
            {"kind": "polygon", "parts": [rings]}, {"DT_NAME": name or f"Z{uid}"})
