"""The regular raster grid that pixel products are delivered on.

A pixel (px, py) covers the square whose lower-left corner is
(x0 + px * dx, y0 + py * dy); its centre is (x0 + (px + 0.5) * dx, y0 + (py + 0.5) * dy).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude used for cell areas and spacing.
KM_PER_DEGREE = 111.32


@dataclass(frozen=True)
class Grid:
    x0: float
    y0: float
    dx: float
    dy: float
    nx: int
    ny: int

    @property
    def pixels(self) -> int:
        return self.nx * self.ny

    def centre_x_sql(self, px: str = "px") -> str:
        return f"CAST({self.x0!r} + ({px} + 0.5) * {self.dx!r} AS DOUBLE)"

    def centre_y_sql(self, py: str = "py") -> str:
        return f"CAST({self.y0!r} + ({py} + 0.5) * {self.dy!r} AS DOUBLE)"

    def centre_x(self, px: str = "px") -> Column:
        return F.expr(self.centre_x_sql(px))

    def centre_y(self, py: str = "py") -> Column:
        return F.expr(self.centre_y_sql(py))

    def on_grid(self, px: str = "px", py: str = "py") -> Column:
        return F.col(px).between(0, self.nx - 1) & F.col(py).between(0, self.ny - 1)

    def cell_km2_sql(self, py: str = "py") -> str:
        """Approximate cell area: (dx * 111.32)^2 * cos(latitude of the centre)."""
        return f"(pow({self.dx!r} * {KM_PER_DEGREE!r}, 2) * cos(radians({self.centre_y_sql(py)})))"

    def cell_km2(self, py: str = "py") -> Column:
        return F.expr(self.cell_km2_sql(py))


# The grid of the lake's raster products: 0.05 degree pixels over 68-100 E, 8-28 N.
LAKE_GRID = Grid(x0=68.0, y0=8.0, dx=0.05, dy=0.05, nx=640, ny=400)
