"""zonalake: Spark jobs for an open geospatial data lake.

The package catalogs and reconciles the datasets of a lake, prepares vector
and raster layers as ordinary DataFrames, and computes zone analytics
(point-in-polygon joins, zonal statistics, panels, flood measures, boundary
crosswalks and district history) with Spark's public DataFrame API only.

Layout:
    functions/  Column-expression builders (geometry, grid, formats, JSON checks)
    sources/    readers that turn raw tables and files into typed DataFrames
    operators/  reusable transformations (cleaning, zone assignment, statistics)
    plans/      named end-to-end jobs, each taking (spark, root) -> DataFrame
    streaming/  incremental loads built on Structured Streaming
"""

__version__ = "0.1.0"
