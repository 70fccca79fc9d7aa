"""DataFrame operators: manifest reports, grid, raster, zonal statistics, warehouse, change, quality, upkeep."""
