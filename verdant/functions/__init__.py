"""Column-expression building blocks: spectral indices, pixel masks, geometry and projections."""
