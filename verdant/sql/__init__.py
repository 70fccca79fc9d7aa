"""Reference SQL (DuckDB dialect) stating what several jobs return.

``defs/`` holds shared definitions (common-table-expression bodies) over the
input tables registered as views under their names; each top-level ``.sql``
file is the final query of one job. ``reference_query`` assembles a job's
query with all definitions. Tests run these in DuckDB and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Shared definitions, in dependency order: name -> file.
DEFINITIONS = ["manifest", "ready", "scene_tiles", "tile_transform", "latest_blocks", "block_pixels", "zone",
               "silver", "fact", "cells_geo", "cells_table", "dim_region", "dim_date", "dim_scene", "usable",
               "composite", "yoy", "edges", "context", "change", "unmasked_fact", "mosaic", "file_actions", "live_files"]


def definition(name: str) -> str:
    return (HERE / "defs" / f"{name}.sql").read_text()


def queries() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_query(name: str, extra_definitions: dict[str, str] | None = None, body: str | None = None) -> str:
    """Full DuckDB query for ``name``: all shared definitions, then the query body."""
    defs = {d: definition(d) for d in DEFINITIONS}
    defs.update(extra_definitions or {})
    ctes = ",\n".join(f"{d} AS (\n{text}\n)" for d, text in defs.items())
    return f"WITH {ctes}\n{body if body is not None else (HERE / f'{name}.sql').read_text()}"
