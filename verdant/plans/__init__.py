"""Plans: the warehouse wired from its input tables, table upkeep and scheduled runs."""
