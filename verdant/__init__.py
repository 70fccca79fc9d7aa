"""verdant: a Spark-native land-change warehouse for optical satellite imagery.

The package turns a scene catalog and landed band blocks into cloud-masked
vegetation and water indices per hexagonal cell and date, keeps them in a
star schema, builds yearly composites and ranks and classifies the change
between two summers. Every job is a DataFrame function; see the README.
"""

__all__ = ["session"]
