"""farebox: public-transport analytics on Apache Spark.

Cleans passenger-count feeds and rider feedback, reports ridership, capacity
use and punctuality, scores feedback text, runs distributed spatial joins
between stops, places, zones and raster layers, and trains Spark ML models for
ridership and sentiment.  Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
