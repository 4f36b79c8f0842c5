"""roadwatch: highway traffic enforcement analytics on Apache Spark.

From a table or stream of vehicle position reports the library finds speeding
vehicles, enforces average-speed limits over stretches of road with session
windows, detects accidents from stopped vehicles with sliding windows, and runs
the data-quality, registry and traffic reports that go with them.  Every
analysis is a ``DataFrame -> DataFrame`` function made of Spark's built-in
functions, so Catalyst plans it and the same code serves batch and streams.
"""

__version__ = "0.1.0"
