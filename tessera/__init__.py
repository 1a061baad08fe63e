"""tessera: PySpark jobs for panel rates, table cleaning, profiling, survey graphs,
cable quality records, discounted cost scenarios and device telemetry."""

__version__ = "0.1.0"
