"""aerostar: an aerosol optical depth (AOD) warehouse on Apache Spark.

The library cleans wide, multi-wavelength ground-station readings, reshapes
them into a star schema with stable surrogate keys, attaches country and daily
weather, admits each 100-line batch through declarative quality rules, and
answers the dashboard questions asked of the warehouse.  Batch loads and
Structured Streaming micro-batches share the same DataFrame functions.
"""

__all__ = ["config"]
