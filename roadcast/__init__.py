"""roadcast: forecasting and evaluation of large panels of road-speed series on Spark.

The package turns raw hourly speed exports, station weather reports and collision logs
into daily panels and covariates, fits a trend-and-seasonality model to every series in
parallel, and scores the forecasts.  Every operator is a DataFrame -> DataFrame (or
Column -> Column) function; only the per-series model fit and forecast evaluation run
Python (NumPy) inside tasks.

Sub-packages:
  functions  column expressions (value parsing, calendars, weather field cleaning)
  sources    explicit schemas, table readers and the text file formats jobs write
  operators  the relational building blocks (speeds, weather, incidents, models)
  plans      whole jobs over a folder of tables, each returning a DataFrame
  streaming  incremental, restartable versions of the ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
