"""Complete queries over a folder of event tables.

Each query takes a Spark session and the folder holding the tables
(``impressions.parquet``, ``ad_clicks.parquet`` and so on) and returns a DataFrame.
"""
