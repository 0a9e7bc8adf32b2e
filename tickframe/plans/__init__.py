"""End-to-end jobs: each reads a folder of landed tables and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet table per
feed (``candle_feed.parquet``, ``cap_listings.parquet`` ...).  Jobs that write
tables do so under a fresh folder inside the session's shared checkpoint
folder and return what they read back.
"""
