"""Complete batch and streaming jobs over a folder of input tables.

Each job takes a Spark session and the folder that holds the input tables
(``messages``, ``tx_outbox``, ``tx_windows``, ``log_windows``,
``post_windows``, ``tx_window_updates`` as Parquet files) and returns its
result as a DataFrame.  Jobs that must materialise tables on the way write
them to a fresh lake folder under the session's checkpoint folder.
"""
