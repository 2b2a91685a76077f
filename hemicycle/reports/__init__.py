"""Read-only reports. Each takes a SparkSession and a directory path, and returns a DataFrame.

``location`` is the database directory and ``data_dir`` is the download directory. Reports that
read both default ``location`` to ``data_dir``.
"""
