"""Jobs that write data: loads, refreshes, checks and exports.

Load jobs take ``(spark, data_dir, location)``, reading source data from ``data_dir`` and writing to
the database at ``location``. Omitting ``location`` performs a dry run, which starts from any tables
in ``data_dir`` and writes to scratch space, leaving stored data unchanged.
"""
